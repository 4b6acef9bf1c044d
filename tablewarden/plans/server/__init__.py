"""Database server monitoring based on the catalog and statement log."""
