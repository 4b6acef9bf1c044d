"""Clean and deduplicate manually entered customer records into a table with one row per customer."""
