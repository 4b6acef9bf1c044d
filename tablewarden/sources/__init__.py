"""Readers and writers: declared schemas, landing files, published tables, backups and SQL scripts."""
