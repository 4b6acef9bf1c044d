"""Backup auditing for a fleet of databases, based on raw job results."""
