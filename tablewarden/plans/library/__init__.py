"""Load, backup and recovery jobs for the related tables of a lending library database."""
