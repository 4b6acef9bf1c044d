"""Loading of retail customers and invoices, and access control for reads and deletes."""
