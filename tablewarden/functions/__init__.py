"""Column expressions: each takes columns and returns a column. Only password hashing runs outside the JVM."""
