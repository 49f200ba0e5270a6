"""Column expressions for parsing and transforming text."""
