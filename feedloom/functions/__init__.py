"""Column expressions for parsing and transforming feed values."""
