"""Column expressions and related constants."""
