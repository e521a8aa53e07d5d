"""Column expressions for the scoring rules and for parsing raw text."""
