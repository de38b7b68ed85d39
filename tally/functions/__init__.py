"""Column expressions over raw lines."""
