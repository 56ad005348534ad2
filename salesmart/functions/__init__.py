"""Column expressions for ids, times and money."""
