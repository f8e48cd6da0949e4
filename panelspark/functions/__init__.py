"""Column expressions for numbers, dates, names and flags."""
