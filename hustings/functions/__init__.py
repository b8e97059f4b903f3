"""Column expressions for text, dates, keys, opinions and exact rounding."""
