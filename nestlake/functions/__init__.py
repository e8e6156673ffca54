"""Column expressions for text, names, timestamps, arrays and JSON."""
