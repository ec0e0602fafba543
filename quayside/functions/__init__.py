"""Column expressions for timestamps, names, text, JSON and XML."""
