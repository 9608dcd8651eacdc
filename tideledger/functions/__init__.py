"""Column expressions for strings, timestamps, JSON and package versions."""
