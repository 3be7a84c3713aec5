"""Column expressions for value parsing, local time, change actions and interaction measures."""
