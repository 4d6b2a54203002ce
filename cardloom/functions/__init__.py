"""Column expressions for calendar arithmetic, string parsing and feature measures."""
