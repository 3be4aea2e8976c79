"""Column helpers: exact rounding, calendar arithmetic, label ladders, global ranks."""
