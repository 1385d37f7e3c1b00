"""Column expressions: JSON values, player names, exact arithmetic and rule checks."""
