"""Column expressions for timestamps, exact arithmetic, text, JSON and job business rules."""
