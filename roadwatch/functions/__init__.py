"""Column expressions for time, road geometry and speed."""
