"""Column expressions for timestamps, coordinates, measures and text fields."""
