"""Column expressions: missing values, rounding, dates, distances, CSV and JSON fields."""
