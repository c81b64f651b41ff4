"""Column expressions implemented using only Spark's built-in functions."""
