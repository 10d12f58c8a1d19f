"""Column expressions used across the operators; all of them are built-in Spark SQL functions."""
