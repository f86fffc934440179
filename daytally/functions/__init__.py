"""Column expressions used by the operators. All are built-in Spark expressions."""
