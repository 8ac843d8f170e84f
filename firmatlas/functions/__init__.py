"""Column expressions for the registry's fields, using only built-in Spark functions."""
