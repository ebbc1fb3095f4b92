"""Column expressions, all of which compile to built-in Spark functions."""
