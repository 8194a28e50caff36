"""Column expressions, all built from Spark's built-in functions so they stay inside codegen."""
