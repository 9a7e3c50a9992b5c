"""Column expressions: built-in Spark functions only, so they run in codegen."""
