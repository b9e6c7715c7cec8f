"""Column expressions built from Spark's own functions; they stay inside whole-stage codegen."""
