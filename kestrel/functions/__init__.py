"""Column functions: ``Column -> Column`` built from Spark's own expressions, so
they run inside whole-stage code generation with no Python on the hot path."""
