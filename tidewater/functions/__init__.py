"""Column expressions. Every function here returns a ``Column`` that runs inside Spark's code generation."""
