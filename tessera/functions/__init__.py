"""Column expressions: tokeniser, rounding, scales and repeatable hashing."""
