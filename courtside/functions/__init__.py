"""Column expressions: box-score parsing, exact rounding, text and vectors."""
