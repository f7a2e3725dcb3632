"""Column expressions and per-image helpers used by the operators."""
