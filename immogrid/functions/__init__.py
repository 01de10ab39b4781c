"""Column-expression building blocks (no Spark action, no Python per row)."""
