"""Table-level operators: normalisation, quality checks, key maintenance."""
