"""Table-level operators built from Spark DataFrame expressions."""
