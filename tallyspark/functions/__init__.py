"""Column expressions shared by the pipelines; all are Spark built-ins."""
