"""Load, maintain and analyse a music catalogue with PySpark."""
