"""Whole jobs and named queries. Each query takes ``(spark, tables_root)`` and returns a DataFrame."""
