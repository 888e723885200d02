"""Runnable queries: each function takes ``(spark, data_dir)``, reads the stored
tables under ``data_dir`` and returns a DataFrame.  Reference SQL for DuckDB over
the same tables (registered as views under their table names) sits beside the
queries whose result SQL can state.
"""
