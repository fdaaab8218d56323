"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns the result DataFrame."""
