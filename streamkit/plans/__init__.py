"""Whole queries: each function takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the input tables as ``<name>.parquet``.
"""
