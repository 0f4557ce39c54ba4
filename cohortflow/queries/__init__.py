"""Predefined queries that take `(spark, data_dir)` and return a DataFrame with a flat schema.

The data directory contains the typed tables, `bundle_files.parquet` and `valueset_files.parquet`.
Queries that write data accept an `output` directory and default to a temporary location.
"""
