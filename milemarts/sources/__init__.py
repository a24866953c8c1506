"""Inputs and stored tables: declared-schema readers and Parquet writers."""
