"""Parquet table sinks with atomic commits."""
