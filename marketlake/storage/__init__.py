"""Atomically updated Parquet directories, their catalog entries and the run lock."""
