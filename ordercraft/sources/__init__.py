"""Readers and writers: Parquet input tables, CSV export text, CSV files and the warehouse."""
