"""Readers and writers for Parquet tables, delimited text and tables updated by key."""
