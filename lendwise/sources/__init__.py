"""Readers and writers: parquet tables, text lines, CSV files and sinks."""
