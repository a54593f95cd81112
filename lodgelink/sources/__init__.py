"""Readers and writers: Parquet tables, raw export lines, match files."""
