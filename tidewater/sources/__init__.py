"""Readers for the recorded feeds: parquet tables with declared schemas, text files, topics."""
