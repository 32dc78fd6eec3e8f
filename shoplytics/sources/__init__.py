"""Readers and writers: Parquet tables, delimited text, topics and sinks."""
