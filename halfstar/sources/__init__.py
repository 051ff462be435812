"""Readers and writers: Parquet tables, delimited text files and ZIP archives."""
