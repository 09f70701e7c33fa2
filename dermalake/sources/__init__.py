"""Readers and writers: Parquet tables, CSV files, object folders and run folders."""
