"""Readers and writers: parquet tables, CSV landing folders and batches."""
