"""Readers and writers: parquet tables, CSV, workbooks, JSON-stat, name lists."""
