"""Readers and writers for CSV folders, Parquet tables, stored tables and published results."""
