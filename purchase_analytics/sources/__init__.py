"""Readers and writers: parquet tables, CSV folders, date partitions, JDBC."""
