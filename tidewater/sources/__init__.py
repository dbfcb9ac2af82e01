"""Readers and writers: Parquet tables, CSV, JSON lines, zip archives, topics, REST and JDBC."""
