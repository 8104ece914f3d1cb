"""Readers and writers: Parquet tables, CSV files, topics and a relational warehouse."""
