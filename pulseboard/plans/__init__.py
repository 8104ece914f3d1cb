"""Composed jobs. Each public job takes ``(spark, data_dir)`` -- a folder holding the
source tables as ``<table>.parquet`` -- and returns a lazy DataFrame; nothing runs
until the caller acts on it (except reading the small lookup tables)."""
