"""Tables of a data folder, read with their explicit schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. The
folder may be any Hadoop-compatible URI.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseboard.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of one table of a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder, with its declared schema (never inferred)."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
