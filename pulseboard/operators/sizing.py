"""Partitioning of inputs before work that is heavy per row."""

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input that arrives in fewer partitions than the cluster has
    cores (a small file, one row group) before CPU-heavy per-row enrichment.

    Large inputs already scan in many splits and pass through untouched; streaming
    inputs are left alone.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
