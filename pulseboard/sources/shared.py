"""The folder that all executors and the driver share, for checkpoints and work tables."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="pulseboard-")


def shared_folder(spark: SparkSession) -> str:
    """`spark.checkpoint.dir`; a local session without one gets a temporary folder, a cluster an error."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return _local_folder()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def saved(table: DataFrame) -> DataFrame:
    """The table written once to the shared folder and read back.

    What reads it neither repeats its work nor depends on the executors that made it.
    The files stay until the owner of the folder clears it, as results may read them late."""
    path = new_folder(table.sparkSession, "table")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
