"""Appending fact rows to a relational warehouse table over JDBC.

Connection settings are parameters. Rows carry a ``batch_tag`` column; appending
a batch first deletes the rows of the same tag, so a retried or replayed batch
replaces its rows instead of adding them again. The first batch creates the table. The number of parallel writers is
bounded (``writers``), so a large batch cannot open unbounded connections.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WarehouseConnection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    properties: dict = field(default_factory=dict)

    def jdbc_options(self, table: str, writers: int, batch_size: int) -> dict:
        opts = {"url": self.url, "dbtable": table, "numPartitions": str(writers), "batchsize": str(batch_size)}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        opts.update(self.properties)
        return opts


def tagged(df: DataFrame, batch_tag: str) -> DataFrame:
    """The rows with their batch tag."""
    return df.withColumn("batch_tag", F.lit(batch_tag))


def delete_statement(table: str) -> str:
    """The statement removing one batch tag's rows before they are written again."""
    return f"DELETE FROM {table} WHERE batch_tag = ?"


def delete_through_jdbc(conn: WarehouseConnection, spark: SparkSession, table: str, batch_tag: str) -> None:
    """Delete one batch tag's rows, unless the table does not exist yet."""
    jvm = spark.sparkContext._jvm
    if conn.driver is not None:
        jvm.java.lang.Class.forName(conn.driver, True, jvm.java.lang.Thread.currentThread().getContextClassLoader())
    props = jvm.java.util.Properties()
    for k, v in {"user": conn.user, "password": conn.password, **conn.properties}.items():
        if v is not None:
            props.setProperty(k, str(v))
    c = jvm.java.sql.DriverManager.getConnection(conn.url, props)
    try:
        if table_exists(c.getMetaData(), table):
            statement = c.prepareStatement(delete_statement(table))
            statement.setString(1, batch_tag)
            statement.executeUpdate()
    finally:
        c.close()


def table_exists(metadata, table: str) -> bool:
    """Ask JDBC metadata for a table, ``name`` or ``schema.name``. Databases store unquoted names in either case."""
    schema, _, name = table.rpartition(".")
    return any(metadata.getTables(None, case(schema) or None, case(name), None).next() for case in (str, str.lower, str.upper))


def append_batch(
    df: DataFrame,
    conn: WarehouseConnection,
    table: str,
    batch_tag: str,
    writers: int = 8,
    batch_size: int = 10_000,
    delete: Callable[[WarehouseConnection, SparkSession, str, str], None] = delete_through_jdbc,
) -> None:
    """Append ``df`` to ``table`` under ``batch_tag``, replacing earlier rows of the
    same tag, which ``delete`` removes."""
    delete(conn, df.sparkSession, table, batch_tag)
    # A shuffle, so that only the writing is done by few tasks, not the work before it.
    tagged(df, batch_tag).repartition(writers).write.format("jdbc").options(**conn.jdbc_options(table, writers, batch_size)).mode("append").save()


class WarehouseBatchSink:
    """foreachBatch sink appending each micro-batch under the tag
    ``<query_name>:<batch_id>``: a replayed batch id replaces its rows."""

    def __init__(self, conn: WarehouseConnection, table: str, query_name: str, writers: int = 8, delete=delete_through_jdbc):
        self.conn, self.table, self.query_name, self.writers, self.delete = conn, table, query_name, writers, delete

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, self.conn, self.table, f"{self.query_name}:{batch_id}", self.writers, delete=self.delete)
