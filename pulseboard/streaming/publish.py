"""Publishing source rows as topic messages, incrementally.

New source rows arrive as new files in a folder. A run reads the files not seen
before (the file-source checkpoint is the saved progress), turns each row into one
unkeyed JSON message and appends the messages to a folder of JSON lines through the
exactly-once file sink, or to a Kafka topic. A first run with no checkpoint starts
from the beginning; a run that finds no new file publishes nothing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.plans.feeds import order_messages, tweet_messages
from pulseboard.schemas import ORDER_ROWS, TWEET_ROWS
from pulseboard.sources.topics import TopicSource


def publish_new_rows(
    spark: SparkSession,
    source_folder: str,
    schema: T.StructType,
    to_messages: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    target: str | None = None,
    topic: TopicSource | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Publish the rows of files added since the last run."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    messages = to_messages(reader.parquet(source_folder)).select("payload")
    if topic is not None and topic.bootstrap_servers is not None:
        out = messages.select(F.col("payload").cast("binary").alias("value"))
        writer = out.writeStream.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers).option(
            "topic", topic.topic
        ).options(**topic.options)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    else:
        if target is None:
            raise ValueError("give a target folder or a Kafka topic")
        query = (
            messages.writeStream.format("text")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(target)
        )
    query.awaitTermination()


def publish_new_order_rows(spark: SparkSession, source_folder: str, checkpoint: str, target: str) -> None:
    """Publish the order rows of new files as order messages (JSON lines)."""
    publish_new_rows(spark, source_folder, ORDER_ROWS, order_messages, checkpoint, target)


def publish_new_tweet_rows(spark: SparkSession, source_folder: str, checkpoint: str, target: str) -> None:
    """Publish the tweet rows of new files as tweet messages (JSON lines)."""
    publish_new_rows(spark, source_folder, TWEET_ROWS, tweet_messages, checkpoint, target)
