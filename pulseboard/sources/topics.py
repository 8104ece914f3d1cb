"""Topics: where the order and tweet messages come from.

A topic is read either from Kafka (the production source) or from a folder of
Parquet files holding the message envelope (msg_offset, topic, msg_partition,
msg_time, msg_key, payload) -- how topics are landed for replay and offline runs.
Both give the same columns, so every job downstream is source-agnostic.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.json_codec import payload_text
from pulseboard.schemas import TOPIC_MESSAGES


@dataclass(frozen=True)
class TopicSource:
    """A topic to read. Give ``bootstrap_servers`` for Kafka, or ``folder`` for a
    landed topic. Extra Kafka options (security, client settings) go in ``options``."""

    topic: str
    bootstrap_servers: str | None = None
    folder: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if (self.bootstrap_servers is None) == (self.folder is None):
            raise ValueError("give exactly one of bootstrap_servers or folder")


def _kafka_envelope(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def kafka_options(source: TopicSource, **extra) -> dict:
    """Reader options for a Kafka topic, from its earliest retained message."""
    opts = {
        "kafka.bootstrap.servers": source.bootstrap_servers,
        "subscribe": source.topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    opts.update(source.options)
    opts.update({k: str(v) for k, v in extra.items() if v is not None})
    return opts


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All retained messages of a topic, as a batch DataFrame."""
    if source.folder is not None:
        return spark.read.schema(TOPIC_MESSAGES).parquet(source.folder)
    opts = kafka_options(source, endingOffsets="latest")
    return _kafka_envelope(spark.read.format("kafka").options(**opts).load())


def read_topic_stream(
    spark: SparkSession,
    source: TopicSource,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A topic as a stream from its earliest message.

    The intake of each micro-batch is capped by ``max_offsets_per_trigger`` on Kafka
    and by ``max_files_per_trigger`` on a landed folder, so a backlog drains in
    bounded steps instead of one huge batch. On Kafka, ``min_partitions`` splits the
    offset ranges of few topic partitions over more tasks, so a topic with one
    partition still enriches on many cores.
    """
    if source.folder is not None:
        reader = spark.readStream.schema(TOPIC_MESSAGES)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(source.folder)
    opts = kafka_options(source, maxOffsetsPerTrigger=max_offsets_per_trigger, minPartitions=min_partitions)
    return _kafka_envelope(spark.readStream.format("kafka").options(**opts).load())


def with_value_text(messages: DataFrame) -> DataFrame:
    """Envelope plus the payload as UTF-8 text (invalid bytes as U+FFFD)."""
    return messages.select("msg_offset", "msg_partition", "msg_time", payload_text(F.col("payload")).alias("value"))


def write_messages(messages: DataFrame, target: str | None = None, source: TopicSource | None = None) -> None:
    """Publish ``payload`` strings unkeyed: to a Kafka topic, or as JSON lines (one
    message per line) into a folder."""
    if source is not None and source.bootstrap_servers is not None:
        out = messages.select(F.col("payload").cast("binary").alias("value"))
        out.write.format("kafka").option("kafka.bootstrap.servers", source.bootstrap_servers).option(
            "topic", source.topic
        ).options(**source.options).save()
        return
    if target is None:
        raise ValueError("give a target folder or a Kafka topic")
    messages.select("payload").write.mode("append").text(target)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of a folder of JSON lines: (payload), one row each."""
    return spark.read.text(folder).select(F.col("value").alias("payload"))
