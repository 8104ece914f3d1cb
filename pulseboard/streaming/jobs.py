"""Streaming jobs: topic messages -> fact tables, and live daily and hourly rollups.

The decode and enrichment are the same DataFrame functions the batch jobs use
(stateless projections plus a stream-static broadcast join), so stream and batch
results agree row for row. Rollups are streaming aggregations in update mode: the
state store keeps one row per day (or hour and brand), restarts resume from the
checkpoint without double counting, and late messages update their own day -- no
watermark, because no lateness limit may drop a message.
"""

import threading
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.dates import utc_day
from pulseboard.operators.brand_rules import BrandRule
from pulseboard.operators.sentiment import Lexicon
from pulseboard.plans.facts import build_fact_sales, build_fact_tweets
from pulseboard.plans.feeds import decode_sales_messages, decode_tweet_messages
from pulseboard.plans.sales import sales_rollup
from pulseboard.plans.tweets import complaint_rollup


def sales_facts_from_messages(messages: DataFrame, first_names: DataFrame) -> DataFrame:
    """fact_sales rows keyed by msg_offset: one per message, broken ones included."""
    decoded = decode_sales_messages(messages)
    return build_fact_sales(decoded, first_names, key="msg_offset")


def tweet_facts_from_messages(messages: DataFrame, lexicon: Lexicon, rules: list[BrandRule]) -> DataFrame:
    """fact_tweets rows keyed by msg_offset: inbound messages only, filtered before
    the enrichment; no deduplication."""
    decoded = decode_tweet_messages(messages)
    return build_fact_tweets(decoded, lexicon, rules, key=["msg_offset"])


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_table_stream(
    df: DataFrame,
    target: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = False,
    interval: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table with Spark's exactly-once file sink."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, interval).start(target)


def start_batch_stream(
    df: DataFrame,
    sink,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = False,
    interval: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Hand every micro-batch to ``sink(batch_df, batch_id)``."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, interval).start()


def with_parsed_month(facts: DataFrame) -> DataFrame:
    """Add the UTC year and month of parsed_at, the partition keys of the tweet
    table (null for tweets whose time does not parse)."""
    day = utc_day(F.col("parsed_at"))
    return facts.withColumn("year", F.year(day)).withColumn("month", F.month(day))


def daily_sales_updates(sales_facts: DataFrame) -> DataFrame:
    """Streaming aggregation: revenue, profit, units and lines per order day."""
    return sales_rollup(sales_facts)


def daily_complaint_updates(tweet_facts: DataFrame) -> DataFrame:
    """Streaming aggregation: tweets, complaints, praise and mean score per day."""
    return complaint_rollup(tweet_facts)


def hourly_brand_complaints(tweet_facts: DataFrame) -> DataFrame:
    """Streaming aggregation: complaints per brand and UTC hour of parsed_at."""
    # Complaints are counted, not filtered: a filter would score every text a second time.
    negative = F.count_if(F.col("sentiment_label") == "Negative").alias("complaints")
    g = tweet_facts.groupBy(F.window("parsed_at", "1 hour").alias("w"), "brand").agg(negative)
    return g.where(F.col("complaints") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "brand", "complaints"
    )


class JoinedDailyTable:
    """Keeps the day-by-day join of the two daily rollups current.

    Each micro-batch brings the days that changed. They are added to the log of their
    side and joined with the other side's rows for those days only, so the work doesn't
    grow with history. Logs and table are partitioned by month and only ever appended to;
    the newest row of a day counts, so a batch delivered twice changes nothing. Both
    callbacks run in one driver process, so a lock serialises them."""

    def __init__(self, spark: SparkSession, sales_log: str, tweets_log: str, target: str):
        self.spark, self.sales, self.tweets, self.target = spark, sales_log, tweets_log, target
        self._lock = threading.Lock()
        self._version = 0

    def _add(self, rows: DataFrame, path: str) -> None:
        self._version = max(time.time_ns(), self._version + 1)
        dated = rows.withColumn("version", F.lit(self._version)).withColumn("month", F.date_format("day", "yyyy-MM"))
        dated.repartition("month").write.mode("append").partitionBy("month").parquet(path)

    def _latest(self, path: str, days: list) -> DataFrame | None:
        """The newest rows of these days; null if their months have none."""
        months = ",".join(sorted({f"{d:%Y-%m}" for d in days}))
        try:
            rows = self.spark.read.option("basePath", path).parquet(f"{path}/month={{{months}}}")
        except AnalysisException:
            return None
        return newest_days(rows.where(F.col("day").isin(days)))

    def _refresh(self, batch: DataFrame, own: str) -> None:
        self._add(batch, own)
        days = [r["day"] for r in batch.select("day").distinct().collect()]  # at most one row per calendar day
        revenue, complaints = (self._latest(path, days) for path in (self.sales, self.tweets)) if days else (None, None)
        if revenue is not None and complaints is not None:
            revenue = revenue.select("day", "revenue", F.col("lines").alias("order_lines"))
            self._add(revenue.join(complaints.select("day", "tweets", "complaints"), "day"), self.target)

    def _take(self, batch: DataFrame, own: str) -> None:
        batch.persist()
        try:
            with self._lock:
                self._refresh(batch, own)
        finally:
            batch.unpersist()

    def sales_sink(self, batch: DataFrame, batch_id: int) -> None:
        self._take(batch, self.sales)

    def tweets_sink(self, batch: DataFrame, batch_id: int) -> None:
        self._take(batch, self.tweets)


def newest_days(rows: DataFrame) -> DataFrame:
    """For each day, its row of the highest version."""
    values = [c for c in rows.columns if c not in ("day", "month", "version")]
    return rows.groupBy("day").agg(F.max_by(F.struct(*values), "version").alias("_v")).select("day", "_v.*")


def read_joined(spark: SparkSession, target: str) -> DataFrame:
    """A joined daily table as of now."""
    return newest_days(spark.read.parquet(target))


def run_until_either_ends(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until any of ``queries`` terminates, then stop the rest: the
    application ends when either stream ends. A failure of any query is raised."""
    try:
        while queries and all(q.isActive for q in queries):
            time.sleep(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
