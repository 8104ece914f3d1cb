"""Topic feeds: decoding, quarantine of undecodable messages, feed quality reports
and the CSV-row -> message publishing step.

A feed is a table of messages with the topic envelope (msg_offset, topic,
msg_partition, msg_time, msg_key, payload), as read from a topic in batch or
stream.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.dates import parse_tweet_timestamp, utc_day
from pulseboard.functions.json_codec import (
    decode_messages,
    encode_json,
    nan_to_null,
    payload_problem,
    payload_text,
    typed_value,
    with_variant_fields,
)
from pulseboard.schemas import SALES_MESSAGE_FIELDS, TWEET_MESSAGE_FIELDS
from pulseboard.sources.shared import new_folder
from pulseboard.sources.tables import read_table
from pulseboard.sources.topics import read_messages, write_messages

QUANTILE_ACCURACY = 10_000


def decode_sales_messages(feed: DataFrame, keep=("msg_offset",)) -> DataFrame:
    """msg_offset plus the ten typed sales fields; broken messages stay, all null."""
    return decode_messages(feed, SALES_MESSAGE_FIELDS, keep)


def decode_tweet_messages(feed: DataFrame, keep=("msg_offset",)) -> DataFrame:
    """msg_offset plus the four typed tweet fields; broken messages stay, all null."""
    return decode_messages(feed, TWEET_MESSAGE_FIELDS, keep)


def json_decode_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order message of the folder's order feed, decoded into the ten typed sales fields."""
    return decode_sales_messages(read_table(spark, data_dir, "order_feed"))


def json_decode_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tweet message of the folder's tweet feed, decoded into the four typed tweet fields."""
    return decode_tweet_messages(read_table(spark, data_dir, "tweet_feed"))


def with_problem(feed: DataFrame) -> DataFrame:
    """Add ``reason``: why the payload is not a decodable JSON object (null if it is)."""
    return feed.withColumn("reason", payload_problem(F.col("payload")))


def quarantined(feed: DataFrame) -> DataFrame:
    """Messages that cannot be decoded at all, with the reason and the payload text."""
    flagged = with_problem(feed).where(F.col("reason").isNotNull())
    return flagged.select("msg_offset", "msg_time", "reason", payload_text(F.col("payload")).alias("value"))


def decodable(feed: DataFrame) -> DataFrame:
    """Messages whose payload is a JSON object: the ones that go on to the facts."""
    return with_problem(feed).where(F.col("reason").isNull()).drop("reason")


def split_feed(feed: DataFrame, fields, quarantine: str, target: str) -> None:
    """Write the messages that cannot be decoded to ``quarantine``, and the decoded fields of all others to ``target``."""
    quarantined(feed).write.mode("append").parquet(quarantine)
    decode_messages(decodable(feed), fields).write.mode("append").parquet(target)


def _quarantine_job(spark: SparkSession, data_dir: str, table: str, fields) -> DataFrame:
    folder = new_folder(spark, table)
    split_feed(read_table(spark, data_dir, table), fields, f"{folder}/quarantine", f"{folder}/decoded")
    return spark.read.parquet(f"{folder}/quarantine")


def order_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the order feed into two new tables; returns the one of messages that cannot be decoded, with reason and text."""
    return _quarantine_job(spark, data_dir, "order_feed", SALES_MESSAGE_FIELDS)


def tweet_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the tweet feed into two new tables; returns the one of messages that cannot be decoded, with reason and text."""
    return _quarantine_job(spark, data_dir, "tweet_feed", TWEET_MESSAGE_FIELDS)


def field_errors(feed: DataFrame, fields) -> DataFrame:
    """Per topic and field: values present (not JSON null), bare NaN values, and
    other present values of the wrong kind, over the decodable messages."""
    # Decodable = valid UTF-8 and a JSON object; the object test comes with the parse.
    checked = feed.withColumn("_utf8_ok", F.is_valid_utf8(F.col("payload").cast("string")))
    v = with_variant_fields(checked, "payload", fields, ["topic", "_utf8_ok"]).where(F.col("_ok") & F.col("_utf8_ok"))
    sums = []
    for i, (key, _, kind) in enumerate(fields):
        val, k = F.col(f"_v{i}"), F.col(f"_k{i}")
        present = k.isNotNull() & (k != "VOID")
        nan = k.isin("DOUBLE", "FLOAT") & F.isnan(F.try_variant_get(val, "$", "double"))
        bad = present & ~nan & typed_value(val, kind, k, F.col("_text"), key).isNull()
        sums += [F.count_if(present).alias(f"p{i}"), F.count_if(nan).alias(f"n{i}"), F.count_if(bad).alias(f"b{i}")]
    # Counts are summed per topic first (map-side), then the one row per topic is
    # unpivoted into one row per field.
    per_topic = v.groupBy("topic").agg(*sums)
    rows = F.array(
        *[
            F.struct(
                F.lit(key).alias("field"),
                F.col(f"p{i}").alias("present"),
                F.col(f"n{i}").alias("nan"),
                F.col(f"b{i}").alias("bad_type"),
            )
            for i, (key, _, _) in enumerate(fields)
        ]
    )
    long = per_topic.select("topic", F.explode(rows).alias("f")).select("topic", "f.*")
    return long.where((F.col("present") > 0) | (F.col("nan") > 0) | (F.col("bad_type") > 0))


def field_decode_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and field: present values, bare NaN values and values of the wrong kind."""
    orders = field_errors(read_table(spark, data_dir, "order_feed"), SALES_MESSAGE_FIELDS)
    tweets = field_errors(read_table(spark, data_dir, "tweet_feed"), TWEET_MESSAGE_FIELDS)
    return orders.unionByName(tweets)


def repeated_payloads(feed: DataFrame) -> DataFrame:
    """Payloads sent two or more times on a topic (compared byte for byte)."""
    g = feed.where(F.col("payload").isNotNull()).groupBy("topic", "payload").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.min("msg_time").alias("first_time"),
        F.max("msg_time").alias("last_time"),
    )
    return g.where(F.col("copies") >= 2).select(
        "topic", "first_offset", "last_offset", "copies", "first_time", "last_time",
        payload_text(F.col("payload")).alias("payload"),
    )


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent more than once on either topic, with their offsets and times."""
    both = read_table(spark, data_dir, "order_feed").unionByName(read_table(spark, data_dir, "tweet_feed"))
    return repeated_payloads(both)


def arrival_lag(feed: DataFrame) -> DataFrame:
    """(msg_time, lag seconds) of all tweet messages; the lag is null if the creation time does not parse."""
    decoded = decode_tweet_messages(feed, keep=("msg_time",))
    timed = decoded.select("msg_time", parse_tweet_timestamp(F.col("created_at")).alias("parsed_at"))
    return timed.select("msg_time", (F.unix_seconds("msg_time") - F.unix_seconds("parsed_at")).alias("lag"))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: messages, and approximate p50/p90/p99 of the lag
    between a tweet's creation and its message's arrival, in seconds."""
    lags = arrival_lag(read_table(spark, data_dir, "tweet_feed"))
    # Messages without a lag drop out after counting: a filter on it before would parse every payload twice.
    g = lags.groupBy(utc_day(F.col("msg_time")).alias("day")).agg(
        F.count("lag").alias("messages"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    ).where(F.col("messages") > 0)
    return g.select("day", "messages", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- publishing


ORDER_MESSAGE_KEYS = [
    ("Row ID", "row_id"),
    ("Order ID", "order_id"),
    ("Order Date", "order_date"),
    ("Customer Name", "customer_name"),
    ("Category", "category"),
    ("Sub-Category", "sub_category"),
    ("Sales", "sales"),
    ("Quantity", "quantity"),
    ("Discount", "discount"),
    ("Profit", "profit"),
    ("State", "state"),
]

TWEET_MESSAGE_KEYS = [
    ("tweet_id", "tweet_id"),
    ("author_id", "author_id"),
    ("inbound", "inbound"),
    ("created_at", "created_at"),
    ("text", "text"),
    ("response_tweet_id", "response_tweet_id"),
    ("in_response_to_tweet_id", "in_response_to_tweet_id"),
]


def _message_value(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return nan_to_null(c) if dict(df.dtypes)[name] in ("double", "float") else c


def order_messages(orders: DataFrame) -> DataFrame:
    """(row_id, payload): one JSON message per sales row, nulls as JSON null."""
    payload = encode_json([(key, _message_value(orders, col)) for key, col in ORDER_MESSAGE_KEYS])
    return orders.select("row_id", payload.alias("payload"))


def tweet_messages(tweets: DataFrame) -> DataFrame:
    """(payload): one JSON message per tweets row, tweet_id as a JSON number."""
    payload = encode_json([(key, _message_value(tweets, col)) for key, col in TWEET_MESSAGE_KEYS])
    return tweets.select(payload.alias("payload"))


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends the message of every sales row to a new folder of JSON lines; returns what arrived, as (row_id, payload)."""
    folder = new_folder(spark, "order_messages")
    write_messages(order_messages(read_table(spark, data_dir, "order_rows")), folder)
    row_id = F.from_json("payload", "`Row ID` bigint").getField("Row ID")
    return read_messages(spark, folder).select(row_id.alias("row_id"), "payload")


def publish_tweet_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends the message of every tweets row to a new folder of JSON lines; returns what arrived, as (payload)."""
    folder = new_folder(spark, "tweet_messages")
    write_messages(tweet_messages(read_table(spark, data_dir, "tweet_rows")), folder)
    return read_messages(spark, folder)


def order_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows that didn't reach the topic exactly once, and delivered ones that no row stands for.

    problem is foreign (delivered, but not an order row), lost (never delivered) or
    repeated (delivered by several messages). Only row numbers are compared."""
    feed = read_table(spark, data_dir, "order_feed")
    delivered = decode_messages(feed, [("Row ID", "row_id", "bigint")]).where(F.col("row_id").isNotNull())
    # Messages are counted before the join, so a row sent very often takes no more room than others.
    delivered = delivered.groupBy("row_id").agg(
        F.count("*").alias("copies"), F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset")
    )
    known = read_table(spark, data_dir, "order_rows").select("row_id").distinct().withColumn("known", F.lit(True))
    problem = (
        F.when(F.col("known").isNull(), "foreign").when(F.col("copies").isNull(), "lost").when(F.col("copies") > 1, "repeated")
    )
    both = known.join(delivered, "row_id", "full").withColumn("problem", problem).where(F.col("problem").isNotNull())
    copies = F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies")
    return both.select("row_id", "problem", copies, "first_offset", "last_offset")
