"""Complaints that support left without a reply for a day, from the live tweet topic.

Each micro-batch adds its complaints and replies to a log, a few columns each, and the time
that the topic has reached. The alerts follow from the log whenever they are read. So a
timely reply that arrives late withdraws an alert, in whatever order messages come, and a
micro-batch delivered twice replaces its own rows."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.json_codec import decode_messages
from pulseboard.operators.brand_rules import BrandRule
from pulseboard.operators.sentiment import Lexicon
from pulseboard.plans.facts import enrich_tweets
from pulseboard.schemas import TWEET_MESSAGE_FIELDS
from pulseboard.streaming.sinks import ChangelogWriter

REPLY_WITHIN = datetime.timedelta(hours=24)


def plain_id(tweet_id: Column) -> Column:
    """A tweet id without the .0 that some producers write after whole numbers."""
    return F.regexp_replace(tweet_id, r"\.0$", "")


def support_events(messages: DataFrame, lexicon: Lexicon, rules: list[BrandRule]) -> DataFrame:
    """For each message when it was sent, and what it is: a complaint, a reply to the tweet `answers`, or neither (null)."""
    sent = ["msg_time", "msg_offset", "msg_partition"]
    decoded = decode_messages(messages, [*TWEET_MESSAGE_FIELDS, ("in_response_to_tweet_id", "answers", "number")], sent)
    # Only customers' texts are scored.
    tweets = enrich_tweets(decoded.withColumn("text", F.when(F.col("inbound"), F.col("text"))), lexicon, rules)
    complaint = F.col("inbound") & (F.col("sentiment_label") == "Negative") & F.col("tweet_id").isNotNull()
    event = F.when(complaint, "complaint").when(~F.col("inbound") & F.col("answers").isNotNull(), "reply")
    return tweets.select(
        *sent, F.when(F.col("parsed_at").isNotNull(), event).alias("event"), "tweet_id", plain_id(F.col("answers")).alias("answers"), "brand", "text", "parsed_at"
    )


@dataclass
class UnansweredComplaints:
    """The alerts of a stream of support events: a sink for micro-batches, readable at any time."""

    target: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ChangelogWriter(f"{self.target}/events")(batch.where(F.col("event").isNotNull()).drop("msg_time"), batch_id)
            ChangelogWriter(f"{self.target}/reached")(batch.agg(F.max("msg_time").alias("msg_time")), batch_id)
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per complaint whose day for a reply is over, without a reply in it. first_reply_at is a later one's time."""
        events = spark.read.parquet(f"{self.target}/events")
        reached = spark.read.parquet(f"{self.target}/reached").agg(F.max("msg_time")).first()[0]
        first = F.min_by(F.struct("brand", "text", F.col("parsed_at").alias("complained_at")), F.struct("parsed_at", "msg_offset", "msg_partition"))
        complaints = events.where("event = 'complaint'").groupBy("tweet_id").agg(first.alias("first")).select("tweet_id", "first.*")
        over = complaints.where(F.col("complained_at") + F.lit(REPLY_WITHIN) <= F.lit(reached))
        replies = events.where("event = 'reply'").select("answers", F.col("parsed_at").alias("replied_at")).distinct()
        to_it = (plain_id(F.col("tweet_id")) == F.col("answers")) & (F.col("replied_at") >= F.col("complained_at"))
        earliest = over.join(replies, to_it).groupBy("tweet_id").agg(F.min("replied_at").alias("first_reply_at"))
        late = F.col("first_reply_at").isNull() | (F.col("first_reply_at") > F.col("complained_at") + F.lit(REPLY_WITHIN))
        return over.join(earliest, "tweet_id", "left").where(late).select("tweet_id", "brand", "text", "complained_at", "first_reply_at")
