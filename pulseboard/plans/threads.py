"""Support conversations put together from the links between tweets and their replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.dates import parse_tweet_timestamp
from pulseboard.operators.components import components
from pulseboard.operators.sentiment import Lexicon, sentiment_score
from pulseboard.operators.sizing import spread
from pulseboard.sources.shared import saved
from pulseboard.sources.tables import read_table


def threads(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row per thread: all tweets that replies link, over any number of steps.

    A reply to a tweet that has no row of its own links through its id. Repeated rows
    count once. thread_id is the lowest tweet_id that has a row."""
    links = tweets.select(F.col("tweet_id").alias("a"), F.col("in_response_to_tweet_id").alias("b")).where("b is not null")
    groups = components(links).select(F.col("node").alias("tweet_id"), F.col("component").alias("thread"))
    complaint = F.col("inbound") & (sentiment_score(F.col("text"), lexicon) < 0)
    tweets = spread(tweets).select(
        "tweet_id", "author_id", "inbound", F.coalesce(complaint, F.lit(False)).alias("complaint"), parse_tweet_timestamp(F.col("created_at")).alias("at")
    )
    placed = tweets.join(groups, "tweet_id", "left").withColumn("thread", F.coalesce("thread", "tweet_id"))
    # Repeats are counted out in steps, so a very long thread is summed up before it meets in one task.
    placed = saved(placed)
    ids = placed.groupBy("thread", "tweet_id").agg(F.max("complaint").alias("complaint"), F.min("at").alias("first"), F.max("at").alias("last"))
    ids = ids.groupBy("thread").agg(
        F.min("tweet_id").alias("thread_id"),
        F.count("*").alias("tweets"),
        F.count_if("complaint").alias("complaints"),
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
    )
    people = placed.where("inbound is not null").select("thread", "author_id", "inbound").distinct()
    people = people.groupBy("thread").agg(F.count_if("inbound").alias("customers"), F.count_if(~F.col("inbound")).alias("agents"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return ids.join(people, "thread", "left").select("thread_id", "tweets", count("customers"), count("agents"), "complaints", "started_at", "ended_at")


def support_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every support conversation: who took part, how long it ran, how many complaints it holds."""
    lexicon = Lexicon.from_table(read_table(spark, data_dir, "polarity_words"))
    return threads(read_table(spark, data_dir, "tweet_rows"), lexicon)
