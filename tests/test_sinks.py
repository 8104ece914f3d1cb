"""Sinks and a small stream, on rows built here."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.brand_rules import BrandRule
from pulseboard.operators.sentiment import Lexicon
from pulseboard.schemas import TOPIC_MESSAGES
from pulseboard.sources.shared import shared_folder
from pulseboard.sources.topics import TopicSource, read_topic_stream
from pulseboard.streaming import jobs


def rows(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v long")


def failing(batch, batch_id):
    raise RuntimeError("target down (made up for the test)")


def test_joined_daily_table_keeps_newest_rows(spark, scratch):
    """Days of two months, a batch delivered twice, and an empty one."""
    table = jobs.JoinedDailyTable(
        spark, os.path.join(scratch, "s"), os.path.join(scratch, "t"), os.path.join(scratch, "joined")
    )
    d1, d2, d3 = datetime.date(2017, 6, 30), datetime.date(2017, 7, 1), datetime.date(2017, 7, 2)
    sales = "day date, revenue double, profit double, units long, lines long"
    tw = "day date, tweets long, complaints long, positives long, mean_score double"
    table.sales_sink(spark.createDataFrame([(d1, 10.0, 1.0, 1, 1), (d2, 20.0, 2.0, 2, 2), (d3, 5.0, 1.0, 1, 1)], sales), 0)
    table.tweets_sink(spark.createDataFrame([(d1, 3, 1, 1, 0.0)], tw), 0)
    for _ in range(2):
        table.tweets_sink(spark.createDataFrame([(d1, 4, 2, 1, 0.0), (d2, 1, 0, 1, 0.5)], tw), 1)
    table.sales_sink(spark.createDataFrame([], sales), 1)
    table.sales_sink(spark.createDataFrame([(d1, 11.0, 1.0, 1, 2)], sales), 2)
    got = {r["day"]: (r["revenue"], r["order_lines"], r["tweets"], r["complaints"])
           for r in jobs.read_joined(spark, os.path.join(scratch, "joined")).collect()}
    assert got == {d1: (11.0, 2, 4, 2), d2: (20.0, 2, 1, 0)}


def message(offset, payload):
    t = datetime.datetime(2017, 6, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(minutes=offset)
    return (offset, "cs_tweets", offset % 2, t, None, payload)


def test_tweet_stream_equals_batch_and_resumes(spark, scratch):
    # Made-up tweet messages for the test, odd ones included.
    payloads = [
        json.dumps({"tweet_id": 1, "inbound": True, "created_at": "Thu Jun 01 01:32:49 +0000 2017", "text": "acme is bad"}),
        json.dumps({"tweet_id": 2, "inbound": False, "created_at": "Thu Jun 01 01:33:49 +0000 2017", "text": "sorry"}),
        '{"tweet_id": 3, "inbound": true, "created_at": NaN, "text": "very good acme"}',
        '{"tweet_id": 4, "inbound": tr',
        None,
        json.dumps({"tweet_id": "5", "inbound": True, "created_at": "2017-06-01", "text": None}),
        json.dumps({"tweet_id": 1, "inbound": True, "created_at": "Thu Jun 01 01:32:49 +0000 2017", "text": "acme is bad"}),
    ]
    msgs = [message(i, p.encode() if p is not None else None) for i, p in enumerate(payloads)]
    folder = os.path.join(scratch, "topic")
    lexicon = Lexicon(polarity={"bad": -0.5, "good": 0.5}, intensifier={"very": 1.5}, negator={"not": -0.5})
    rules = [BrandRule(1, "Acme", "Retail", (), ("acme",), None)]
    target, ckpt = os.path.join(scratch, "facts"), os.path.join(scratch, "ckpt")

    def run():
        stream = read_topic_stream(spark, TopicSource("cs_tweets", folder=folder), max_files_per_trigger=1)
        q = jobs.start_table_stream(jobs.tweet_facts_from_messages(stream, lexicon, rules), target, ckpt, available_now=True)
        q.awaitTermination()

    spark.createDataFrame(msgs[:4], TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
    run()
    spark.createDataFrame(msgs[4:], TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
    run()
    run()
    got = spark.read.parquet(target)
    want = jobs.tweet_facts_from_messages(spark.createDataFrame(msgs, TOPIC_MESSAGES), lexicon, rules)
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0
    assert sorted(r["msg_offset"] for r in got.collect()) == [0, 2, 5, 6]
    labels = {r["msg_offset"]: (r["brand"], r["sentiment_label"]) for r in got.collect()}
    assert labels == {0: ("Acme", "Negative"), 2: ("Acme", "Positive"), 5: ("Unknown", "Neutral"), 6: ("Acme", "Negative")}


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_folder(spark) == configured.rstrip("/")
