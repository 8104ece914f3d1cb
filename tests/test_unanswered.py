"""Alerts on unanswered complaints against plain Python, on made-up messages and on whole topics."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.sentiment import Lexicon
from pulseboard.plans.facts import tweet_lookups
from pulseboard.sources.tables import read_table
from pulseboard.streaming.unanswered import UnansweredComplaints, support_events
from tests.conftest import data_dir

DAY = datetime.timedelta(days=1)
START = datetime.datetime(2017, 9, 15)


def test_alerts_on_made_up_messages(spark, scratch):
    at = lambda hours: (START + datetime.timedelta(hours=hours)).strftime("%a %b %d %H:%M:%S +0000 %Y")
    complaint = lambda i, hours: {"tweet_id": i, "inbound": True, "created_at": at(hours), "text": "bad"}
    reply = lambda to, hours: {"tweet_id": 0, "inbound": False, "created_at": at(hours), "text": "bad", "in_response_to_tweet_id": to}
    first = [complaint(i, 1) for i in (1, 2, 3, 4, 5, 6)] + [complaint(7, 30), complaint(2, 5), reply(2, 25), reply(3, 25.001), reply(4, 0.5), reply("5", 2)]
    later = [reply(6.0, 3), complaint(8, 25), "broken"]
    rows = [(i, 0, START + 2 * DAY, json.dumps(x).encode()) for i, x in enumerate(first + later)]
    messages = spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, msg_time timestamp, payload binary")
    events = support_events(messages, Lexicon({"bad": -0.5}), [])
    alerts = UnansweredComplaints(f"{scratch}/alerts")
    hours = lambda h: START + datetime.timedelta(hours=h)
    late = datetime.datetime(2017, 9, 16, 1, 0, 3)
    expected = {"1": (hours(1), None), "3": (hours(1), late), "4": (hours(1), None), "5": (hours(1), None), "6": (hours(1), None)}
    for batch, part in ((0, F.col("msg_offset") < len(first)), (1, F.col("msg_offset") >= len(first)), (0, F.col("msg_offset") < len(first))):
        alerts(events.where(part), batch)
        if batch == 1:
            # The reply to 6 came late but was written in time.
            del expected["6"]
        assert {r["tweet_id"]: (r["complained_at"], r["first_reply_at"]) for r in alerts.read(spark).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_of_a_whole_topic(spark, scratch, scale):
    folder = data_dir(scale)
    feed = read_table(spark, folder, "tweet_feed")
    events = support_events(feed, *tweet_lookups(spark, folder))
    alerts = UnansweredComplaints(f"{scratch}/alerts")
    for batch in (0, 1, 2):
        alerts(events.where(F.col("msg_offset") % 3 == batch), batch)
    rows = events.collect()
    reached = max(r["msg_time"] for r in rows)
    complaints, replies = {}, {}
    for r in sorted((r for r in rows if r["event"] == "complaint"), key=lambda r: (r["parsed_at"], r["msg_offset"], r["msg_partition"])):
        complaints.setdefault(r["tweet_id"], r)
    for r in rows:
        if r["event"] == "reply":
            replies.setdefault(r["answers"], []).append(r["parsed_at"])
    expected = set()
    for i, r in complaints.items():
        answered = min((x for x in replies.get(i, ()) if x >= r["parsed_at"]), default=None)
        if r["parsed_at"] + DAY <= reached and (answered is None or answered > r["parsed_at"] + DAY):
            expected.add((i, r["brand"], r["text"], r["parsed_at"], answered))
    found = [tuple(r) for r in alerts.read(spark).collect()]
    assert replies and found and len(found) == len(set(found)) and set(found) == expected
