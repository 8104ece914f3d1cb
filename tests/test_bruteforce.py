"""Jobs without reference SQL, checked against brute-force Python over the whole
tables, exact round trips, or the exact statistic they approximate."""

import collections
import datetime
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulseboard.plans import feeds, sales, tweets
from pulseboard.schemas import SALES_MESSAGE_FIELDS, TWEET_MESSAGE_FIELDS
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def feed_rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


class _Bad(Exception):
    pass


def _no_other_constants(token):
    if token == "NaN":
        return float("nan")
    raise _Bad(token)


def parse_object(payload):
    """(reason, object): the brute-force form of the decodability rules."""
    if payload is None:
        return "null", None
    if len(payload) == 0:
        return "empty", None
    try:
        text = payload.decode("utf-8")
        reason = None
    except UnicodeDecodeError:
        text = payload.decode("utf-8", errors="replace")
        reason = "bad_utf8"
    try:
        obj = json.loads(text, parse_constant=_no_other_constants, parse_float=lambda s: ("num", s),
                         parse_int=lambda s: ("int", s))
    except (ValueError, _Bad):
        return reason or "unparseable", None
    if not isinstance(obj, dict):
        return reason or "not_object", None
    return reason, obj


def typed(value, kind):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    is_num = isinstance(value, tuple)
    if kind == "string":
        if isinstance(value, str):
            return value
        return value[1] if is_num else None
    if kind == "double":
        return float(value[1]) if is_num else None
    if kind == "int":
        if is_num and value[0] == "int" and -2**31 <= int(value[1]) < 2**31:
            return int(value[1])
        return None
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    raise ValueError(kind)


def brute_decode(rows, fields):
    out = []
    for r in rows:
        _, obj = parse_object(r["payload"])
        vals = [typed(obj.get(key), kind) if obj is not None else None for key, _, kind in fields]
        out.append((r["msg_offset"], *vals))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_decode_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    for job, table, fields in [
        (feeds.json_decode_sales, "order_feed", SALES_MESSAGE_FIELDS),
        (feeds.json_decode_tweets, "tweet_feed", TWEET_MESSAGE_FIELDS),
    ]:
        names, got = spark_rows(job(spark, folder))
        want = brute_decode(feed_rows(folder, table), fields)
        assert_same_rows(names, got, ["msg_offset", *[n for _, n, _ in fields]], want, f"{table} at {scale}")


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    for job, table in [(feeds.order_feed_quarantine, "order_feed"), (feeds.tweet_feed_quarantine, "tweet_feed")]:
        want = []
        for r in feed_rows(folder, table):
            reason, _ = parse_object(r["payload"])
            if reason is not None:
                value = None if r["payload"] is None else r["payload"].decode("utf-8", errors="replace")
                want.append((r["msg_offset"], r["msg_time"], reason, value))
        names, got = spark_rows(job(spark, folder))
        assert_same_rows(names, got, ["msg_offset", "msg_time", "reason", "value"], want, f"{table} at {scale}")


@pytest.mark.parametrize("scale", SCALES)
def test_field_errors_match_brute_force(spark, scale):
    folder = data_dir(scale)
    want = []
    for table, fields in [("order_feed", SALES_MESSAGE_FIELDS), ("tweet_feed", TWEET_MESSAGE_FIELDS)]:
        counts = collections.defaultdict(lambda: [0, 0, 0])
        for r in feed_rows(folder, table):
            reason, obj = parse_object(r["payload"])
            if reason is not None:
                continue
            for key, _, kind in fields:
                if key not in obj or obj[key] is None:
                    continue
                c = counts[(r["topic"], key)]
                c[0] += 1
                v = obj[key]
                if isinstance(v, float) and math.isnan(v):
                    c[1] += 1
                elif typed(v, kind) is None:
                    c[2] += 1
        want += [(t, k, *c) for (t, k), c in counts.items() if any(c)]
    names, got = spark_rows(feeds.field_decode_errors(spark, folder))
    assert_same_rows(names, got, ["topic", "field", "present", "nan", "bad_type"], want, scale)


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_messages_match_brute_force(spark, scale):
    folder = data_dir(scale)
    groups = collections.defaultdict(list)
    for table in ["order_feed", "tweet_feed"]:
        for r in feed_rows(folder, table):
            if r["payload"] is not None:
                groups[(r["topic"], r["payload"])].append(r)
    want = []
    for (topic, payload), rs in groups.items():
        if len(rs) >= 2:
            offs, times = [r["msg_offset"] for r in rs], [r["msg_time"] for r in rs]
            want.append((topic, min(offs), max(offs), len(rs), min(times), max(times), payload.decode("utf-8", errors="replace")))
    names, got = spark_rows(feeds.duplicate_messages(spark, folder))
    assert_same_rows(names, got, list(names), want, scale)


def test_published_messages_round_trip(spark, sf001):
    msgs = feeds.publish_order_messages(spark, sf001)
    for r in msgs.select("payload").collect():
        json.loads(r["payload"], parse_constant=lambda t: pytest.fail(f"bare {t} in a payload"))
    as_feed = msgs.select(F.col("row_id").alias("msg_offset"), F.col("payload").cast("binary").alias("payload"))
    back = feeds.decode_sales_messages(as_feed).withColumnRenamed("msg_offset", "row_id")
    src = spark.read.parquet(os.path.join(sf001, "order_rows.parquet"))
    src = src.select("row_id", *[F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c) for c, t in src.dtypes if c != "row_id"])
    g, w = spark_rows(back), spark_rows(src.select(*back.columns))
    assert_same_rows(g[0], g[1], w[0], w[1], "order messages")
    tw = feeds.publish_tweet_messages(spark, sf001).select(F.lit(0).cast("long").alias("msg_offset"), F.col("payload").cast("binary").alias("payload"))
    back_t = feeds.decode_tweet_messages(tw).drop("msg_offset")
    src_t = spark.read.parquet(os.path.join(sf001, "tweet_rows.parquet")).select(
        F.col("tweet_id").cast("string").alias("tweet_id"), "inbound", "created_at", "text")
    g, w = spark_rows(back_t), spark_rows(src_t)
    assert_same_rows(g[0], g[1], w[0], w[1], "tweet messages")


def _rank_ok(values, got, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * n + 1


def test_sales_quantiles_within_rank_tolerance(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "order_rows.parquet")).where("sales IS NOT NULL AND NOT isnan(sales)")
    by_cat = collections.defaultdict(list)
    for r in rows.select("category", "sales").collect():
        by_cat[r["category"]].append(r["sales"])
    for r in sales.sales_quantiles_by_category(spark, sf001).collect():
        vals = by_cat[r["category"]]
        assert r["lines"] == len(vals)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], q), (r["category"], col)
        assert r["p25"] <= r["p50"] <= r["p75"] <= r["p99"]


def test_arrival_lags_within_rank_tolerance(spark, sf001):
    lags = feeds.arrival_lag(spark.read.parquet(os.path.join(sf001, "tweet_feed.parquet")))
    from pulseboard.functions.dates import utc_day

    by_day = collections.defaultdict(list)
    for r in lags.select(utc_day(F.col("msg_time")).alias("day"), "lag").where("lag is not null").collect():
        by_day[r["day"]].append(r["lag"])
    for r in feeds.arrival_lag_quantiles(spark, sf001).collect():
        vals = by_day[r["day"]]
        assert r["messages"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], q), (r["day"], col)


def test_approx_distinct_within_tolerance(spark, sf001):
    from pulseboard.functions.dates import parse_tweet_timestamp, utc_day

    orders = sales._dated_orders(spark, sf001).select(F.col("parsed_date").alias("day"), F.col("customer_name").alias("who"))
    inbound = spark.read.parquet(os.path.join(sf001, "tweet_rows.parquet")).where("inbound")
    authors = inbound.select(utc_day(parse_tweet_timestamp(F.col("created_at"))).alias("day"), F.col("author_id").alias("who"))
    for job, people, col, cap in [
        (sales.approx_distinct_customers_daily, orders, "customers", "lines"),
        (tweets.approx_distinct_authors_daily, authors, "authors", "tweets"),
    ]:
        found = {r["day"]: r for r in job(spark, sf001).collect()}
        assert found and all(r[col] <= r[cap] for r in found.values())
        exact = people.dropna().groupBy("day").agg(F.countDistinct("who").alias("n")).collect()
        close = sum(abs(found[r["day"]][col] - r["n"]) <= 0.05 * r["n"] for r in exact)
        assert close >= 0.95 * len(exact)


def test_shipped_rules_are_clean(spark, sf001):
    assert tweets.rules_validation(spark, sf001).count() == 0


TWEET_TIME = re.compile(r"(?i:mon|tue|wed|thu|fri|sat|sun) [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}")


def python_tweet_time(value):
    if value is None or not TWEET_TIME.fullmatch(value):
        return None
    try:
        return datetime.datetime.strptime(value[4:], "%b %d %H:%M:%S %z %Y").timestamp()
    except ValueError:
        return None


def test_reply_latency_matches_brute_force(spark, sf001):
    inbound = [
        (r["tweet_id"], r["brand"], r["parsed_at"].replace(tzinfo=datetime.timezone.utc).timestamp())
        for r in tweets.fact_tweets(spark, sf001).where("parsed_at IS NOT NULL AND tweet_id IS NOT NULL").collect()
    ]
    first = {}
    for r in feed_rows(sf001, "tweet_rows"):
        if r["inbound"] is False and r["in_response_to_tweet_id"] is not None:
            t = python_tweet_time(r["created_at"])
            if t is not None:
                key = str(r["in_response_to_tweet_id"])
                first[key] = min(first.get(key, t), t)
    per_brand = collections.defaultdict(list)
    for tid, brand, at in inbound:
        per_brand[brand].append((first[tid] - at) / 60.0 if tid in first else None)
    got = {r["brand"]: r for r in tweets.reply_latency_by_brand(spark, sf001).collect()}
    assert set(got) == set(per_brand)
    for brand, delays in per_brand.items():
        r = got[brand]
        answered = [d for d in delays if d is not None]
        assert r["tweets"] == len(delays) and r["answered"] == len(answered), brand
        if answered:
            assert math.isclose(r["within_hour_share"], sum(d <= 60 for d in answered) / len(answered))
            assert _rank_ok(answered, r["p50_minutes"], 0.5) and _rank_ok(answered, r["p90_minutes"], 0.9), brand
        else:
            assert r["p50_minutes"] is None and r["within_hour_share"] is None
