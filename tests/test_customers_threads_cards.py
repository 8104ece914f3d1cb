"""Customer scores, conversations, complaint spikes, the delivery audit and dashboard cards against plain Python."""

import collections
import datetime
import json
import math

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.dates import utc_day
from pulseboard.plans import customers, dashboard, facts, feeds, threads, tweets
from pulseboard.sources.tables import read_table
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_customer_scores(spark, scale):
    folder = data_dir(scale)
    lines = facts.with_order_date(read_table(spark, folder, "order_rows")).where("customer_name is not null and parsed_date is not null").collect()
    last, orders, revenue = {}, collections.defaultdict(set), collections.defaultdict(list)
    for r in lines:
        name = r["customer_name"]
        last[name] = max(last.get(name, r["parsed_date"]), r["parsed_date"])
        orders[name].add(r["order_id"])
        revenue[name] += [] if r["sales"] is None or math.isnan(r["sales"]) else [r["sales"]]
    latest = max(last.values())
    values = {n: ((latest - last[n]).days, len(orders[n]), round(math.fsum(revenue[n]), 4)) for n in last}
    columns = list(zip(*values.values(), strict=True))
    ranked = [sorted(-x for x in columns[0]), sorted(columns[1]), sorted(columns[2])]
    score = lambda i, x: 1 + 5 * sum(y < x for y in ranked[i]) // len(values)
    expected = {n: (*v, score(0, -v[0]), score(1, v[1]), score(2, v[2])) for n, v in values.items()}
    found = {r["customer_name"]: tuple(r)[1:] for r in customers.customer_rfm(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(found[n] == pytest.approx(expected[n], abs=1e-4) for n in expected)


def test_threads_with_loops_chains_and_missing_tweets(spark):
    """All tweets are made up."""
    at = "Fri Sep 15 04:{:02d}:00 +0000 2017".format
    rows = [(i, "a", i % 2 == 0, at(i), "bad", None, i - 1 if i > 1 else None) for i in range(1, 60)]  # one long chain
    rows += [(100, "c", True, at(1), "bad", None, 101), (101, "Care", False, at(3), "bad", None, 100), (101, "Care", False, at(3), "bad", None, 100)]
    rows += [(200, "d", True, None, "fine", None, 999), (201, "e", None, at(2), "bad", None, 999)]  # both answer a tweet without a row
    rows += [(300, "f", True, None, None, None, 300)]
    table = spark.createDataFrame(rows, "tweet_id bigint, author_id string, inbound boolean, created_at string, text string, response_tweet_id string, in_response_to_tweet_id bigint")
    found = {r["thread_id"]: tuple(r)[1:] for r in threads.threads(table, threads.Lexicon({"bad": -0.5})).collect()}
    time = lambda m: datetime.datetime(2017, 9, 15, 4, m)
    assert found == {
        1: (59, 1, 1, 29, time(1), time(59)),
        100: (2, 1, 1, 1, time(1), time(3)),
        200: (2, 1, 0, 0, time(2), time(2)),
        300: (1, 1, 0, 0, None, None),
    }


@pytest.mark.parametrize("scale", SCALES)
def test_threads_hold_every_tweet_once(spark, scale):
    found = threads.support_threads(spark, data_dir(scale))
    rows = read_table(spark, data_dir(scale), "tweet_rows").select("tweet_id").distinct()
    assert found.agg(F.sum("tweets")).first()[0] == rows.count()


def test_a_count_on_the_limit_is_no_spike(spark):
    """Made-up complaints: 7 of 28 days with four, so mean 1 and deviation 3 ** 0.5; and a day of one after none."""
    start = datetime.date(2017, 6, 1)
    count = {("on", 4 * i): 4 for i in range(7)} | {("on", 28): 6, ("on", 29): 7, ("steady", 30): 1} | {("flat", i): 2 for i in range(40)} | {("early", 27): 99}
    rows = [(b, datetime.datetime.combine(start + datetime.timedelta(d), datetime.time(12)), "Negative") for (b, d), n in count.items() for _ in range(n)]
    rows += [("on", None, "Negative"), ("steady", rows[0][1], "Positive")]
    found = tweets.complaint_spikes(spark.createDataFrame(rows, "brand string, parsed_at timestamp, sentiment_label string")).collect()
    expected = set()
    for (brand, day), n in count.items():
        before = [count.get((brand, day - i), 0) for i in range(1, 29)]
        mean = sum(before) / 28
        if day >= 28 and n > mean + 3 * math.sqrt(sum((x - mean) ** 2 for x in before) / 28) + 1e-9:
            expected.add((start + datetime.timedelta(day), brand, n, mean))
    assert set(map(tuple, found)) == expected and ("steady", 1) in {(r["brand"], r["complaints"]) for r in found}
    assert "flat" not in {r["brand"] for r in found}


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_audit(spark, scale):
    folder = data_dir(scale)
    delivered = collections.defaultdict(list)
    for r in read_table(spark, folder, "order_feed").collect():
        try:
            message = json.loads(bytes(r["payload"] or b"").decode(errors="replace"))
        except ValueError:
            continue
        number = message.get("Row ID") if isinstance(message, dict) else None
        if type(number) is int:
            delivered[number].append(r["msg_offset"])
    known = {r["row_id"] for r in read_table(spark, folder, "order_rows").collect()}
    expected = {n: ("lost", 0, None, None) for n in known - delivered.keys()}
    for n, at in delivered.items():
        if n not in known or len(at) > 1:
            expected[n] = ("repeated" if n in known else "foreign", len(at), min(at), max(at))
    assert {r["row_id"]: tuple(r)[1:] for r in feeds.order_delivery_audit(spark, folder).collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_every_card_equals_its_own_query(spark, scale):
    folder = data_dir(scale)
    sources = {"fact_sales": facts.fact_sales_batch(spark, folder).withColumn("day", F.col("parsed_date")), "fact_tweets": facts.fact_tweets_batch(spark, folder).withColumn("day", utc_day(F.col("parsed_at")))}
    rows = {name: [r.asDict() for r in fact.collect()] for name, fact in sources.items()}
    found = collections.defaultdict(dict)
    for r in dashboard.dashboard_refresh(spark, folder).collect():
        found[r["card_id"]][r["period"], r["breakout"]] = r["value"]
    for card in read_table(spark, folder, "dashboard_cards").collect():
        groups = collections.defaultdict(list)
        for r in rows[card["fact"]]:
            period = None if card["grain"] == "none" else r["day"] and r["day"].replace(day=1) if card["grain"] == "month" else r["day"]
            if (card["grain"] == "none" or period) and (card["filter_column"] is None or r[card["filter_column"]] == card["filter_value"]):
                value = 1 if card["measure"] == "*" else r[card["measure"]]
                groups[period, r[card["breakout"]] if card["breakout"] else None] += [] if value is None else [value]
        total = {"count": len, "sum": lambda x: sum(x) if x else None, "mean": lambda x: sum(x) / len(x) if x else None}[card["aggregate"]]
        assert found[card["card_id"]] == pytest.approx({k: total(v) for k, v in groups.items()}), card["title"]


def test_unknown_columns_are_refused(spark):
    card = {"card_id": 1, "title": "t", "aggregate": "sum", "measure": "nothing", "grain": "day", "breakout": None, "filter_column": None}
    with pytest.raises(ValueError, match="nothing"):
        dashboard.draw_cards(spark.range(1), F.current_date(), [card])
