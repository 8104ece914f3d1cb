"""Basket rules, name matches, demand forecasts and current sales lines against plain Python."""

import collections
import datetime
import itertools

import pytest
from pyspark.sql import functions as F

from pulseboard.plans import baskets, demand, facts, names
from pulseboard.sources.tables import read_table
from pulseboard.streaming.order_lines import CurrentLines, order_lines_from_messages
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_matches(lines):
    orders = collections.defaultdict(set)
    for name, order in lines:
        if name is not None and name.strip():
            orders[name].add(order)
    forms = {name: " ".join(name.lower().split()) for name in orders}
    return {
        (a, b, int(forms[a] != forms[b]), len(orders[a] - {None}), len(orders[b] - {None}))
        for a, b in itertools.combinations(sorted(orders, key=str.encode), 2)
        if abs(len(forms[a]) - len(forms[b])) < 2 and (forms[a] == forms[b] or within_one_edit(forms[a], forms[b]))
    }


def test_name_matches_on_made_up_names(spark):
    made = ["Ann Lee", " Ann  Lee", "ann lee", "Ann, Lee", "Dr. Ann Lee", "Anm Lee", "An Lee", "Ann Ele", "aab", "ab", "aaab", "a", "b", "é", "🙂", "🙂a", " ", "", None, "x" * 3000, "x" * 2999 + "y"]
    lines = [(name, f"o{i % 7}") for i, name in enumerate(made * 2)]
    found = [tuple(r) for r in names.match_names(spark.createDataFrame(lines, "customer_name string, order_id string")).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_matches(lines)


def test_name_matches_broadcast_no_names(spark):
    """A broadcast would pass every letter of every name through the driver."""
    lines = spark.createDataFrame([("Ann Lee", "o1"), ("Anm Lee", "o2")], "customer_name string, order_id string")
    plan = names.match_names(lines)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("scale", SCALES)
def test_name_matches(spark, scale):
    lines = [tuple(r) for r in read_table(spark, data_dir(scale), "order_rows").select("customer_name", "order_id").collect()]
    found = [tuple(r) for r in names.customer_name_matches(spark, data_dir(scale)).collect()]
    assert found and len(found) == len(set(found)) and set(found) == plain_matches(lines)


@pytest.mark.parametrize("scale", SCALES)
def test_basket_rules(spark, scale):
    orders = collections.defaultdict(set)
    for r in read_table(spark, data_dir(scale), "order_rows").collect():
        if r["sub_category"] is not None:
            orders[r["order_id"]].add(r["sub_category"])
    total, counts = len(orders), {}
    level = {frozenset([x]) for items in orders.values() for x in items}
    while level:
        found = {s: sum(s <= items for items in orders.values()) for s in level}
        frequent = {s: n for s, n in found.items() if 1000 * n >= total}
        counts |= frequent
        longer = {s | {x} for s in frequent for t in frequent for x in t - s if len(s - t) == 1}
        level = {s for s in longer if all(s - {x} in frequent for x in s)}
    expected = {}
    for s, n in counts.items():
        for x in s if len(s) > 1 else ():
            confidence = n / counts[s - {x}]
            expected[tuple(sorted(s - {x}, key=str.encode)), x] = (n, n / total, confidence, confidence / (counts[frozenset([x])] / total))
    rows = baskets.bought_together(spark, data_dir(scale)).collect()
    found = {(tuple(r["antecedent"]), r["consequent"]): tuple(r)[2:] for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_forecast_beats_the_last_four_weeks(spark, scale):
    lines = facts.with_order_date(read_table(spark, data_dir(scale), "order_rows")).where("sub_category is not null and quantity is not null and parsed_date is not null")
    sold = collections.Counter()
    for r in lines.collect():
        sold[r["sub_category"], r["parsed_date"]] += r["quantity"]
    last = max(day for _, day in sold)
    rows = {(r["sub_category"], r["day"]): (r["units"], r["forecast"]) for r in demand.demand_forecast(spark, data_dir(scale)).collect()}
    days = [last + datetime.timedelta(days=i) for i in range(-27, 29)]
    assert rows.keys() == set(itertools.product({x for x, _ in sold}, days))
    assert all(units == (sold[key] if key[1] <= last else None) and forecast >= 0 for key, (units, forecast) in rows.items())
    past = [(key, *row) for key, row in rows.items() if key[1] <= last]
    repeated = sum((units - sold[name, day - datetime.timedelta(days=28)]) ** 2 for (name, day), units, _ in past)
    assert sum((units - forecast) ** 2 for _, units, forecast in past) <= 0.75 * repeated


def test_jobs_on_empty_and_short_tables(spark):
    orders = read_table(spark, data_dir("odd"), "order_rows")
    for job in (names.match_names, baskets.basket_rules, demand.forecast_demand):
        assert job(orders.limit(0)).count() == 0
    one_day = orders.where("order_date = '9/17/2016'").withColumn("sub_category", F.lit("Lamps"))
    assert {r["forecast"] for r in demand.forecast_demand(one_day.limit(1).withColumn("quantity", F.lit(3))).collect()} <= {0.0}


def test_current_lines_take_the_newest_message(spark, scratch):
    """Resent, late and broken messages, in two micro-batches of which one comes twice. All are made up."""
    at = lambda minute: datetime.datetime(2017, 1, 1, 0, minute)
    line = '{{"Row ID": {}, "Order ID": {}, "Customer Name": "Ann Lee", "Order Date": "1/2/2017"}}'.format
    sent = [(1, at(1), line(7, '"old"')), (2, at(3), line(7, "null")), (3, at(2), line(8, '"b"')), (4, at(4), "{"), (5, at(2), line(7, '"late"')), (6, at(4), line("9.0", '"c"')), (7, at(2), line(8, '"d"'))]
    messages = spark.createDataFrame([(o, 0, t, p.encode()) for o, t, p in sent], "msg_offset bigint, msg_partition int, msg_time timestamp, payload binary")
    lines = order_lines_from_messages(messages, spark.createDataFrame([("Ann", "female")], "first_name string, gender_class string"))
    table = CurrentLines(f"{scratch}/lines")
    for batch, rows in ((0, "msg_offset < 5"), (1, "msg_offset >= 5"), (0, "msg_offset < 5")):
        table(lines.where(rows), batch)
    found = {r["row_id"]: (r["msg_offset"], r["order_id"], r["gender_predicted"], r["parsed_date"]) for r in table.read(spark).collect()}
    assert found == {7: (2, None, "Female", datetime.date(2017, 1, 2)), 8: (7, "d", "Female", datetime.date(2017, 1, 2))}
