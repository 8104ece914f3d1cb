"""Edge cases of the column functions, on small rows built here."""

import datetime

from pyspark.sql import functions as F

from pulseboard.functions.dates import parse_order_date, parse_tweet_timestamp, utc_day
from pulseboard.functions.json_codec import decode_sales_payload, decode_tweet_payload, payload_problem
from pulseboard.functions.text import first_name_token, sentiment_label


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_order_dates(spark):
    cases = {
        "3/7/2016": datetime.date(2016, 3, 7),
        "03/07/2016": datetime.date(2016, 3, 7),
        "2/29/2016": datetime.date(2016, 2, 29),
        "2/30/2016": None,
        "13/1/2016": None,
        "2016-03-07": None,
        "3/7/16": None,
        "3/7/2016 00:00": None,
        " 3/7/2016": None,
        "3/7/20160": None,
        None: None,
    }
    rows = one_col(spark, list(cases)).select("v", parse_order_date(F.col("v")).alias("d")).collect()
    assert {r["v"]: r["d"] for r in rows} == cases


def test_tweet_timestamps(spark):
    cases = {
        "Fri Sep 15 04:09:27 +0000 2017": datetime.datetime(2017, 9, 15, 4, 9, 27),
        "Tue Oct 31 22:10:47 -0500 2017": datetime.datetime(2017, 11, 1, 3, 10, 47),
        "Mon Oct 31 22:10:47 -0500 2017": datetime.datetime(2017, 11, 1, 3, 10, 47),
        "2017-10-31T22:10:47Z": None,
        "Tue Oct 1 22:10:47 -0500 2017": None,
        "Tue Oct 31 22:10:47 +05:30 2017": None,
        "Tue Feb 30 22:10:47 +0000 2017": None,
        "Tue Oct 31 22:10:47 -0500 2017 ": None,
        None: None,
    }
    df = one_col(spark, list(cases)).select("v", parse_tweet_timestamp(F.col("v")).alias("t"))
    assert {r["v"]: r["t"] for r in df.collect()} == cases
    day = df.where(F.col("v").startswith("Tue Oct 31")).select(utc_day(F.col("t")).alias("d")).first()["d"]
    assert day == datetime.date(2017, 11, 1)


def test_first_name_tokens(spark):
    cases = {
        "Alice Smith": "Alice",
        "Bob, Jr.": "Bob",
        " Alice Smith": "",
        "Dr. Ann": "Dr",
        "José Ruiz": "Jos",
        "Mary-Jane X": "MaryJane",
        "123": "",
        "": "",
        "Cher": "Cher",
        None: None,
    }
    rows = one_col(spark, list(cases)).select("v", first_name_token(F.col("v")).alias("t")).collect()
    assert {r["v"]: r["t"] for r in rows} == cases


def test_sentiment_labels(spark):
    df = spark.createDataFrame([(0.5,), (-0.1,), (0.0,), (None,), (float("nan"),)], "s double")
    assert [r["l"] for r in df.select(sentiment_label(F.col("s")).alias("l")).collect()] == [
        "Positive", "Negative", "Neutral", "Neutral", "Neutral"
    ]


SALES_COLS = ["order_id", "order_date", "customer_name", "category", "sub_category",
              "sales", "quantity", "discount", "profit", "state"]


def decode_sales(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "payload binary")
    return [r.asDict() for r in df.select(*decode_sales_payload(F.col("payload"))).collect()]


def test_sales_payload_typing(spark):
    # Made-up messages for the test.
    rows = decode_sales(spark, [
        b'{"Order ID": "OR-1", "Order Date": "1/2/2016", "Customer Name": "Ann Lee", "Category": "Toys",'
        b' "Sub-Category": "Kites", "Sales": 12.5, "Quantity": 3, "Discount": 0.1, "Profit": -1.25, "State": "X",'
        b' "Extra": 1}',
        b'{"Order ID": 77, "Sales": NaN, "Quantity": 2.0, "Discount": "0.1", "Profit": NaN, "State": NaN}',
        b'{"Order ID": "OR-2", "Quantity": "2", "Sales": "12.5", "customer name": "lower key"}',
        b'{"Order ID": "OR-3", "Quantity": 3000000000, "Category": true, "State": ["a"]}',
    ])
    assert rows[0] == {"order_id": "OR-1", "order_date": "1/2/2016", "customer_name": "Ann Lee", "category": "Toys",
                       "sub_category": "Kites", "sales": 12.5, "quantity": 3, "discount": 0.1, "profit": -1.25,
                       "state": "X"}
    assert rows[1]["order_id"] == "77" and rows[1]["sales"] is None and rows[1]["quantity"] is None
    assert rows[1]["discount"] is None and rows[1]["profit"] is None and rows[1]["state"] is None
    assert rows[2]["quantity"] is None and rows[2]["sales"] is None and rows[2]["customer_name"] is None
    assert rows[3]["quantity"] is None and rows[3]["category"] is None and rows[3]["state"] is None


def test_broken_payloads_give_all_null(spark):
    # Made-up broken messages for the test.
    payloads = [b'{"Order ID": "OR-1", "Sales": 1', b'[{"Order ID": "OR-1"}]', b"", None, b"NaN", b'"text"']
    for row in decode_sales(spark, payloads):
        assert all(row[c] is None for c in SALES_COLS)


def test_invalid_utf8_decodes_with_replacement(spark):
    # Made-up message with an invalid byte.
    rows = decode_sales(spark, [b'{"Order ID": "OR-\xff", "Quantity": 1}'])
    assert rows[0]["order_id"] == "OR-�" and rows[0]["quantity"] == 1


def test_payload_problems(spark):
    cases = [
        (None, "null"),
        (b"", "empty"),
        (b'{"a": "\xff"}', "bad_utf8"),
        (b'{"a": 1', "unparseable"),
        (b'{"a": Infinity}', "unparseable"),
        (b"[1, 2]", "not_object"),
        (b"0", "not_object"),
        (b'{"a": NaN, "b": "x NaN y"}', None),
        (b'{"a": 1, "a": 2}', None),
        (b'{"a": 1} trailing', "unparseable"),
        (b'{"a": 3}{"a": 4}', "unparseable"),
        (b'{"a": 3}, {"a": 4}', "unparseable"),
        (b'{"a": 1}] [', "unparseable"),
        (b"{'a': 1}", "unparseable"),
        (b'{"a": "tab\tinside"}', "unparseable"),
        (b'{"a": -NaN}', "unparseable"),
        (b' \n{"a": "tab\\tinside"}\t', None),
    ]
    df = spark.createDataFrame([(p,) for p, _ in cases], "payload binary")
    got = [r["r"] for r in df.select(payload_problem(F.col("payload")).alias("r")).collect()]
    assert got == [want for _, want in cases]


def test_invalid_json_decodes_to_nulls(spark):
    for payload in (b'{"Order ID": "A"} trailing', b"{'Order ID': 'A'}", b'{"Order ID": "A", "x": "\t"}'):
        assert set(decode_sales(spark, [payload])[0].values()) == {None}


def test_numbers_in_text_fields_stay_as_written(spark):
    # Made-up messages: the number follows strings with digits, quotes and escapes.
    for number in ("12.50", "1.0", "1e5", "-0", "0", "7", "-3.10E+02", "123456789012345678901234567890.10"):
        text = r'{"State": "5 \\" 6.50 \\\\", "Sales": 2.5, "Order ID": %s, "Category": "x"}'.replace("\\\\", "\\") % number
        row = decode_sales(spark, [text.encode()])[0]
        assert (row["order_id"], row["sales"], row["state"]) == (number, 2.5, '5 " 6.50 \\'), number


def test_tweet_payload_typing(spark):
    # Made-up messages for the test.
    df = spark.createDataFrame([
        (b'{"tweet_id": 1000000002228531, "inbound": true, "created_at": "x", "text": "caf\\u00e9 \xf0\x9f\x98\x80\\nhi"}',),
        (b'{"tweet_id": "42", "inbound": "True", "Text": "wrong case"}',),
        (b'{"tweet_id": NaN, "inbound": 1, "text": null}',),
    ], "payload binary")
    rows = [r.asDict() for r in df.select(*decode_tweet_payload(F.col("payload"))).collect()]
    assert rows[0] == {"tweet_id": "1000000002228531", "inbound": True, "created_at": "x", "text": "café 😀\nhi"}
    assert rows[1] == {"tweet_id": "42", "inbound": None, "created_at": None, "text": None}
    assert rows[2] == {"tweet_id": None, "inbound": None, "created_at": None, "text": None}
