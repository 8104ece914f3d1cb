"""Lookup tables of any size, and results in cases that the shipped tables don't hold."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.operators.sentiment import Lexicon, sentiment_score
from pulseboard.plans import relate, tweets
from pulseboard.sources.csv_files import read_csv


def test_large_lexicon(spark):
    lexicon = Lexicon({f"wort{chr(97 + i % 26)}{'x' * (i // 26 % 20)}{chr(97 + i // 520 % 26)}{chr(97 + i // 13520)}": (i % 200 - 100) / 100 for i in range(20_000)}, {"very": 2.0}, {"not": -0.5})
    words = list(lexicon.polarity)[::997]
    rows = spark.createDataFrame([(w,) for w in words], "text string")
    found = {r["text"]: r["s"] for r in rows.select("text", sentiment_score(F.col("text"), lexicon).alias("s")).collect()}
    assert found == {w: lexicon.polarity[w] for w in words}


def test_empty_lexicon(spark):
    assert spark.range(1).select(sentiment_score(F.lit("good"), Lexicon())).first()[0] == 0.0


def made_tables(spark, scratch, tweet_rows, order_rows):
    """A data folder with one rule, `shop`, and made-up rows."""
    rules = spark.createDataFrame([(1, "Shop", "Retail", ["shop"], [], None)], "priority int, brand string, category string, anywhere array<string>, words array<string>, regex string")
    words = spark.createDataFrame([("bad", "polarity", -1.0)], "word string, kind string, weight double")
    tweets_type = "tweet_id bigint, author_id string, inbound boolean, created_at string, text string, response_tweet_id string, in_response_to_tweet_id bigint"
    orders_type = "row_id bigint, order_id string, order_date string, customer_name string, category string, sub_category string, sales double, quantity int, discount double, profit double, state string"
    for name, table in {
        "brand_rules": rules,
        "polarity_words": words,
        "tweet_rows": spark.createDataFrame(tweet_rows, tweets_type),
        "order_rows": spark.createDataFrame(order_rows, orders_type),
    }.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def tweet(i, day, text):
    return (i, "1", True, f"Fri Sep {day:02} 04:09:27 +0000 2017", text, None, None)


def order(i, day, sales):
    return (i, f"OR-{i}", f"9/{day}/2017", "Ann Lee", "A", "B", sales, 1, 0.0, 0.0, "X")


def test_rule_hits_when_every_text_matches(spark, scratch):
    folder = made_tables(spark, scratch, [tweet(1, 15, "my shop")], [order(1, 15, 1.0)])
    rows = {r["priority"]: (r["brand"], r["matched"], r["won"], r["shadowed"]) for r in tweets.rule_hit_counts(spark, folder).collect()}
    assert rows == {1: ("Shop", 1, 1, 0), None: ("Unknown", 0, 0, 0)}


@pytest.mark.parametrize(("sales", "expected"), [([1.0, 2.0, 3.0], 1.0), ([1.0, float("nan"), 3.0], None), ([2.0, 2.0, 2.0], None)])
def test_brand_correlation(spark, scratch, sales, expected):
    complaints = [tweet(10 * day + i, day, "bad shop") for day in (15, 16, 17) for i in range(day - 14)]
    folder = made_tables(spark, scratch, complaints, [order(i, 15 + i, x) for i, x in enumerate(sales)])
    (row,) = relate.brand_complaint_revenue_corr(spark, folder).collect()
    assert row["complaints"] == 6
    assert row["corr"] == (expected if expected is None else pytest.approx(expected))


def test_csv_folder_with_two_column_orders_is_refused(spark, scratch):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    for name, text in (("1.csv", "a,b\n1,2\n"), ("2.csv", "b,a\n2,1\n")):
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, scratch, schema).collect()
