"""Property tests: sentiment scoring and brand matching against plain-Python
versions of their rules, on generated texts; fact tables round-trip through their
month-partitioned layout."""

import os

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseboard.operators.brand_rules import BrandRule, with_brand
from pulseboard.operators.sentiment import Lexicon, sentiment_score
from pulseboard.plans import facts

LEXICON = Lexicon(
    polarity={"great": 0.75, "good": 0.5, "bad": -0.5, "terrible": -1.0, "won't": -0.3, "café": 0.2},
    intensifier={"very": 1.5, "so": 1.2},
    negator={"not": -0.5, "never": -0.5},
)

WORDS = ["great", "good", "bad", "terrible", "won't", "café", "very", "so", "not", "never", "the", "a", "x1"]
SEPARATORS = [" ", "  ", ", ", "!", "\t", "\n", "-", "'", "é", "1"]


def python_score(text):
    if text is None:
        return 0.0
    toks = regex.findall(r"[\p{L}']+", text.lower())
    parts = []
    for i, t in enumerate(toks):
        if t not in LEXICON.polarity:
            continue
        v = LEXICON.polarity[t]
        prev = toks[i - 1] if i >= 1 else None
        neg_at = i - 1
        if prev in LEXICON.intensifier:
            v = max(-1.0, min(1.0, v * LEXICON.intensifier[prev]))
            neg_at = i - 2
        if neg_at >= 0 and toks[neg_at] in LEXICON.negator:
            v = v * LEXICON.negator[toks[neg_at]]
        parts.append(v)
    return round(sum(parts) / len(parts), 6) if parts else 0.0


def join_tokens(pairs):
    """Words with their separators; every third word upper-cased."""
    return "".join((w.upper() if i % 3 == 0 else w) + sep for i, (w, sep) in enumerate(pairs))


texts = st.lists(
    st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), max_size=8).map(join_tokens),
    min_size=1,
    max_size=40,
)

FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(texts)
def test_sentiment_matches_plain_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "text string")
    got = [r["s"] for r in df.select(sentiment_score(F.col("text"), LEXICON).alias("s")).collect()]
    for text, g in zip(batch, got):
        assert abs(g - python_score(text)) <= 1e-6, text
        assert -1.0 <= g <= 1.0


RULES = [
    BrandRule(5, "Alpha", "Tech", ("alphacare", "03"), ("alpha", "al pha"), None),
    BrandRule(7, "Beta", "Retail", ("itt",), ("beta", "b&b"), r"be+ta\s*box"),
    BrandRule(9, "Gamma", "Food", (), ("gamma", "gam"), None),
    BrandRule(900, "General", "Misc", ("ride", "app"), (), None),
]
RULE_WORDS = ["alpha", "alphacare", "al pha", "beta", "b&b", "beeta box", "gamma", "gam", "kitten", "2030",
              "override", "happy", "ALPHA", "Gamma", "x", "é", "_"]


def python_brand(text):
    if text is None:
        return "Unknown"
    low = text.lower()
    for r in sorted(RULES, key=lambda b: b.priority):
        hit = any(t in low for t in r.anywhere)
        hit = hit or any(
            regex.search(r"(?<![\p{L}\p{N}_])" + regex.escape(w) + r"(?![\p{L}\p{N}_])", low) for w in r.words
        )
        hit = hit or (r.regex is not None and regex.search(r.regex, low) is not None)
        if hit:
            return r.brand
    return "Unknown"


rule_texts = st.lists(
    st.lists(st.tuples(st.sampled_from(RULE_WORDS), st.sampled_from(SEPARATORS + [""])), max_size=6).map(
        lambda ps: "".join(w + s for w, s in ps)
    ),
    min_size=1,
    max_size=40,
)


@FAST
@given(rule_texts)
def test_brand_matches_plain_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "text string")
    got = [r["brand"] for r in with_brand(df, RULES).collect()]
    assert got == [python_brand(t) for t in batch]


def test_fact_tables_round_trip_partitioned(spark, sf001, scratch):
    sales = facts.fact_sales_batch(spark, sf001)
    target = os.path.join(scratch, "fact_sales")
    facts.write_fact_sales(sales, target)
    back = spark.read.parquet(target)
    assert "order_month" in back.columns
    assert back.count() == sales.count() == spark.read.parquet(os.path.join(sf001, "order_rows.parquet")).count()
    assert back.where(F.col("parsed_date").isNull()).count() == sales.where(F.col("parsed_date").isNull()).count()
    months = {r["order_month"] for r in back.select("order_month").distinct().collect()}
    assert None in months and len(months) > 12
    tweets = facts.fact_tweets_batch(spark, sf001)
    t_target = os.path.join(scratch, "fact_tweets")
    facts.write_fact_tweets(tweets, t_target)
    t_back = spark.read.parquet(t_target).drop("parsed_month")
    assert t_back.exceptAll(tweets.select(*t_back.columns)).count() == 0
    assert tweets.exceptAll(t_back.select(*tweets.columns)).count() == 0
