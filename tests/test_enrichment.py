"""Sentiment and brand-rule semantics on small tables built here."""

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.brand_rules import (
    BrandRule,
    RuleTableError,
    load_rules,
    validate_rules,
    with_brand,
    with_rule_match,
)
from pulseboard.operators.gender import with_gender
from pulseboard.operators.sentiment import Lexicon, sentiment_score

LEXICON = Lexicon(
    polarity={"great": 0.75, "good": 0.5, "bad": -0.5, "terrible": -1.0, "don't": -0.25},
    intensifier={"very": 1.5},
    negator={"not": -0.5},
)


def scores(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r["s"] for r in df.select(sentiment_score(F.col("text"), LEXICON).alias("s")).collect()]


def test_sentiment_examples(spark):
    got = scores(spark, ["great", "good", "not good", "very bad", "terrible", "here", "good and bad", None, ""])
    assert got == [0.75, 0.5, -0.25, -0.75, -1.0, 0.0, 0.0, 0.0, 0.0]


def test_sentiment_rules(spark):
    got = scores(spark, [
        "VERY GOOD",            # case does not matter; 0.5 * 1.5 = 0.75
        "very great",           # clamped to 1.0
        "not very bad",         # negator before the intensified phrase: -0.75 * -0.5
        "not, good",            # punctuation is not a token: still negated
        "very not good",        # the intensifier does not touch a negator
        "good good bad",        # repeated tokens count each time
        "don't",                # apostrophes are part of tokens
        "goodness",             # whole tokens only
    ])
    assert got == [0.75, 1.0, 0.375, -0.25, -0.25, 0.166667, -0.25, 0.0]


RULES = [
    BrandRule(10, "Apple", "Technology", ("applesupport",), ("apple", "iphone"), None),
    BrandRule(20, "Amazon", "Retail", ("amazon",), ("prime", "fire tv"), r"fire\s*tv\s*stick"),
    BrandRule(30, "Carrier", "Telecom", ("itt", "03"), ("net co",), None),
    BrandRule(900, "General Tech", "Technology", ("app", "login"), (), None),
    BrandRule(901, "General Transport", "Transportation", ("car",), (), None),
]


def brands(spark, texts, rules=RULES):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r["brand"] for r in with_brand(df, rules).collect()]


def test_rule_order_beats_position(spark):
    assert brands(spark, ["amazon sold me an iphone"]) == ["Apple"]


def test_word_boundaries(spark):
    got = brands(spark, ["pineapple", "apple!", "x_apple", "édapple", "2apple", "apple2", "Apple_", "(apple)"])
    assert got == ["General Tech", "Apple", "General Tech", "General Tech", "General Tech", "General Tech",
                   "General Tech", "Apple"]


def test_anywhere_terms_hit_inside_words_and_numbers(spark):
    assert brands(spark, ["a kitten", "since 2030", "my card"]) == ["Carrier", "Carrier", "General Transport"]


def test_regex_and_multi_word_terms(spark):
    assert brands(spark, ["FireTV stick", "fire tv is on", "fire  tv", "net co", "net  co"]) == [
        "Amazon", "Amazon", "Unknown", "Carrier", "Unknown"
    ]


def test_no_match_and_null(spark):
    assert brands(spark, ["today is fine", None, ""]) == ["Unknown", "Unknown", "Unknown"]


def test_case_does_not_matter(spark):
    assert brands(spark, ["IPHONE", "iPhone", "iphone"]) == ["Apple"] * 3


def test_rule_match_without_fallbacks(spark):
    df = spark.createDataFrame([("pineapple",), ("iphone",)], "text string")
    specific = [r for r in RULES if r.priority < 900]
    got = with_rule_match(df, specific, out="m", unknown_when_none=False).select("text", "m.priority").collect()
    assert {r["text"]: r["priority"] for r in got} == {"pineapple": None, "iphone": 10}


def rules_table(spark, rows):
    return spark.createDataFrame(
        rows, "priority int, brand string, category string, anywhere array<string>, words array<string>, regex string"
    )


def test_rule_validation_reports_every_problem(spark):
    # Made-up faulty rule rows for the test.
    bad = rules_table(spark, [
        (1, "A", "T", ["ok"], [], None),
        (1, "B", "T", ["Upper"], [" pad"], None),
        (2, None, "T", [], [], None),
        (3, "C", "T", [""], [], "a(b"),
    ])
    got = sorted((r["priority"], r["problem"], r["detail"]) for r in validate_rules(bad).collect())
    assert got == sorted([
        (1, "duplicate_priority", None),
        (1, "duplicate_priority", None),
        (1, "not_lower", "Upper"),
        (1, "blank_term", " pad"),
        (2, "null_field", None),
        (2, "no_terms", None),
        (3, "blank_term", ""),
        (3, "bad_regex", "a(b"),
    ])
    with pytest.raises(RuleTableError):
        load_rules(bad)


def test_clean_rules_load(spark):
    clean = rules_table(spark, [(5, "A", "T", ["a"], ["b c"], None), (900, "G", "T", ["g"], [], None)])
    assert validate_rules(clean).count() == 0
    assert [r.priority for r in load_rules(clean)] == [5, 900]


def test_gender_join_keeps_rows(spark):
    names = spark.createDataFrame(
        [("Alice", "female"), ("Robin", "mostly_female"), ("Bob", "male"), ("Chris", "mostly_male"), ("Pat", "andy")],
        "first_name string, gender_class string",
    )
    orders = spark.createDataFrame(
        [(1, "Alice Smith"), (2, "Bob, Jr."), (3, " Alice"), (4, "Dr. Alice"), (5, "alice x"), (6, None),
         (7, "Robin"), (8, "Chris P"), (9, "Pat Q"), (10, "Alice Smith")],
        "row_id long, customer_name string",
    )
    got = {r["row_id"]: r["gender_predicted"] for r in with_gender(orders, names).collect()}
    assert got == {1: "Female", 2: "Male", 3: "Unknown", 4: "Unknown", 5: "Unknown", 6: "Unknown",
                   7: "Female", 8: "Male", 9: "Unknown", 10: "Female"}


def test_redundant_terms_are_dropped_without_changing_matches():
    from pulseboard.operators.brand_rules import essential_terms

    rule = BrandRule(1, "A", "T", ("acmecare", "acme"), ("acme", "acme co", "big acme", "zeta", "zeta co", "zetas"), None)
    assert essential_terms(rule) == (("acme",), ("zeta", "zetas"))
