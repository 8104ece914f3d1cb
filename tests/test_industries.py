"""The industry classifier on tweets it didn't learn from."""

from pyspark.sql import functions as F

from pulseboard.plans import facts, industries
from pulseboard.sources.tables import read_table


def test_held_out_texts_get_their_rules_industry(spark, sf001):
    rows = industries.industry_classifier(spark, sf001).cache()
    texts = read_table(spark, sf001, "tweet_rows").where("inbound").select("text").distinct()
    unplaced = facts.brand_by_text(spark, sf001).where("category = 'Uncategorized'").join(texts, "text")
    assert sorted(r["text"] for r in rows.where("category is null").collect()) == sorted(r["text"] for r in unplaced.collect())
    known = facts.brand_rule_by_text(spark, sf001).where("category is not null").join(texts, "text")
    held = rows.where("category is not null")
    assert held.join(known, ["text", "category"]).count() == held.count()
    assert 0.05 < held.count() / known.count() < 0.15
    assert held.where("category = predicted").count() >= 0.9 * held.count()
    assert rows.where(F.col("predicted").isNull() | ~F.col("confidence").between(0, 1)).isEmpty()
