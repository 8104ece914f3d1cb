"""A text classifier for brand industries, taught by the brand rules.

Tweets that a rule recognises are the examples. The model sees their words and the short
letter runs inside these, hashed, never the rules; so it can place tweets with misspelt
brands, or with none but the usual words of an industry.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.brand_rules import UNKNOWN_CATEGORY, load_rules, split_rules, with_rule_match
from pulseboard.sources.shared import saved
from pulseboard.sources.tables import read_table

FEATURES = 1 << 16
#: Letters of the runs that are features besides whole words.
RUN = 4
HELD_OUT_PERCENT = 10


def text_features(text: Column) -> Column:
    """Words of a text and all runs of RUN characters in them, each once."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0))
    runs = F.transform(words, lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.length(w) - RUN + 1, F.lit(1))), lambda i: F.concat(F.lit("~"), F.substring(w, i, F.lit(RUN)))))
    return F.array_distinct(F.concat(words, F.flatten(runs)))


def with_vector(texts: DataFrame) -> DataFrame:
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_features", outputCol="features")
    return hashed.transform(texts.withColumn("_features", text_features(F.col("text")))).drop("_features")


def learn_categories(examples: DataFrame) -> tuple[LogisticRegressionModel, list[str]]:
    """A model of `examples` (category, features), and the categories that its labels stand for, most frequent first."""
    names = [r[0] for r in examples.groupBy("category").count().orderBy(F.desc("count"), "category").collect()]  # as many as industries
    place = F.array_position(F.array(*map(F.lit, names)), F.col("category")) - 1
    model = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=40, family="multinomial")
    return model.fit(examples.withColumn("label", place.cast("double"))), names


def industry_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry that the model gives each text that no rule places, and each held-out text that one does.

    Learns from nine tenths of the texts with a brand rule, chosen by a hash of the text."""
    specific, _ = split_rules(rules := load_rules(read_table(spark, data_dir, "brand_rules")))
    texts = read_table(spark, data_dir, "tweet_rows").where("inbound and text is not null").select("text").distinct()
    matched = with_rule_match(texts, specific, out="_own", unknown_when_none=False)
    matched = with_rule_match(matched, rules, out="_any")
    category = F.col("_own.category")
    unplaced = F.col("_any.category") == UNKNOWN_CATEGORY
    held_out = F.pmod(F.xxhash64("text"), F.lit(100)) < HELD_OUT_PERCENT
    texts = saved(with_vector(matched.where(category.isNotNull() | unplaced).select("text", category.alias("category"), held_out.alias("held_out"))))
    known = texts.where("category is not null")
    if known.where("not held_out").isEmpty():
        raise ValueError("no text with a brand rule to learn from")
    model, names = learn_categories(known.where("not held_out"))
    placed = model.transform(texts.where("held_out or category is null"))
    predicted = F.element_at(F.array(*map(F.lit, names)), F.col("prediction").cast("int") + 1)
    return placed.select("text", "category", predicted.alias("predicted"), F.array_max(vector_to_array("probability")).alias("confidence"))
