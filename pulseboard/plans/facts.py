"""The two fact tables and the per-value lookups they are built from.

``fact_sales``: one row per order line, the ten source columns plus the predicted
customer gender and the parsed order date. ``fact_tweets``: one row per inbound
tweet with sentiment, brand, industry and parsed time.

Enrichment is per-row projection plus one broadcast join (the name dictionary), so
the fact builds never shuffle the large inputs. Fact tables are written partitioned
by month so date-bounded readers prune whole folders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.dates import parse_order_date, parse_tweet_timestamp, utc_day
from pulseboard.functions.text import sentiment_label
from pulseboard.operators.brand_rules import (
    BrandRule,
    load_rules,
    with_rule_match,
    split_rules,
    UNKNOWN_BRAND,
    UNKNOWN_CATEGORY,
)
from pulseboard.operators.gender import with_gender
from pulseboard.operators.name_entries import names_by_class
from pulseboard.operators.sizing import spread
from pulseboard.operators.sentiment import Lexicon, sentiment_score
from pulseboard.operators.word_senses import sense_score, sense_table
from pulseboard.schemas import ORDER_VALUE_COLUMNS
from pulseboard.sources.tables import read_table

FACT_SALES_COLUMNS = ["row_id", *ORDER_VALUE_COLUMNS, "gender_predicted", "parsed_date"]


# ---------------------------------------------------------------- sales


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add parsed_date (null when the order date is not a valid M/d/yyyy date)."""
    return orders.withColumn("parsed_date", parse_order_date(F.col("order_date")))


def build_fact_sales(orders: DataFrame, first_names: DataFrame, key: str = "row_id") -> DataFrame:
    """fact_sales rows: nothing filtered or deduplicated; one row out per row in."""
    enriched = with_order_date(with_gender(orders, first_names))
    return enriched.select(key, *ORDER_VALUE_COLUMNS, "gender_predicted", "parsed_date")


def fact_sales_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_sales built in one batch from the sales source rows."""
    return build_fact_sales(read_table(spark, data_dir, "order_rows"), read_table(spark, data_dir, "first_names"))


def customer_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line: first-name token, dictionary class and predicted gender."""
    orders = read_table(spark, data_dir, "order_rows").select("row_id", "customer_name")
    g = with_gender(orders, read_table(spark, data_dir, "first_names"))
    return g.select("row_id", "first_name_token", "gender_class", "gender_predicted")


def customer_gender_by_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """As `customer_gender`, with the full name file of a detector as dictionary."""
    orders = read_table(spark, data_dir, "order_rows").select("row_id", "customer_name")
    names = names_by_class(read_table(spark, data_dir, "name_entries"))
    return with_gender(orders, names).select("row_id", "first_name_token", "gender_class", "gender_predicted")


def order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw order date with its parsed date."""
    dates = read_table(spark, data_dir, "order_rows").select("order_date").where(
        F.col("order_date").isNotNull()
    ).distinct()
    return dates.withColumn("parsed_date", parse_order_date(F.col("order_date")))


def write_fact_sales(facts: DataFrame, target: str, mode: str = "append") -> None:
    """Write fact_sales as Parquet partitioned by order month (yyyy-MM). Lines with
    no parsed date stay in the table, in the null partition."""
    (
        facts.withColumn("order_month", F.date_format("parsed_date", "yyyy-MM"))
        .write.mode(mode)
        .partitionBy("order_month")
        .parquet(target)
    )


# ---------------------------------------------------------------- tweets


def enrich_tweets(tweets: DataFrame, lexicon: Lexicon, rules: list[BrandRule]) -> DataFrame:
    """Add sentiment_score, sentiment_label, brand, category and parsed_at."""
    scored = with_rule_match(
        spread(tweets).withColumn("sentiment_score", sentiment_score(F.col("text"), lexicon)), rules
    )
    return (
        scored.withColumn("sentiment_label", sentiment_label(F.col("sentiment_score")))
        .withColumn("brand", F.col("_brand_match.brand"))
        .withColumn("category", F.col("_brand_match.category"))
        .withColumn("parsed_at", parse_tweet_timestamp(F.col("created_at")))
        .drop("_brand_match")
    )


FACT_TWEETS_COLUMNS = [
    "tweet_id",
    "inbound",
    "created_at",
    "text",
    "sentiment_score",
    "brand",
    "category",
    "sentiment_label",
    "parsed_at",
]


def build_fact_tweets(tweets: DataFrame, lexicon: Lexicon, rules: list[BrandRule], key: list | None = None) -> DataFrame:
    """fact_tweets rows: inbound tweets only (false and null dropped before the
    enrichment), repeated rows kept. tweet_id is carried as text."""
    inbound = tweets.where(F.col("inbound")).withColumn("tweet_id", F.col("tweet_id").cast("string"))
    enriched = enrich_tweets(inbound, lexicon, rules)
    return enriched.select(*(key or []), *FACT_TWEETS_COLUMNS)


def tweet_lookups(spark: SparkSession, data_dir: str) -> tuple[Lexicon, list[BrandRule]]:
    """The lexicon and the validated rule list of a data folder."""
    lexicon = Lexicon.from_table(read_table(spark, data_dir, "polarity_words"))
    rules = load_rules(read_table(spark, data_dir, "brand_rules"))
    return lexicon, rules


def fact_tweets_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_tweets built in one batch from the tweets source rows."""
    lexicon, rules = tweet_lookups(spark, data_dir)
    return build_fact_tweets(read_table(spark, data_dir, "tweet_rows"), lexicon, rules)


def scored_inbound_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_tweets rows with sentiment and parsed time only (no brand rules needed)."""
    lexicon = Lexicon.from_table(read_table(spark, data_dir, "polarity_words"))
    tweets = spread(read_table(spark, data_dir, "tweet_rows").where(F.col("inbound")))
    return tweets.select(
        sentiment_score(F.col("text"), lexicon).alias("sentiment_score"),
        parse_tweet_timestamp(F.col("created_at")).alias("parsed_at"),
    ).withColumn("sentiment_label", sentiment_label(F.col("sentiment_score")))


def enrich_all_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tweet, outbound replies included, with sentiment, brand and time."""
    lexicon, rules = tweet_lookups(spark, data_dir)
    enriched = enrich_tweets(read_table(spark, data_dir, "tweet_rows"), lexicon, rules)
    return enriched.select(
        "tweet_id",
        "author_id",
        "inbound",
        "created_at",
        "text",
        "sentiment_score",
        "sentiment_label",
        "brand",
        "category",
        "parsed_at",
    )


def write_fact_tweets(facts: DataFrame, target: str, mode: str = "append") -> None:
    """Write fact_tweets as Parquet partitioned by the UTC month of parsed_at (yyyy-MM)."""
    (
        facts.withColumn("parsed_month", F.date_format(utc_day(F.col("parsed_at")), "yyyy-MM"))
        .write.mode(mode)
        .partitionBy("parsed_month")
        .parquet(target)
    )


# ---------------------------------------------------------------- per distinct value


def _distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_rows").select("text").where(F.col("text").isNotNull()).distinct()


def tweet_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw creation time with its UTC instant."""
    raw = read_table(spark, data_dir, "tweet_rows").select("created_at").where(
        F.col("created_at").isNotNull()
    ).distinct()
    return raw.withColumn("parsed_at", parse_tweet_timestamp(F.col("created_at")))


def sentiment_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment score and label of every distinct tweet text."""
    lexicon = Lexicon.from_table(read_table(spark, data_dir, "polarity_words"))
    scored = _distinct_texts(spark, data_dir).withColumn("sentiment_score", sentiment_score(F.col("text"), lexicon))
    return scored.withColumn("sentiment_label", sentiment_label(F.col("sentiment_score")))


def sense_score_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every distinct tweet text by the full lexicon, with all senses of its words."""
    senses = sense_table(read_table(spark, data_dir, "word_senses"))
    scored = _distinct_texts(spark, data_dir).withColumn("sentiment_score", sense_score(F.col("text"), senses))
    return scored.withColumn("sentiment_label", sentiment_label(F.col("sentiment_score")))


def brand_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and industry of every distinct tweet text, by the first matching rule."""
    rules = load_rules(read_table(spark, data_dir, "brand_rules"))
    m = with_rule_match(_distinct_texts(spark, data_dir), rules, out="_m")
    return m.select("text", F.col("_m.brand").alias("brand"), F.col("_m.category").alias("category"))


def brand_rule_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first brand-specific rule (generic fallbacks left aside) matching each
    distinct text; null priority, brand and category when none matches."""
    specific, _ = split_rules(load_rules(read_table(spark, data_dir, "brand_rules")))
    m = with_rule_match(_distinct_texts(spark, data_dir), specific, out="_m", unknown_when_none=False)
    return m.select(
        "text",
        F.col("_m.priority").alias("priority"),
        F.col("_m.brand").alias("brand"),
        F.col("_m.category").alias("category"),
    )


def fallback_brand_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that no brand-specific rule matches, classified by the generic keyword
    groups (plain substrings, word boundaries ignored)."""
    specific, fallback = split_rules(load_rules(read_table(spark, data_dir, "brand_rules")))
    unmatched = with_rule_match(
        _distinct_texts(spark, data_dir), specific, out="_specific", unknown_when_none=False
    ).where(F.col("_specific").isNull())
    m = with_rule_match(unmatched, fallback, out="_m", anywhere_only=True, unknown_when_none=False)
    return m.select(
        "text",
        F.coalesce(F.col("_m.brand"), F.lit(UNKNOWN_BRAND)).alias("brand"),
        F.coalesce(F.col("_m.category"), F.lit(UNKNOWN_CATEGORY)).alias("category"),
    )
