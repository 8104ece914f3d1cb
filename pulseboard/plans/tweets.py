"""Support-tweet analytics over fact_tweets and the raw tweet rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.dates import month_start, parse_tweet_timestamp, utc_day
from pulseboard.operators.brand_rules import (
    UNKNOWN_BRAND,
    load_rules,
    matched_priorities,
    validate_rules,
    with_rule_match,
)
from pulseboard.operators.sizing import spread
from pulseboard.plans.facts import build_fact_tweets, scored_inbound_tweets, tweet_lookups
from pulseboard.schemas import TWEET_ROWS
from pulseboard.sources.tables import read_table

DISTINCT_RSD = 0.01


def _counts() -> list:
    return [
        F.count(F.lit(1)).alias("tweets"),
        F.count_if(F.col("sentiment_label") == "Negative").alias("complaints"),
        F.count_if(F.col("sentiment_label") == "Positive").alias("positives"),
        F.avg("sentiment_score").alias("mean_score"),
    ]


def complaint_rollup(facts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Tweets, complaints (Negative), praise (Positive) and mean score per UTC day
    of parsed_at (and ``by`` columns); tweets with no parsed time are left out."""
    keys = [utc_day(F.col("parsed_at")).alias("day"), *[F.col(c) for c in (by or [])]]
    return facts.where(F.col("parsed_at").isNotNull()).groupBy(*keys).agg(*_counts())


def fact_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_tweets of a data folder (inbound tweets with sentiment, brand and time)."""
    lexicon, rules = tweet_lookups(spark, data_dir)
    return build_fact_tweets(read_table(spark, data_dir, "tweet_rows"), lexicon, rules)


def complaint_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound tweets, complaints, praise and mean sentiment per UTC day."""
    return complaint_rollup(scored_inbound_tweets(spark, data_dir))


def complaint_rollup_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound tweets, complaints, praise and mean sentiment per UTC day and brand."""
    return complaint_rollup(fact_tweets(spark, data_dir), ["brand"])


def complaint_rollup_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound tweets, complaints, praise and mean sentiment per UTC day and industry."""
    return complaint_rollup(fact_tweets(spark, data_dir), ["category"])


def brand_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative inbound tweets per brand and industry over the whole period."""
    # Counted, not filtered: a filter would score every text a second time.
    negative = F.count_if(F.col("sentiment_label") == "Negative").alias("complaints")
    return fact_tweets(spark, data_dir).groupBy("brand", "category").agg(negative).where(F.col("complaints") > 0)


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: tweets, complaints, praise, mean score, complaint share and the
    first and last day seen."""
    facts = fact_tweets(spark, data_dir).withColumn("_day", utc_day(F.col("parsed_at")))
    g = facts.groupBy("brand", "category").agg(*_counts(), F.min("_day").alias("first_day"), F.max("_day").alias("last_day"))
    return g.select(
        "brand",
        "category",
        "tweets",
        "complaints",
        "positives",
        "mean_score",
        (F.col("complaints") / F.col("tweets")).alias("complaint_share"),
        "first_day",
        "last_day",
    )


def top_complained_brands_daily(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most complained-about brands of each day (ties by brand name)."""
    daily = complaint_rollup_by_brand(spark, data_dir).where(F.col("complaints") > 0)
    # One window partition per day holds that day's brands only.
    w = Window.partitionBy("day").orderBy(F.desc("complaints"), F.asc("brand"))
    ranked = daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("day", F.col("rank").cast("int"), "brand", "complaints")


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: inbound tweets it matches, wins, and loses to an earlier rule; plus
    one row (null priority, Unknown) for tweets no rule matches."""
    rules_df = read_table(spark, data_dir, "brand_rules")
    rules = load_rules(rules_df)
    tweets = spread(read_table(spark, data_dir, "tweet_rows").where(F.col("inbound") & F.col("text").isNotNull()))
    lowered = tweets.select(F.lower(F.col("text")).alias("_text_lower"))
    hits = lowered.select(matched_priorities(F.col("_text_lower"), rules).alias("_hits"))
    # One pass: every matched rule becomes a row; a tweet no rule matches becomes a
    # single row with a null priority.
    flagged = hits.select("_hits", F.array_min("_hits").alias("_won"))
    exploded = flagged.select(F.explode_outer("_hits").alias("priority"), "_won")
    per_rule = exploded.groupBy("priority").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("priority").isNull() | (F.col("priority") == F.col("_won"))).alias("won"),
    )
    # Texts without a match count for a rule of their own, which has no priority.
    unknown = spark.createDataFrame([(None, UNKNOWN_BRAND)], "priority int, brand string")
    listed = rules_df.select("priority", "brand").unionByName(unknown)
    count = lambda name: F.coalesce(per_rule[name], F.lit(0)).cast("bigint").alias(name)
    both = listed.join(per_rule, listed["priority"].eqNullSafe(per_rule["priority"]), "left").select(
        listed["priority"], "brand", count("matched"), count("won")
    )
    return both.withColumn("shadowed", F.col("matched") - F.col("won"))


# Token pattern of the term report: runs of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def unmatched_brand_terms(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most common words in inbound tweets that no rule matches, counted
    once per tweet, to find missing rules."""
    rules = load_rules(read_table(spark, data_dir, "brand_rules"))
    tweets = spread(read_table(spark, data_dir, "tweet_rows").where(F.col("inbound") & F.col("text").isNotNull()))
    unknown = with_rule_match(tweets, rules, out="_m", unknown_when_none=False).where(F.col("_m").isNull())
    tokens = unknown.select(
        F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0))).alias("token")
    )
    counted = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("tweets"))
    top = counted.orderBy(F.desc("tweets"), F.asc("token")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("tweets"), F.asc("token"))))
    return ranked.select(F.col("rank").cast("int"), "token", "tweets")


def rules_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of the folder's brand rule table (none for a clean table)."""
    return validate_rules(read_table(spark, data_dir, "brand_rules"))


def unparsed_tweet_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound tweets whose creation time is missing or malformed, per raw value."""
    tweets = read_table(spark, data_dir, "tweet_rows").where(F.col("inbound"))
    bad = tweets.where(parse_tweet_timestamp(F.col("created_at")).isNull())
    return bad.groupBy("created_at").agg(F.count(F.lit(1)).alias("tweets"))


def tweet_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet ids held by two or more rows: copies, and distinct versions among them."""
    rows = read_table(spark, data_dir, "tweet_rows")
    # Two partially aggregated groupings: identical copies combine inside each task
    # before the first shuffle, and a hot id's versions combine per task before the
    # second, so no single id lands whole on one reducer.
    versions = rows.groupBy(*TWEET_ROWS.fieldNames()).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("tweet_id").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("copies") >= 2).select("tweet_id", F.col("copies").cast("bigint"), "versions")


def approx_distinct_authors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound tweets and an approximate count of distinct authors per UTC day."""
    tweets = read_table(spark, data_dir, "tweet_rows").where(F.col("inbound"))
    timed = tweets.select("author_id", parse_tweet_timestamp(F.col("created_at")).alias("parsed_at")).where(
        F.col("parsed_at").isNotNull()
    )
    g = timed.groupBy(utc_day(F.col("parsed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("tweets"), F.approx_count_distinct("author_id", DISTINCT_RSD).alias("_est")
    )
    return g.select("day", "tweets", F.least(F.col("_est"), F.col("tweets")).alias("authors"))


# Percentile accuracy for reply latencies.
LATENCY_ACCURACY = 10_000


def reply_latency_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast inbound tweets get their first reply, per brand.

    Replies are outbound tweets pointing at an inbound tweet. They are first reduced
    to one row per answered tweet id (the earliest reply, partially aggregated), so
    the join with the inbound tweets is one-to-one on the answered id -- no
    many-to-many join, and a handle writing a large share of replies is combined
    inside each task. Per brand: inbound tweets with a parsed time, how many were
    answered, the answered share, approximate median and 90th percentile of the
    first-reply delay in minutes, and the share answered within an hour.
    """
    lexicon, rules = tweet_lookups(spark, data_dir)
    rows = read_table(spark, data_dir, "tweet_rows")
    inbound = build_fact_tweets(rows, lexicon, rules).where(
        F.col("parsed_at").isNotNull() & F.col("tweet_id").isNotNull()
    ).select("tweet_id", "brand", "parsed_at")
    replies = rows.where(
        (~F.col("inbound")) & F.col("in_response_to_tweet_id").isNotNull()
    ).select(
        F.col("in_response_to_tweet_id").cast("string").alias("tweet_id"),
        parse_tweet_timestamp(F.col("created_at")).alias("reply_at"),
    ).where(F.col("reply_at").isNotNull())
    first_reply = replies.groupBy("tweet_id").agg(F.min("reply_at").alias("first_reply_at"))
    joined = inbound.join(first_reply, "tweet_id", "left").withColumn(
        "delay_min", (F.unix_seconds("first_reply_at") - F.unix_seconds("parsed_at")) / F.lit(60.0)
    )
    g = joined.groupBy("brand").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count("first_reply_at").alias("answered"),
        F.percentile_approx("delay_min", [0.5, 0.9], LATENCY_ACCURACY).alias("_q"),
        F.count_if(F.col("delay_min") <= 60).alias("_within_hour"),
    )
    return g.select(
        "brand",
        "tweets",
        "answered",
        (F.col("answered") / F.col("tweets")).alias("answered_share"),
        F.col("_q")[0].alias("p50_minutes"),
        F.col("_q")[1].alias("p90_minutes"),
        F.when(F.col("answered") > 0, F.col("_within_hour") / F.col("answered")).alias("within_hour_share"),
    )


# Calendar days that a day's complaints are compared with.
SPIKE_DAYS = 28


def complaint_spikes(facts: DataFrame) -> DataFrame:
    """Days on which a brand draws more complaints than the mean of the SPIKE_DAYS days before
    plus three standard deviations.

    Days without complaints count as 0, but have no row: a window over day numbers sums
    what there is, and the number of days is known. The test is done in whole numbers,
    so a count exactly on the limit is no spike."""
    timed = facts.where(F.col("parsed_at").isNotNull()).groupBy("brand", utc_day(F.col("parsed_at")).alias("day"))
    days = timed.agg(F.count_if(F.col("sentiment_label") == "Negative").alias("complaints"))
    start = days.agg(F.min("day").alias("start"))
    number = F.unix_date("day")
    before = Window.partitionBy("brand").orderBy(number).rangeBetween(-SPIKE_DAYS, -1)
    x = F.col("complaints")
    total, squares = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in (x, x * x))
    days = days.select("*", total.alias("total"), squares.alias("squares"))
    above = SPIKE_DAYS * x - F.col("total")
    spike = (above > 0) & (above * above > 9 * (SPIKE_DAYS * F.col("squares") - F.col("total") * F.col("total")))
    # The start of history is one row.
    known = days.join(F.broadcast(start), number >= F.unix_date("start") + SPIKE_DAYS)
    return known.where(spike).select("day", "brand", "complaints", (F.col("total") / SPIKE_DAYS).alias("mean_before"))


def brand_complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a brand draws far more complaints than in the four weeks before."""
    return complaint_spikes(fact_tweets(spark, data_dir))


def monthly_messages(facts: DataFrame) -> DataFrame:
    """Per UTC month of parsed_at (null where there is none): messages, complaints, and the first and last offset."""
    return facts.groupBy(month_start(utc_day(F.col("parsed_at"))).alias("month")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("sentiment_label") == "Negative").alias("complaints"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
