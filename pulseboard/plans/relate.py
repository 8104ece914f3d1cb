"""Complaints related to revenue: the daily alignment and its correlations.

Both sides are aggregated to one row per day before they meet, so the join is
between two small daily tables (never a many-to-many join of facts). Correlations
need no day-by-brand grid either: they are computed from per-group sums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.dates import utc_day
from pulseboard.operators.stats import pearson
from pulseboard.plans.facts import scored_inbound_tweets, with_order_date
from pulseboard.plans.sales import sales_rollup
from pulseboard.plans.tweets import complaint_rollup, fact_tweets
from pulseboard.sources.tables import read_table

# Range of day offsets tested by the lead/lag correlation.
MAX_LAG_DAYS = 7


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, revenue, order_lines) from fact_sales lines with a parsed date."""
    daily = sales_rollup(with_order_date(read_table(spark, data_dir, "order_rows")))
    return daily.select("day", "revenue", F.col("lines").alias("order_lines"))


def daily_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, tweets, complaints) from fact_tweets rows with a parsed time."""
    return complaint_rollup(scored_inbound_tweets(spark, data_dir)).select("day", "tweets", "complaints")


def align_days(revenue: DataFrame, complaints: DataFrame) -> DataFrame:
    """Days present on both sides, with both sides' measures."""
    return revenue.join(complaints, "day", "inner").select("day", "revenue", "order_lines", "tweets", "complaints")


def complaints_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue next to daily complaints, on days with both sales and tweets."""
    return align_days(daily_revenue(spark, data_dir), daily_complaints(spark, data_dir))


def correlate_days(aligned: DataFrame) -> DataFrame:
    """One row: days with revenue, and the Pearson correlation of complaints with
    revenue across them."""
    usable = aligned.where(F.col("revenue").isNotNull())
    return usable.agg(
        F.count(F.lit(1)).alias("days"),
        pearson(F.col("complaints").cast("double"), F.col("revenue")).alias("corr"),
    )


def complaint_revenue_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with revenue, and the correlation of daily complaints with daily revenue."""
    return correlate_days(complaints_vs_revenue(spark, data_dir))


def complaint_revenue_lag_corr(spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """For each lag L in [-max_lag, max_lag]: correlation of complaints on day d
    with revenue on day d + L, over the days where both exist."""
    revenue = daily_revenue(spark, data_dir).where(F.col("revenue").isNotNull()).select(
        F.col("day").alias("_rday"), "revenue"
    )
    complaints = daily_complaints(spark, data_dir).select("day", "complaints")
    lags = spark.range(-max_lag, max_lag + 1).select(F.col("id").cast("int").alias("lag_days"))
    # Each daily complaint row is expanded to its 2 * max_lag + 1 shifted days: the
    # small daily table grows by a fixed factor, not with the data.
    shifted = complaints.withColumn(
        "lag_days", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
    ).withColumn("_rday", F.date_add(F.col("day"), F.col("lag_days")))
    paired = shifted.join(revenue, "_rday", "inner")
    per_lag = paired.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("days"),
        pearson(F.col("complaints").cast("double"), F.col("revenue")).alias("corr"),
    )
    return lags.join(per_lag, "lag_days", "left").select(
        "lag_days", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"), "corr"
    )


def brand_complaint_revenue_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: correlation of its daily complaint count (0 on days without any)
    with daily revenue, over the days of complaints_vs_revenue that have revenue.

    Days without a brand's tweets contribute x = 0, so only the brand's own days are
    needed: corr = Sxy / sqrt(Sxx * Syy) from sums over those days plus the
    revenue-side totals. A constant series (zero spread) gives null.
    """
    facts = fact_tweets(spark, data_dir).where(F.col("parsed_at").isNotNull())
    brand_days = facts.groupBy("brand", utc_day(F.col("parsed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_if(F.col("sentiment_label") == "Negative").alias("x"),
    )
    # The day totals are sums over the brand-day table, so the tweets are read and
    # enriched once: both uses share one shuffle, which Spark reuses.
    day_totals = brand_days.groupBy("day").agg(F.sum("tweets").alias("tweets"))
    days = (
        daily_revenue(spark, data_dir)
        .join(day_totals, "day", "inner")
        .where(F.col("revenue").isNotNull())
        .select("day", "revenue")
    )
    totals = days.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("revenue").alias("mean_y"),
        F.var_pop("revenue").alias("var_y"),
        F.min("revenue").alias("min_y"),
        F.max("revenue").alias("max_y"),
    )
    # The revenue totals are one row, so broadcasting them is size-safe.
    one = F.lit(1).alias("_one")
    on_days = brand_days.join(days, "day", "inner").select("*", one).join(F.broadcast(totals.select("*", one)), "_one")
    x = F.col("x").cast("double")
    both = on_days.groupBy("brand", *totals.columns).agg(
        F.sum("x").alias("sx"),
        F.sum(x).alias("sum_x"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * (F.col("revenue") - F.col("mean_y"))).alias("sxy"),
    )
    n = F.col("n")
    spread_x = n * F.col("sxx") - F.col("sum_x") * F.col("sum_x")
    r = F.col("sxy") / F.sqrt(spread_x / n * F.col("var_y") * n)
    # A NaN among the sales leaves the correlation undefined, like a constant series.
    defined = (n >= 2) & (spread_x > 0) & (F.col("min_y") != F.col("max_y")) & ~F.isnan(r)
    return both.select(
        "brand",
        n.cast("bigint").alias("days"),
        F.col("sx").cast("bigint").alias("complaints"),
        F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("corr"),
    )
