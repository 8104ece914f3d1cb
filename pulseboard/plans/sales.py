"""Sales analytics over fact_sales and the raw order lines.

All aggregates are ``groupBy`` with map-side partial aggregation, so a skewed key
(a customer or state holding a large share of lines) is combined inside each task
before the shuffle instead of landing whole on one reducer.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.dates import month_start
from pulseboard.functions.text import first_name_token
from pulseboard.operators.gender import name_dictionary, with_gender
from pulseboard.plans.facts import build_fact_sales, with_order_date
from pulseboard.schemas import ORDER_VALUE_COLUMNS
from pulseboard.sources.tables import read_table

# Relative accuracy of the approximate aggregates (percentile_approx accuracy and
# HyperLogLog++ relative standard deviation).
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def _money(df: DataFrame) -> list:
    return [
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    ]


def sales_rollup(facts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue, profit, units and lines per parsed order day (and ``by`` columns);
    lines with no parsed date are left out."""
    keys = [F.col("parsed_date").alias("day"), *[F.col(c) for c in (by or [])]]
    return facts.where(F.col("parsed_date").isNotNull()).groupBy(*keys).agg(*_money(facts))


def _dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_order_date(read_table(spark, data_dir, "order_rows"))


def sales_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, units and lines per order day."""
    return sales_rollup(_dated_orders(spark, data_dir))


def sales_rollup_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, units and lines per order day and category (as written)."""
    return sales_rollup(_dated_orders(spark, data_dir), ["category"])


def sales_rollup_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, units and lines per order day and customer state (as written)."""
    return sales_rollup(_dated_orders(spark, data_dir), ["state"])


def sales_rollup_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, units and lines per order day and predicted customer gender."""
    facts = build_fact_sales(read_table(spark, data_dir, "order_rows"), read_table(spark, data_dir, "first_names"))
    return sales_rollup(facts, ["gender_predicted"])


def sales_rollup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend view: revenue, profit, units and lines per month and category."""
    dated = _dated_orders(spark, data_dir).where(F.col("parsed_date").isNotNull())
    return dated.groupBy(month_start(F.col("parsed_date")).alias("month"), "category").agg(*_money(dated))


def gender_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and lines per category and predicted gender, with each gender's share
    of its category's lines."""
    facts = build_fact_sales(read_table(spark, data_dir, "order_rows"), read_table(spark, data_dir, "first_names"))
    grouped = facts.groupBy("category", "gender_predicted").agg(
        F.sum("sales").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    # The window runs over the aggregated rows: a handful per category.
    per_category = Window.partitionBy("category")
    return grouped.withColumn("share", F.col("lines") / F.sum("lines").over(per_category))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: lines, revenue, profit, units, and the order's date,
    customer and state when its lines agree on them."""
    orders = read_table(spark, data_dir, "order_rows")

    def agreed(c: str):
        return F.when(F.min(c) == F.max(c), F.min(c)).alias(c)

    return orders.groupBy("order_id").agg(
        agreed("order_date"),
        agreed("customer_name"),
        agreed("state"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").cast("bigint").alias("units"),
    ).select("order_id", "order_date", "customer_name", "state", "lines", "revenue", "profit", "units")


def _valid(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def top_customers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest revenue (ties by name, binary order)."""
    orders = read_table(spark, data_dir, "order_rows").where(F.col("customer_name").isNotNull() & _valid("sales"))
    per_customer = orders.groupBy("customer_name").agg(
        F.sum("sales").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    )
    top = per_customer.orderBy(F.desc("revenue"), F.asc("customer_name")).limit(n)
    # Ranking runs over the n rows left after the top-n cut.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("customer_name"))))
    return ranked.select(F.col("rank").cast("int"), "customer_name", "revenue", "lines", "orders")


def profit_margin_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit margin and mean discount per category and sub-category."""
    orders = read_table(spark, data_dir, "order_rows").where(_valid("sales") & _valid("profit"))
    g = orders.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.avg("discount").alias("avg_discount"),
    )
    return g.withColumn("margin", F.when(F.col("revenue") != 0, F.col("profit") / F.col("revenue"))).select(
        "category", "sub_category", "lines", "revenue", "profit", "margin", "avg_discount"
    )


def sales_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of line revenue per category."""
    orders = read_table(spark, data_dir, "order_rows").where(_valid("sales"))
    q = orders.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("sales", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("category", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and an approximate count of distinct customers per order day."""
    dated = _dated_orders(spark, data_dir).where(
        F.col("parsed_date").isNotNull() & F.col("customer_name").isNotNull()
    )
    g = dated.groupBy(F.col("parsed_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_name", DISTINCT_RSD).alias("_est"),
    )
    return g.select("day", "lines", F.least(F.col("_est"), F.col("lines")).alias("customers"))


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of lines identical in every column but row_id (nulls equal)."""
    orders = read_table(spark, data_dir, "order_rows")
    g = orders.groupBy(*ORDER_VALUE_COLUMNS).agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("first_row_id", "copies", "order_id", "customer_name", "sales")


def unparsed_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose order date is missing or not a valid month/day/year."""
    dated = _dated_orders(spark, data_dir)
    return dated.where(F.col("parsed_date").isNull()).select("row_id", "order_id", "order_date")


def unmatched_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-name tokens the dictionary does not know, with their line and distinct
    customer counts, to grow the dictionary."""
    orders = read_table(spark, data_dir, "order_rows").select(
        first_name_token(F.col("customer_name")).alias("first_name_token"), "customer_name"
    )
    known = name_dictionary(read_table(spark, data_dir, "first_names")).select(F.col("first_name").alias("first_name_token"))
    unknown = orders.where(F.col("first_name_token") != "").join(known, "first_name_token", "left_anti")
    return unknown.groupBy("first_name_token").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("customer_name").alias("customers")
    )


__all__ = [
    "sales_rollup",
    "sales_rollup_daily",
    "sales_rollup_by_category",
    "sales_rollup_by_state",
    "sales_rollup_by_gender",
    "sales_rollup_monthly",
    "gender_revenue_by_category",
    "order_totals",
    "top_customers",
    "profit_margin_by_subcategory",
    "sales_quantiles_by_category",
    "approx_distinct_customers_daily",
    "repeated_order_lines",
    "unparsed_order_dates",
    "unmatched_first_names",
    "with_gender",
]
