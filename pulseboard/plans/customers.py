"""Customers scored by when, how often and for how much they buy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.ranking import with_sum_before
from pulseboard.plans.facts import with_order_date
from pulseboard.sources.shared import saved
from pulseboard.sources.tables import read_table

#: Customers are scored in so many equal parts.
PARTS = 5


def with_score(customers: DataFrame, value: str, worst_first: Column, total: int, name: str) -> DataFrame:
    """Adds 1 to PARTS by the share of all customers that are strictly worse in `value`. Equal values get equal scores."""
    counts = customers.groupBy(value).agg(F.count("*").alias("customers"))
    worse = with_sum_before(counts, F.col("customers"), worst_first, name="worse").select(value, "worse")
    return customers.join(worse, value).withColumn(name, (1 + F.floor(PARTS * F.col("worse") / F.lit(total))).cast("int")).drop("worse")


def score_customers(orders: DataFrame) -> DataFrame:
    """recency_days, orders and revenue of each customer_name, with a score for each."""
    lines = with_order_date(orders).where("customer_name is not null and parsed_date is not null")
    sales = F.when(~F.isnan("sales"), F.col("sales"))
    # Summed per order first, so a customer with very many lines is spread over tasks.
    per_order = lines.groupBy("customer_name", "order_id").agg(F.max("parsed_date").alias("last"), F.sum(sales).alias("revenue"))
    customers = per_order.groupBy("customer_name").agg(
        F.max("last").alias("last"),
        F.count("order_id").alias("orders"),
        # Adding 0 turns a sum of -0.0 into 0.0, which ranks alike.
        (F.round(F.coalesce(F.sum("revenue"), F.lit(0.0)), 4) + F.lit(0.0)).alias("revenue"),
    )
    customers = saved(customers)
    total, latest = customers.agg(F.count("*"), F.max("last")).first()
    scored = customers.withColumn("recency_days", F.date_diff(F.lit(latest), F.col("last")))
    scored = with_score(scored, "recency_days", F.desc("recency_days"), total, "r_score")
    scored = with_score(scored, "orders", F.asc("orders"), total, "f_score")
    scored = with_score(scored, "revenue", F.asc("revenue"), total, "m_score")
    return scored.select("customer_name", "recency_days", "orders", "revenue", "r_score", "f_score", "m_score")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and value of every customer, each scored in fifths."""
    return score_customers(read_table(spark, data_dir, "order_rows"))
