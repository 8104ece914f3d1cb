"""What customers buy together in one order."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.sources.shared import saved
from pulseboard.sources.tables import read_table

#: Items go together if at least one in so many baskets holds them all.
BASKETS_PER_SET = 1000


def basket_rules(orders: DataFrame) -> DataFrame:
    """A rule for each item of each frequent set of sub-categories: who buys the others buys that one too.

    A basket holds the distinct sub-categories of an order. Rules of low confidence stay."""
    lines = orders.where(F.col("sub_category").isNotNull())
    baskets = saved(lines.groupBy("order_id").agg(F.collect_set("sub_category").alias("items")).select("items"))
    total = baskets.count()
    least = -(-total // BASKETS_PER_SET)
    # Half a basket less than the limit, so that rounding can't drop a set exactly on it.
    growth = FPGrowth(itemsCol="items", minSupport=max(0.0, least - 0.5) / max(1, total))
    sets = saved(growth.fit(baskets).freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").alias("orders")))
    rules = sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("with_antecedent"))
    consequents = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("with_consequent"))
    confidence = F.col("orders") / F.col("with_antecedent")
    return rules.join(antecedents, "antecedent").join(consequents, "consequent").select(
        "antecedent",
        "consequent",
        "orders",
        (F.col("orders") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / F.lit(total))).alias("lift"),
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product sub-categories customers buy in one order."""
    return basket_rules(read_table(spark, data_dir, "order_rows"))
