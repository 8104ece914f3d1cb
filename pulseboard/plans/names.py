"""Customers that were probably entered under two spellings of one name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.sources.shared import saved
from pulseboard.sources.tables import read_table


def compared(name: Column) -> Column:
    """A name as it is compared: lower case, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def one_edit_apart(names: DataFrame) -> DataFrame:
    """All pairs (form, other_form) of distinct `form` values that one inserted, deleted or replaced character turns into each other.

    Two forms of one length are such a pair if they agree once the same position is cut from
    both; two of different length if a cut turns the longer into the shorter. Both are equal
    joins on digests of the cut forms, so names that merely look alike never meet."""
    form = F.col("form")
    positions = F.sequence(F.lit(1), F.length(form))

    def cut(i: Column) -> Column:
        return F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form)))

    # A name has a row for each of its letters here, far more than Spark expects. So these tables
    # are joined by a shuffle: broadcast, they would all pass through the driver.
    at_position = names.select("form", F.explode(F.transform(positions, lambda i: F.xxhash64(cut(i), i))).alias("key"))
    shortened = names.select("form", F.explode(F.array_distinct(F.transform(positions, lambda i: F.xxhash64(cut(i))))).alias("key"))
    other = at_position.withColumnRenamed("form", "other_form")
    replaced = at_position.join(other.hint("merge"), "key").where(F.col("form") < F.col("other_form"))
    whole = names.select(F.col("form").alias("other_form"), F.xxhash64("form").alias("key"))
    inserted = shortened.join(whole.hint("merge"), "key")
    # Different texts may share a digest.
    return replaced.unionByName(inserted).where(F.levenshtein("form", "other_form") == 1).select("form", "other_form")


def match_names(orders: DataFrame) -> DataFrame:
    """Pairs of customer names that differ as written and by one character at most as compared, with the orders under each."""
    names = orders.withColumn("form", compared(F.col("customer_name"))).where(F.col("form") != "")
    names = saved(names.groupBy(F.col("customer_name").alias("name"), "form").agg(F.count_distinct("order_id").alias("orders")))
    others = names.select(F.col("name").alias("other_name"), F.col("form").alias("other_form"), F.col("orders").alias("other_orders")).hint("merge")
    same = names.join(others, names["form"] == others["other_form"]).where(F.col("name") < F.col("other_name"))
    near = one_edit_apart(names.select("form").distinct()).join(names.hint("merge"), "form").join(others, "other_form")
    pairs = same.withColumn("edits", F.lit(0)).unionByName(near.withColumn("edits", F.lit(1)))
    ends = F.array_sort(F.array(F.struct("name", "orders"), F.struct(F.col("other_name").alias("name"), F.col("other_orders").alias("orders"))))
    low, high = (F.col("ends")[i] for i in (0, 1))
    return pairs.select("edits", ends.alias("ends")).select(
        low["name"].alias("name"), high["name"].alias("other_name"), "edits", low["orders"].alias("orders"), high["orders"].alias("other_orders")
    )


def customer_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names that are probably one person written in two ways."""
    return match_names(read_table(spark, data_dir, "order_rows"))
