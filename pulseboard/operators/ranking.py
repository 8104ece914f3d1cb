"""Places in one order over a whole table, without sorting it in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.sources.shared import saved


def with_sum_before(rows: DataFrame, amount: Column, *order: Column, name: str = "before") -> DataFrame:
    """Adds the sum of `amount` over all rows that come before this one in the given order; 0 for the first.

    The table is dealt in ranges of the order and written down. Only the totals of the
    ranges, one for each partition, meet in one task. Rows equal in `order` stand in any
    order among themselves. `rows` has no column named range_no."""
    dealt = rows.repartitionByRange(*order).withColumn(name, amount).withColumn("range_no", F.spark_partition_id())
    dealt = saved(dealt)
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("range_no").agg(F.sum(name).alias("range_sum"))
    starts = starts.select("range_no", F.coalesce(F.sum("range_sum").over(earlier), F.lit(0)).alias("range_start"))
    inside = Window.partitionBy("range_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn(name, F.coalesce(F.sum(name).over(inside), F.lit(0)))
    return summed.join(starts, "range_no").withColumn(name, F.col(name) + F.col("range_start")).drop("range_no", "range_start")
