"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.sources.shared import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (a, b) reaches: node, component. Nodes without another have no row.

    Alternates two steps that hang the neighbours of a node on the smallest of them, until
    only stars are left. Each is a grouped minimum and a join, so a node with very many
    neighbours is summed before the shuffle and split by the join. A chain of n nodes
    takes about log n alternations."""
    edges, last = saved(edges.where("a <> b").distinct()), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = saved(smaller.union(least).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.toDF("node", "component")
        last = state
