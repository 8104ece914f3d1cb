"""Connected components and ranks over whole tables, against plain Python."""

import random

from pyspark.sql import functions as F

from pulseboard.operators.components import components
from pulseboard.operators.ranking import with_sum_before


def test_components_of_chains_loops_and_stars(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(200)]
    loop = [(300 + i, 300 + (i + 1) % 7) for i in range(7)]
    star = [(400, 401 + i) for i in range(50)]
    edges = chain + loop + star + star[:5] + [(b, a) for a, b in loop] + [(900, 900)]
    rng.shuffle(edges)
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    expected = {i: 0 for i in range(201)} | {300 + i: 300 for i in range(7)} | {400 + i: 400 for i in range(51)}
    assert {node: found.get(node, node) for node in expected} == expected
    assert 900 not in found


def test_sum_before_covers_the_whole_table(spark):
    rng = random.Random(2)
    rows = [(rng.randint(-50, 50), i, rng.randint(0, 9)) for i in range(500)]
    table = spark.createDataFrame(rows, "value bigint, id bigint, amount bigint").repartition(5)
    found = with_sum_before(table, F.col("amount"), F.desc("value"), F.col("id")).collect()
    total, expected = 0, {}
    for value, i, amount in sorted(rows, key=lambda r: (-r[0], r[1])):
        expected[i] = total
        total += amount
    assert {r["id"]: r["before"] for r in found} == expected
    assert with_sum_before(table.limit(0), F.lit(1), F.col("id")).count() == 0
