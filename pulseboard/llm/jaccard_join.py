"""Links between documents that share most of their four-word shingles, found by prefixes of adaptive length.

Put the shingles of all documents in one order. If two sets resemble each other enough,
the first few of each share one; with a prefix longer by k shingles they share k more.
So a longer prefix reads more, but demands more matches before two whole sets are compared.

Most documents have no partner. A first pass takes prefixes in the order of the hashes
and drops every set that shares too few of them with any other. The rest is put in order
of frequency, rare shingles first, and each set gets the prefix length with the least
estimated cost: entries read, and candidates left to compare.

Many copies of one text would all be candidates for each other. So each set is compared
first with two hubs, one set at each end of what shares its shingles. Only where these
links leave sets apart that share a part of their prefixes are matches counted for all of them,
in blocks, so that no task holds a whole large cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm import spans
from pulseboard.llm.near_duplicates import shared_counts
from pulseboard.operators.components import components
from pulseboard.sources.shared import saved

WIDTH = 4
#: Two sets link if SHARED_PERCENT * union <= 100 * intersection.
SHARED_PERCENT = 85
#: Prefixes in hash order call for one match, and one more for so many shingles of a set.
FIRST_MATCH_EVERY = 16
#: Sets compared in one task: at most twice so many, with twice so many shingles together.
BLOCK_SETS, BLOCK_SHINGLES = 512, 500_000
#: Words of 64 bits, a power of two, that mark the rows a join will need.
MARK_WORDS = 1 << 18


def least_shared(size: np.ndarray) -> np.ndarray:
    """The fewest shingles that a set of this size shares with any set it links to."""
    return -(-SHARED_PERCENT * size // 100)


def first_matches(size: np.ndarray) -> np.ndarray:
    """Matches that prefixes in hash order are long enough for."""
    return size // FIRST_MATCH_EVERY + 1


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted shingle hashes of each text, where each text's begin, with the end last, and an id that equal sets share."""
    data, offsets = spans.text_bytes(texts)
    values, bounds = spans.shingles(spans.words(spans.lowered(data), offsets), len(texts), WIDTH)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spans.mixed(values))])
    return values, bounds, spans.mixed((sums[bounds[1:]] - sums[bounds[:-1]]) ^ np.diff(bounds).astype(np.uint64)).view(np.int64)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in spans.slices(batches):
        _, bounds, ids = shingle_sets(batch.column("text"))
        sizes = np.diff(bounds)
        yield pa.record_batch([batch.column("doc_id"), batch.column("row_id"), pa.array(sizes), pa.array(ids, mask=sizes == 0)], ["doc_id", "row_id", "n_shingles", "set_id"])


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of the prefixes in hash order. Equal sets of a slice give theirs once, which thins out large groups of copies."""
    for batch in spans.slices(batches):
        values, bounds, ids = shingle_sets(batch.column("text"))
        sizes, once = np.diff(bounds), np.zeros(len(ids), bool)
        once[np.unique(ids, return_index=True)[1]] = True
        length = np.where(once, np.minimum(sizes - least_shared(sizes) + first_matches(sizes), sizes), 0)
        inside = np.arange(len(values)) - np.repeat(bounds[:-1], sizes) < np.repeat(length, sizes)
        yield pa.record_batch([pa.array(np.repeat(ids, length)), pa.array(values[inside].view(np.int64))], ["set_id", "shingle"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in spans.slices(batches):
        values, bounds, ids = shingle_sets(batch.column("text"))
        yield pa.record_batch([pa.array(ids), pa.array(np.diff(bounds)), lists(values, bounds)], ["set_id", "n", "shingles"])


def prefix_length(size: int, frequencies: np.ndarray) -> tuple[int, int]:
    """Entries of the prefix of a set, and the matches it calls for; `frequencies` are those of its shared shingles, rising.

    Each entry is read with all others of its shingle. Of the sets met there, at most one
    in `matches` has enough of them to be compared, which takes one step for each shingle."""
    least = int(least_shared(np.int64(size)))
    matches = np.arange(1, least + 1)
    read = np.cumsum(frequencies - 1)[len(frequencies) - least + matches - 1]
    best = int(np.argmin(read + size * (read / matches)))
    return len(frequencies) - least + best + 1, best + 1


def _adapted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries, size = batch.column("entries"), batch.column("n").to_numpy()
        bounds = entries.offsets.to_numpy() - entries.offsets[0].as_py()
        times, shingle = (entries.flatten().field(x).to_numpy() for x in ("times", "shingle"))
        chosen = [prefix_length(int(n), times[a:b]) for n, a, b in zip(size, bounds[:-1], bounds[1:], strict=True)]
        length, matches = np.array(chosen, np.int64).reshape(-1, 2).T
        row = np.repeat(np.arange(len(size)), length)
        at = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length) + bounds[:-1][row]
        first = at - bounds[:-1][row] <= (length - matches)[row]
        columns = [shingle[at], batch.column("set_id").to_numpy()[row], matches[row], first]
        yield pa.record_batch([*map(pa.array, columns)], ["shingle", "set_id", "matches", "first"])


def _compared(unit: pa.Table) -> pa.Table:
    """Joins the sets of a unit that are linked, directly or through others here: each one with the first of its group."""
    count = len(unit)
    size, matches, group, ids = (unit.column(x).to_numpy() for x in ("n", "matches", "group", "set_id"))

    def shared(column: str) -> np.ndarray:
        values = unit.column(column).combine_chunks()
        return shared_counts(values.flatten().to_numpy(), pc.list_parent_indices(values).to_numpy(), count)

    link = (shared("prefix") >= np.minimum(matches[:, None], matches[None, :])) & (group[:, None] != group[None, :])
    if link.any():
        both = shared("shingles")
        link &= 100 * both >= SHARED_PERCENT * (size[:, None] + size[None, :] - both)
    np.fill_diagonal(link, True)
    label, last = np.arange(count), None
    while last is None or (label != last).any():
        last, label = label, np.where(link, label[None, :], count).min(axis=1)
    return pa.table({"a": ids[label != np.arange(count)], "b": ids[label[label != np.arange(count)]]})


def among(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose `column`, a 64-bit hash, is in that of `wanted`, and a few others.

    Put before a join, this keeps large rows without a partner out of its shuffle. All tasks
    get the marks, which have a fixed size however many rows are wanted."""
    word, bit = F.col(column).bitwiseAND(F.lit(MARK_WORDS - 1)).alias("word"), f"cast(shiftrightunsigned({column}, 58) as int)"
    marks = wanted.groupBy(word).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("marks"))
    return rows.select("*", word).join(F.broadcast(marks), "word").where(f"getbit(marks, {bit}) = 1").drop("word", "marks")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of `pairs` (a, b) whose whole sets are alike enough."""
    sets = among(sets, "set_id", pairs.select(F.explode(F.array("a", "b")).alias("set_id")))

    def side(x: str) -> DataFrame:
        return pairs.join(sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"set_{x}")), x)

    both = side("a").join(side("b"), ["a", "b"]).withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
    return both.where(100 * F.col("shared") >= SHARED_PERCENT * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def shared_entries(entries: DataFrame) -> DataFrame:
    """The entries (set_id, shingle) whose shingle another set has too, with the least and the greatest set that has it: low, high.

    A window sends each entry once; a join with the shared shingles would send it twice."""
    same = Window.partitionBy("shingle")
    return entries.withColumns({"low": F.min("set_id").over(same), "high": F.max("set_id").over(same)}).where("low <> high")


def links(documents: DataFrame, described: DataFrame) -> DataFrame:
    """Pairs of set ids (a, b) that join up all sets which links join, directly or through others."""
    entries = documents.select("text").mapInArrow(_prefixes, "set_id bigint, shingle bigint")
    matches = shared_entries(entries).groupBy("set_id").count()
    sources = described.groupBy("set_id").agg(F.min("row_id").alias("row_id"), F.min("n_shingles").alias("n"))
    # The smaller partner may have asked for fewer matches.
    enough = F.expr(f"count > greatest(-((-{SHARED_PERCENT} * n) div 100), 1) div {FIRST_MATCH_EVERY}")
    # Written down, as the marks and the join both read them.
    able = saved(sources.join(matches, "set_id").where(enough).select("row_id"))
    # Rows may repeat. Their texts take less room in a shuffle than their shingles.
    # Spark would move a semi join below the marks, and shuffle all texts.
    texts = among(documents, "row_id", able).join(able, "row_id").dropDuplicates(["row_id"]).select("text")
    sets = saved(texts.mapInArrow(_whole, "set_id bigint, n bigint, shingles array<bigint>"))

    entries = sets.select("set_id", "n", F.explode("shingles").alias("shingle"))
    common = entries.withColumn("times", F.count("*").over(Window.partitionBy("shingle"))).where("times > 1")
    ordered = F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("entries")
    ordered = common.groupBy("set_id", "n").agg(ordered).where(100 * F.size("entries") >= SHARED_PERCENT * F.col("n"))
    entries = saved(ordered.mapInArrow(_adapted, "shingle bigint, set_id bigint, matches bigint, first boolean"))

    hubs = shared_entries(entries).select("set_id", F.inline(F.array(*[F.struct(F.lit(x).alias("end"), F.col(x).alias("hub")) for x in ("low", "high")])))
    hubs = hubs.where("set_id <> hub").groupBy("set_id", "end", "hub").count()
    hubs = hubs.groupBy("set_id", "end").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub"))
    pairs = saved(hubs.select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct())
    near = saved(linked(pairs, sets))

    # Sets that share no entry, even at the least prefix length, can't link. The rest forms clusters.
    clusters = components(shared_entries(entries).where("first").select(F.col("set_id").alias("a"), F.col("low").alias("b")))
    groups = components(near)
    of = lambda table, name: table.select(F.col("node").alias("set_id"), F.col("component").alias(name))
    members = sets.select("set_id", "n").join(of(clusters.union(clusters.select("component", "component").distinct()), "cluster"), "set_id")
    members = saved(members.join(of(groups, "group"), "set_id", "left").withColumn("group", F.coalesce("group", "set_id")))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).alias("blocks")
    # Clusters that are one group already need no more links.
    open_clusters = members.groupBy("cluster").agg(parts, F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most")
    unsettled = saved(members.join(open_clusters, "cluster").select("set_id", "group", "cluster", "blocks"))
    prefixes = entries.join(unsettled, "set_id", "left_semi").groupBy("set_id", "matches").agg(F.collect_list("shingle").alias("prefix"))
    whole = unsettled.join(among(sets, "set_id", unsettled), "set_id").join(prefixes, "set_id")
    own, every = F.pmod(F.xxhash64("set_id"), "blocks"), F.sequence(F.lit(0), F.col("blocks") - 1)
    every = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(every, own))
    units = whole.select("set_id", "n", "shingles", "matches", "prefix", "group", "cluster", own.alias("own"), F.explode(every).alias("other"))
    units = units.withColumn("unit", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other"))).drop("cluster", "own", "other")
    return near.union(units.groupBy("unit").applyInArrow(_compared, "a bigint, b bigint"))


def with_classes(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of `documents` (doc_id, text; other columns are ignored).

    component_id is the smallest doc_id that the row reaches over links, itself included.
    Texts with the same shingles are always in one class. A null or empty text, or one
    without words, has no shingles and links with nothing. Rows without a doc_id take part,
    but don't name a class unless no other row can."""
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    described = saved(documents.mapInArrow(_described, f"doc_id {kind}, row_id bigint, n_shingles bigint, set_id bigint"))
    groups = components(links(documents, described)).select(F.col("node").alias("set_id"), "component")
    rows = described.where("n_shingles > 0").select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    # Written down, so that the join can split the rows of a very large class.
    rows = saved(rows.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")))
    names = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rows.join(names, "component").select("doc_id", "n_shingles", "component_id").union(alone)
