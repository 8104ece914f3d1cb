"""Groups of near-duplicate documents by fast similarity sketching.

A document is the set of its distinct five-word shingles. Each set is sketched by
rounds of hashed bin placement: in a round every shingle falls into one bin with a
value, each bin keeps the value of the earliest round and then the smallest, and
rounds go on until every bin is full. Two sketches agree in a bin with the
resemblance of their sets as probability. Bands of bins gather candidates; the full
sets then decide every link, so a sketch can only miss a link (chance below 1e-5 at
the threshold), never invent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm import spans
from pulseboard.llm.passages import row_id
from pulseboard.operators.components import components
from pulseboard.sources.shared import saved

WIDTH = 5
BINS = 128
BANDS = 32
#: A link needs SHARED_PERCENT * union <= 100 * intersection.
SHARED_PERCENT = 75
#: Candidate sets compared at once: at most so many, with so many shingles together.
BLOCK_SETS, BLOCK_SHINGLES = 256, 500_000
#: Sets of a large cluster that all its blocks are compared with, on average.
HUBS = 16


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingle hashes of each text, and where each text's begin, with the end last."""
    data, offsets = spans.text_bytes(texts)
    return spans.shingles(spans.words(spans.lowered(data), offsets), len(texts), WIDTH)


def set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set: equal for equal sets; two of n different sets share one with a chance of n^2 / 2^65."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spans.mixed(values))])
    return spans.mixed((sums[bounds[1:]] - sums[bounds[:-1]]) ^ np.diff(bounds).astype(np.uint64)).view(np.int64)


def sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of BINS values for each set; rows of empty sets are of no use."""
    bins, n = np.uint64(BINS), len(bounds) - 1
    out = np.full((n, BINS), np.iinfo(np.uint64).max)
    row = np.repeat(np.arange(n), np.diff(bounds))
    for i in range(2 * BINS):
        if not len(row):
            break
        h = spans.mixed(values ^ spans.mixed(np.full(1, i + 1, np.uint64)))
        # The first BINS rounds throw each shingle into any bin, later ones fill one bin each.
        place = (h % bins).astype(np.int64) if i < BINS else i - BINS
        np.minimum.at(out.reshape(-1), row * BINS + place, (np.uint64(i) << np.uint64(56)) | (h >> np.uint64(8)))
        open_rows = (out == np.iinfo(np.uint64).max).any(axis=1)[row]
        row, values = row[open_rows], values[open_rows]
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    parts = sketch.reshape(len(sketch), BANDS, -1)
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sketch), 1))
    for i in range(parts.shape[2]):
        key = spans.mixed(key * spans.BASE + parts[:, :, i])
    return key.view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in spans.slices(batches):
        values, bounds = shingle_sets(batch.column("text"))
        keys = band_keys(sketches(values, bounds)).reshape(-1)
        counts = np.diff(bounds)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32()), pa.array(keys))
        yield pa.record_batch([batch.column("doc_id"), batch.column("row_id"), pa.array(counts), pa.array(set_ids(values, bounds), mask=counts == 0), lists], ["doc_id", "row_id", "n_shingles", "set_id", "bands"])


def shared_counts(values: np.ndarray, row: np.ndarray, sets: int) -> np.ndarray:
    """How many values each pair of sets shares, as a square matrix."""
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    counts = np.diff(np.append(begins, len(values)))
    count, column = np.repeat(counts, counts), np.repeat(np.cumsum(counts > 8) - 1, counts)
    out = np.zeros(sets * sets, np.int64)
    few = count <= 8
    v, r = values[few], row[few]
    for i in range(1, 8):
        same = v[i:] == v[:-i]
        out += np.bincount(r[i:][same] * sets + r[:-i][same], minlength=sets * sets)
    out = out.reshape(sets, sets)
    out = out + out.T
    column, row = column[~few], row[~few]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [at, at + 2048])
        has = np.zeros((sets, 2048), np.float32)
        has[row[a:b], column[a:b] - at] = 1
        out += (has @ has.T).astype(np.int64)
    return out


def _linked(values: list[np.ndarray], ids: np.ndarray) -> pa.RecordBatch:
    """Joins the sets that are linked, directly or through others here: each one with the first of its group."""
    sizes = np.array([len(x) for x in values])
    shared = shared_counts(np.concatenate(values), np.repeat(np.arange(len(values)), sizes), len(values))
    link = 100 * shared >= SHARED_PERCENT * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(link, True)
    label = np.arange(len(values))
    while True:
        new = np.where(link, label[None, :], len(values)).min(axis=1)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(values))
    return pa.record_batch([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["a", "b"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the sets of each unit; whole units follow one another and are taken together while they are small."""
    values, ids, seen, last = [], [], set(), None
    for batch in spans.slices(batches):
        found, bounds = shingle_sets(batch.column("text"))
        own = set_ids(found, bounds)
        for i, unit in enumerate(batch.column("unit").to_pylist()):
            if unit != last and (len(values) >= BLOCK_SETS or sum(map(len, values)) >= BLOCK_SHINGLES):
                yield _linked(values, np.array(ids))
                values, ids, seen = [], [], set()
            last = unit
            if own[i] in seen:
                continue
            seen.add(own[i])
            values.append(found[bounds[i] : bounds[i + 1]].copy())
            ids.append(own[i])
    if len(values) > 1:
        yield _linked(values, np.array(ids))


def block_count() -> Column:
    return F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES))


def every(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def block_units(members: DataFrame) -> DataFrame:
    """Where the sets of `members` (row_id, set_id, cluster, n) are compared first: row_id, unit.

    A cluster is cut into blocks. A few of its sets, chosen by hash, go to all blocks, so
    that what is alike in different blocks is joined up through them."""
    blocks = members.groupBy("cluster").agg(block_count().alias("blocks"), F.count("*").alias("sets"))
    hub = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("set_id", F.lit("hub")), "sets") < HUBS)
    places = F.when(hub, every("blocks")).otherwise(F.array(F.pmod(F.xxhash64("set_id"), "blocks")))
    return members.join(blocks, "cluster").select("row_id", "cluster", F.explode(places).alias("block")).select("row_id", F.xxhash64("cluster", "block").alias("unit"))


def remaining_units(members: DataFrame, sketched: DataFrame, groups: DataFrame) -> DataFrame:
    """Where sets of large clusters are compared that the first links left apart: row_id, unit.

    Clusters that are one group of `groups` (node, component) need no more links. In others,
    only sets in a band of `sketched` (row_id, bands) with another group can still link to
    one. Those in the largest group of their cluster are joined up already, so only the
    others are compared with all."""
    large = members.groupBy("cluster").agg(block_count().alias("blocks")).where("blocks > 1").select("cluster")
    grouped = members.join(large, "cluster").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = saved(grouped.select("row_id", "set_id", "cluster", "n", F.coalesce("component", "set_id").alias("group")))
    several = grouped.groupBy("cluster").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most").select("cluster")
    # One row of each set has its bands, however many copies there are.
    held = grouped.join(several, "cluster").join(sketched.select("row_id", "bands"), "row_id").select("set_id", "group", F.explode("bands").alias("band"))
    mixed = held.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most").select("band")
    apart = grouped.join(held.join(mixed, "band").select("set_id").distinct(), "set_id")

    sizes = apart.groupBy("cluster", "group").agg(F.count("*").alias("sets"))
    largest = sizes.groupBy("cluster").agg(F.max_by("group", F.struct("sets", "group")).alias("largest"))
    apart = saved(apart.join(largest, "cluster").withColumn("loose", F.col("group") != F.col("largest")))
    blocks = apart.groupBy("cluster").agg(block_count().alias("blocks"))
    loose_blocks = apart.where("loose").groupBy("cluster").agg(block_count().alias("loose_blocks"))
    own, own_loose = F.pmod(F.xxhash64("set_id"), "blocks"), F.pmod(F.xxhash64("set_id"), "loose_blocks")
    pair = lambda a, b: F.struct(a.alias("loose_block"), b.alias("block"))
    with_all = F.transform(every("loose_blocks"), lambda x: pair(x, own))
    places = F.when(F.col("loose"), F.array_union(with_all, F.transform(every("blocks"), lambda x: pair(own_loose, x)))).otherwise(with_all)
    units = apart.join(blocks, "cluster").join(loose_blocks, "cluster").select("row_id", "cluster", F.explode(places).alias("place"))
    return units.select("row_id", F.xxhash64("cluster", "place.loose_block", "place.block").alias("unit"))


def compared(candidates: DataFrame) -> DataFrame:
    """Links (a, b) of set ids that join up all linked sets of each unit of `candidates` (unit, text)."""
    return candidates.repartition("unit").sortWithinPartitions("unit").mapInArrow(_links, "a bigint, b bigint")


def with_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept, row_id and first for each row of `documents` (doc_id, text; other columns are ignored).

    row_id is the same for rows with the same doc_id and text. component_id is the smallest doc_id that the row reaches over links, kept is true
    where that is its own. Several rows may have this doc_id; only one row_id of them is
    the group's first. A null or empty text, or one without words, has no shingles
    and links with nothing. Rows with the same text are always in one group. Rows
    without a doc_id take part, but don't name a group unless no other row can.

    Candidate sets form clusters. A large cluster is compared in blocks, so no task holds
    a whole hot cluster. The texts sent grow with its size, and beyond that only with the
    sets that these comparisons leave apart from the cluster's largest group."""
    documents = documents.select("doc_id", "text", row_id().alias("row_id"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    sketched = saved(documents.mapInArrow(_sketched, f"doc_id {kind}, row_id bigint, n_shingles bigint, set_id bigint, bands array<bigint>"))
    bands = sketched.where("n_shingles > 0").select("set_id", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first <> last")
    clusters = components(bands.join(first, "band").select(F.col("set_id").alias("a"), F.col("first").alias("b")))

    stars = clusters.union(clusters.select("component", "component").distinct()).toDF("set_id", "cluster")
    sources = sketched.where("n_shingles > 0").groupBy("set_id").agg(F.min("row_id").alias("row_id"), F.first("n_shingles").alias("n"))
    members = saved(stars.join(sources, "set_id"))
    # A merge join at every size: the candidates are a fixed share of all documents.
    links = saved(compared(documents.join(block_units(members).hint("merge"), "row_id").select("unit", "text")))
    groups = components(links)
    units = saved(remaining_units(members, sketched, groups))
    if not units.isEmpty():
        groups = components(links.union(compared(documents.join(units, "row_id").select("unit", "text"))))

    # Rows without shingles get a group of their own, spread over all partitions.
    alone = F.coalesce("set_id", F.xxhash64("doc_id"))
    rows = sketched.select("doc_id", "row_id", "n_shingles", alone.alias("node")).join(groups, "node", "left")
    rows = rows.select("doc_id", "row_id", "n_shingles", F.coalesce("component", "node").alias("group"))
    # Written down, so that the join can split the rows of a very large group.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    names = saved(rows.where("n_shingles > 0").groupBy("group").agg(least.alias("least")))
    some = F.col("n_shingles") > 0
    component = F.when(some, F.col("least.doc_id")).otherwise(F.col("doc_id"))
    kept, first = component.eqNullSafe(F.col("doc_id")), ~some | (F.col("least.row_id") == F.col("row_id"))
    return rows.join(names, "group", "left").select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"), "row_id", first.alias("first"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all columns: its first by `with_groups`. Rows without words all stay.

    Rows that share a doc_id but belong to different groups are told apart. Of rows equal
    in doc_id and text, one stays."""
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    firsts = with_groups(documents).where("first and n_shingles > 0").select("row_id").distinct()
    # The columns travel in a struct, so that their names can't clash with row_id.
    whole = documents.where(worded).select(F.struct("*").alias("row"), row_id().alias("row_id"))
    kept = whole.join(firsts.hint("merge"), "row_id", "left_semi").dropDuplicates(["row_id"]).select("row.*")
    return kept.union(documents.where(~worded))
