"""Importance resampling: draws documents in proportion to how much they look like a target text.

A text's features are its words and, if asked for, runs of several words, hashed into
buckets. Each bucket gains by how much more frequent it is in the target than in the
corpus; a document's weight is the mean gain of its features. With Gumbel noise added,
the highest weights are a draw without replacement in proportion to likeness.

A corpus repeats many lines. Line feeds separate words, so each distinct line is
counted once, times its occurrences; runs of words across line feeds are counted apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm import spans
from pulseboard.operators.ranking import with_sum_before
from pulseboard.sources.shared import saved

BUCKETS = 10_000
#: Words in the longest run that is a feature.
MAX_WORDS = 1
#: Shorter documents aren't drawn.
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
#: Bytes of a word that are hashed for all words at once; the rest of a longer one by itself.
LONG_WORD = 64


def crc_table() -> np.ndarray:
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(0xEDB88320), value >> 1)
    return value


CRC_TABLE = crc_table()


def crc_extended(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each row, the crc32 of what `crc` stands for and the bytes from start to end after it."""
    order = np.argsort(start - end, kind="stable")
    at, length, state = start[order], (end - start)[order], ~crc[order]
    for i in range(LONG_WORD):
        left = np.searchsorted(-length, -i)  # longer ones come first
        if not left:
            break
        state[:left] = CRC_TABLE[(state[:left] ^ data[at[:left] + i]) & 255] ^ (state[:left] >> 8)
    state = ~state
    for j in range(np.searchsorted(-length, -LONG_WORD)):
        state[j] = zlib.crc32(data[at[j] + LONG_WORD : at[j] + length[j]].tobytes(), int(state[j]))
    out = np.empty_like(state)
    out[order] = state
    return out


class Features(NamedTuple):
    """Each feature's row and bucket, and whether it goes across a line feed."""

    row: np.ndarray
    bucket: np.ndarray
    across: np.ndarray


def features(texts: pa.Array, max_words: int) -> tuple[Features, np.ndarray]:
    """The features of some texts, and the number of words in each text."""
    data, offsets = spans.text_bytes(texts)
    data = spans.lowered(data)
    row, start, end = spans.ranges(offsets, ~((data - np.uint8(48) < 10) | (data - np.uint8(97) < 26) | (data >= 128)))
    line = np.concatenate([[0], np.cumsum(data == 10)])[start]
    space, n = np.array([32], np.uint8), len(row)
    crc, parts = crc_extended(np.zeros(n, np.uint32), data, start, end), []
    for more in range(max_words):
        last = np.arange(more, n)
        first = last - more
        if more:
            nothing = np.zeros(len(last), np.int64)
            crc = crc_extended(crc[: len(last)], space, nothing, nothing + 1)
            crc = crc_extended(crc, data, start[last], end[last])
        same = row[first] == row[last]
        parts.append(Features(row[first][same], (crc % np.uint32(BUCKETS))[same].astype(np.int64), (line[first] != line[last])[same]))
    return Features(*map(np.concatenate, zip(*parts, strict=True))), np.bincount(row, minlength=len(texts))


def bucket_counts(texts: DataFrame, max_words: int = MAX_WORDS) -> np.ndarray:
    """How many features of all `texts` (text) fall into each bucket."""

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches, "line"):
            found, _ = features(batch.column("line"), max_words)
            sums = np.zeros(BUCKETS, np.int64)
            np.add.at(sums, found.bucket, batch.column("times").to_numpy()[found.row])
            yield counted(sums)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            found, _ = features(batch.column("text"), max_words)
            yield counted(np.bincount(found.bucket[found.across], minlength=BUCKETS))

    def counted(sums: np.ndarray) -> pa.RecordBatch:
        some = np.flatnonzero(sums)
        return pa.record_batch([pa.array(some, pa.int64()), pa.array(sums[some], pa.int64())], ["bucket", "n"])

    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    counts = lines.mapInArrow(within, "bucket bigint, n bigint")
    if max_words > 1:
        counts = counts.union(texts.select("text").mapInArrow(across, "bucket bigint, n bigint"))
    table = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # at most BUCKETS rows
    out = np.zeros(BUCKETS, np.int64)
    out[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def gumbel(doc_id: Column) -> Column:
    """A thousandfold of Gumbel noise, the same for a doc_id in every run; a null one counts as empty."""
    key = F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln(uniform)))


def resampled(documents: DataFrame, target: DataFrame, max_words: int = MAX_WORDS, percent: int = DRAWN_PERCENT) -> DataFrame:
    """doc_id, n_features, weight, score and rank for each row of `documents` (doc_id, text; other columns are ignored).

    Draws `percent` of the documents that have MIN_WORDS or more words: those with the
    highest scores, ties to the smaller doc_id. Only drawn ones have a rank, from 1.
    `target` has a text column. A null or empty text has no features and weight 0. Rows
    that share a doc_id are scored and drawn one by one."""
    documents = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(gains(bucket_counts(documents, max_words), bucket_counts(target, max_words)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            found, words = features(batch.column("text"), max_words)
            sums, sizes = np.zeros(len(words), np.int64), np.bincount(found.row, minlength=len(words))
            np.add.at(sums, found.row, shared.value[found.bucket])
            columns = [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums // np.maximum(sizes, 1))]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.mapInArrow(weighed, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    scored = saved(scored.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"))))
    able = scored.where(F.col("n_words") >= MIN_WORDS)
    drawn = able.count() * percent // 100
    rank = F.col("before") + 1
    ranked = with_sum_before(able, F.lit(1).cast("bigint"), F.desc("score"), F.col("doc_id"))
    ranked = ranked.withColumn("rank", F.when(rank <= drawn, rank))
    rest = scored.where(F.col("n_words") < MIN_WORDS).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.drop("before").unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
