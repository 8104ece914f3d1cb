"""Toxicity grades by cumulative-link ordinal regression on hashed words.

A text's features are how often it has each word and each beginning of a word, as
hashes, for its length. One set of weights gives its score; ordered thresholds cut the
score into grades, so each labelled text teaches all grades at once. The outcome is
the expected grade.

Labels say toxic or not. How severe a toxic text is follows from the share of its
features that toxic texts have and clean ones don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm import spans
from pulseboard.sources.shared import saved

BUCKETS = 1 << 20
#: Bytes of the word beginnings that count besides whole words.
BEGINNINGS = (3, 4, 5, 6, 7)
#: Labelled texts learned from, at most. All their words count.
TRAINING_ROWS = 10_000
GRADES = ("clean", "mild", "severe")
#: From this share of telling features on, a toxic text is severe.
SEVERE_SHARE = 0.03
#: The model learns as if half of all texts were toxic. Far fewer are, so it has to be this sure to reject one.
SURE = 0.9


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of each word in a row of a matrix (BUCKETS where there is none), and first and last word of each text."""
    data, offsets = spans.text_bytes(texts)
    data = spans.lowered(data)
    letter = (data - np.uint8(97) < 26) | (data >= 128)
    row, start, end = spans.ranges(offsets, ~letter)
    sums, scale = spans.running_hash(data), spans.powers(spans.INVERSE, len(data) + 1)[start]
    out = np.full((len(start), len(BEGINNINGS) + 1), BUCKETS, np.int32)
    for i, length in enumerate((0, *BEGINNINGS)):
        to = np.minimum(start + length, end) if length else end
        value = spans.mixed((sums[to] - sums[start]) * scale + np.uint64(length)) % np.uint64(BUCKETS)
        out[:, i] = np.where(end - start > length, value, BUCKETS)
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    return out, bounds[:-1], bounds[1:]


class OrdinalModel:
    """P(grade <= k) = sigmoid(thresholds[k] - score)."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def expected(self, score: np.ndarray) -> np.ndarray:
        """The expected grade: the sum of the chances to be beyond each threshold."""
        return (1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -30, 30)))).sum(axis=1)

    def beyond_clean(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.thresholds[0] - score, -30, 30)))


def scale(words: np.ndarray) -> np.ndarray:
    """What a feature counts in a text of so many words; short texts don't reach the extremes."""
    return 100 / (words + 20)


def fit(features: list[np.ndarray], words: np.ndarray, toxic: np.ndarray, odds: np.ndarray, steps: int = 300) -> OrdinalModel:
    """Learns weights and thresholds by gradient descent, from the telling features of each text and its number of words.

    `odds` are the log-odds of each bucket. Without a toxic or without a clean text, every text is clean."""
    if not len(features) or toxic.all() or not toxic.any():
        return OrdinalModel(np.zeros(BUCKETS + 1, np.float32), np.array([30.0, 30.0]))
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    bucket = np.concatenate(features)
    share = np.bincount(row, minlength=len(features)) / np.maximum(words, 1)
    grade = np.where(toxic, np.where(share >= SEVERE_SHARE, 2, 1), 0)

    # Each weight starts at the feature's log-odds, times one factor learned for all; the descent then corrects it.
    names, column = np.unique(bucket, return_inverse=True)
    value = scale(words)[row]
    weight, first = odds[names] * 0.5, np.array([2.0, 4.0])
    slope, steep = np.full(len(names), 1e-6), np.full(2, 1e-6)
    balance = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for _ in range(steps):
        score = np.bincount(row, weights=weight[column] * value, minlength=len(features))
        below = np.stack([np.zeros(len(score)), sigmoid(first[0] - score), sigmoid(first[1] - score), np.ones(len(score))])
        high, low = below[grade + 1, np.arange(len(score))], below[grade, np.arange(len(score))]
        chance = np.maximum(high - low, 1e-9)
        # d log P(grade) / d score, and the same for both thresholds.
        push = balance * (low * (1 - low) - high * (1 - high)) / chance
        gradient = -np.bincount(column, weights=push[row] * value, minlength=len(names)) + 1e-4 * weight
        edge = [-(balance * b * (1 - b) / chance * ((grade == k).astype(float) - (grade == k + 1))).sum() for k, b in enumerate(below[1:3])]
        slope, steep = slope + gradient**2, steep + np.square(edge)
        weight = weight - 0.3 * gradient / np.sqrt(slope)
        first = first - 0.3 * np.array(edge) / np.sqrt(steep)
        first[1] = max(first[1], first[0] + 0.1)
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[names] = weight
    return OrdinalModel(weights, first)


def trained(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Learns from labelled texts; labels have doc_id and toxic (0 or 1).

    Takes at most `rows` of them, half of these toxic: the ones whose doc_id hashes lowest."""
    given = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = lambda toxic: given.where(f"toxic {toxic} 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
    chosen = some(">").union(some("="))

    texts = saved(documents.select("doc_id", "text").join(chosen, "doc_id").select("text", (F.col("toxic") > 0).alias("toxic")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many toxic and clean texts each bucket occurs; the last row counts the texts."""
        for batch in spans.slices(batches):
            found, first, last = hashed_features(batch.column("text"))
            sums = np.zeros((2, BUCKETS + 1), np.int64)
            for bad, a, b in zip(batch.column("toxic").to_pylist(), first, last, strict=True):
                sums[int(bad), np.unique(np.append(found[a:b], BUCKETS))] += 1
            some = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch([pa.array(x) for x in (some, sums[1, some], sums[0, some])], ["bucket", "toxic", "clean"])

    counts = texts.mapInArrow(counted, "bucket bigint, toxic bigint, clean bigint").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Only features that several toxic texts have can tell. At most one row for each bucket.
    table = counts.where((F.col("toxic") >= 3) | (F.col("bucket") == BUCKETS)).toArrow()
    bucket, bad, good = (table.column(x).to_numpy() for x in ("bucket", "toxic", "clean"))
    total = {"toxic": bad[bucket == BUCKETS].sum(), "clean": good[bucket == BUCKETS].sum()}
    odds = np.zeros(BUCKETS + 1)
    odds[bucket] = np.log((bad + 0.5) / (total["toxic"] + 1)) - np.log((good + 0.5) / (total["clean"] + 1))
    odds[BUCKETS] = 0
    # Only features that speak for toxicity count.
    telling = documents.sparkSession.sparkContext.broadcast(odds > 1)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            found, first, last = hashed_features(batch.column("text"))
            told = [x[telling.value[x]] for x in (found[a:b].reshape(-1) for a, b in zip(first, last, strict=True))]
            yield pa.record_batch([pa.array([x.astype("<i4").tobytes() for x in told], pa.binary()), pa.array(last - first), batch.column("toxic")], ["features", "words", "toxic"])

    table = texts.mapInArrow(featured, "features binary, words bigint, toxic boolean").toArrow()  # what is telling in TRAINING_ROWS texts
    features = [np.frombuffer(x, "<i4").astype(np.int64) for x in table.column("features").to_pylist()]
    return fit(features, table.column("words").to_numpy(), table.column("toxic").to_numpy(), odds)


def judged(texts: pa.Array, model: OrdinalModel) -> tuple[np.ndarray, np.ndarray]:
    """The expected grade of each text, and whether it may stay."""
    found, first, last = hashed_features(texts)
    sums = np.concatenate([[0], np.cumsum(model.weights[found].sum(axis=1), dtype=np.float64)])
    score = (sums[last] - sums[first]) * scale(last - first)
    some = last > first
    return np.where(some, model.expected(score), 0), ~some | (model.beyond_clean(score) < SURE)


def with_toxicity(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """doc_id, severity (expected grade, 0 to 2), grade (its name) and kept: false if the text is toxic (chance of SURE or more).

    A null text, or one without letters, is clean with severity 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            severity, kept = judged(batch.column("text"), shared.value)
            grade = np.where(kept, 0, np.where(severity < 1.5, 1, 2))
            yield pa.record_batch([batch.column("doc_id"), pa.array(severity), pa.array(np.array(GRADES, object)[grade], pa.string()), pa.array(kept)], ["doc_id", "severity", "grade", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(graded, f"doc_id {kind}, severity double, grade string, kept boolean")


def without_toxic(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows that `with_toxicity` keeps, with all columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            yield batch.filter(pa.array(judged(batch.column("text"), shared.value)[1]))

    return documents.mapInArrow(clean, documents.schema)
