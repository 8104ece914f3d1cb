"""Language identification by naive Bayes over hashed character n-grams.

Texts are lower-cased, and each run of one to three characters is hashed into a
bucket. Training counts the buckets of each language over all training rows; a text's
score is the sum of its n-grams' log-probabilities, looked up in a matrix of fixed
size that goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm import spans

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
#: Added to every count, so that an n-gram not seen in training rules no language out.
SMOOTHING = 0.5
UNKNOWN = "und"


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each text's n-grams, one row for each width, and where each text's characters begin.

    An n-gram that would reach into the next text has the last bucket, which has no weight."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy())]).astype(np.int64)
    data, _ = spans.text_bytes(texts)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(chars))
    out, value = np.full((len(WIDTHS), len(chars)), BUCKETS, np.int64), np.zeros(len(chars), np.uint64)
    for i in range(max(WIDTHS)):
        n = max(len(chars) - i, 0)
        value[:n] = spans.mixed(value[:n] * spans.BASE + chars[i:] + np.uint64(1))
        if i + 1 in WIDTHS:
            out[WIDTHS.index(i + 1)] = np.where(left > i, value % np.uint64(BUCKETS), BUCKETS)
    return out, offsets


class Languages:
    """The learned languages, and the log-probability of each bucket in each of them."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        likely = np.log(counts + SMOOTHING) - np.log((counts + SMOOTHING).sum(axis=1, keepdims=True))
        self.weights = np.concatenate([likely, np.zeros((len(names), 1))], axis=1).astype(np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of each language for each text, all languages being as likely beforehand."""
        found, offsets = buckets(texts)
        total = np.zeros((len(texts), len(self.names)))
        for i, weights in enumerate(self.weights):
            sums = np.concatenate([[0], np.cumsum(weights[found].sum(axis=0), dtype=np.float64)])
            total[:, i] = sums[offsets[1:]] - sums[offsets[:-1]]
        total = np.exp(total - total.max(axis=1, keepdims=True, initial=-np.inf))
        return total / total.sum(axis=1, keepdims=True)


def trained(rows: DataFrame) -> Languages:
    """Learns from every row with a text and a lang.

    Each task sends one vector of bucket counts for each language, and Spark adds them up by bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in spans.slices(batches):
            langs = batch.column("lang").to_pylist()
            names = sorted(set(langs))
            found, offsets = buckets(batch.column("text"))
            lang = np.repeat(np.array([names.index(x) for x in langs], np.int64), np.diff(offsets))
            counts = np.bincount((found + lang * (BUCKETS + 1)).reshape(-1), minlength=len(names) * (BUCKETS + 1))
            for name, own in zip(names, counts.reshape(len(names), -1), strict=True):
                sums[name] = sums.get(name, 0) + own[:BUCKETS]
        for name, own in sums.items():
            bucket = np.flatnonzero(own)
            yield pa.record_batch([pa.array([name] * len(bucket), pa.string()), pa.array(bucket), pa.array(own[bucket])], ["lang", "bucket", "n"])

    rows = rows.select("text", "lang").where("text is not null and lang is not null")
    found = rows.mapInArrow(counted, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = found.toArrow()  # at most BUCKETS rows a language
    names = sorted(set(table.column("lang").to_pylist()))
    counts = np.zeros((len(names), BUCKETS))
    at = pc.index_in(table.column("lang"), pa.array(names, pa.string())).to_numpy()
    counts[at, table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return Languages(names, counts)


def with_language(documents: DataFrame, languages: Languages) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of each row, from its text alone.

    A text that is null or has no letter is `und` with score 0, and so is any text if no language was learned."""
    shared = documents.sparkSession.sparkContext.broadcast(languages)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in spans.slices(batches):
            texts = batch.column("text")
            names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.names:
                chances = known.scores(texts)
                letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                names[letters] = np.array(known.names, object)[chances.argmax(axis=1)[letters]]
                score[letters] = chances.max(axis=1)[letters]
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double")
