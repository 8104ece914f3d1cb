"""Removal of passages that repeat across documents or within one.

A word goes if it stands in a window of MIN_WORDS words that occurs earlier in the
corpus, by doc_id and then by place. Words are compared without regard to case and
white space. So repeats are found to the word, wherever they begin and end, and what
never stood together before stays, as do shorter repeats such as common phrases.

Windows are as many as words, so most are judged by their anchor: the least hash of the
short word runs in a window. Equal windows have equal anchors in the same place. If all
that windows of an anchor can reach is the same text wherever the anchor occurs, its
first occurrence stays and the windows of all others are repeats. Only where the text
around an anchor differs are its windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm import spans
from pulseboard.sources.shared import saved

#: Passages of this many words are always found.
MIN_WORDS = 40


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, that of the least of the `width` values from there on; the first of equal ones."""
    out, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        near, far = out[:-step], out[step:]
        out[:-step] = np.where(values[far] < values[near], far, near)
        done += step
    return out


class Windows(NamedTuple):
    """All windows of some texts: their first word and their anchor, as places among all words.

    `first` is where each text's words begin, with the end last."""

    words: spans.Spans
    first: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    sums: np.ndarray
    width: int

    @property
    def run(self) -> int:
        """Words of the runs that anchors are chosen from."""
        return max(1, self.width // 3)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Of the words from start to end, alike wherever they stand."""
        return _hashes(self.sums, start, end)

    def places(self, lists: pa.Array) -> np.ndarray:
        """Places among all words, from a list for each text of places among its own."""
        rows = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
        return self.first[rows] + pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return spans.mixed((sums[end] - sums[start]) * spans.powers(spans.INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def windows(data: np.ndarray, offsets: np.ndarray, width: int) -> Windows:
    """The windows of `width` words of texts given as bytes."""
    words = spans.words(spans.lowered(data), offsets)
    n = len(words.row)
    first = np.searchsorted(words.row, np.arange(len(offsets)))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * spans.powers(spans.BASE, n), out=sums[1:])
    found = Windows(words, first, np.zeros(0, np.int64), np.zeros(0, np.int64), sums, width)
    at = np.arange(n)
    start = np.flatnonzero(first[words.row + 1] - at >= width)
    anchor = least_places(found.hashes(at, np.minimum(at + found.run, n)), width - found.run + 1)[start]
    return found._replace(start=start, anchor=anchor)


def _rows(batch: pa.RecordBatch, found: Windows, at: np.ndarray, **hashes: np.ndarray) -> pa.RecordBatch:
    """One row for each of these places among all words."""
    row = found.words.row[at]
    columns = {name: batch.column(name).take(pa.array(row)) for name in ("doc_id", "row_id")}
    columns["word"] = pa.array(at - found.first[row], pa.int32())
    return pa.record_batch(columns | {name: pa.array(value.view(np.int64)) for name, value in hashes.items()})


def row_id() -> Column:
    """The same for rows with the same doc_id and text, which are treated alike."""
    return F.xxhash64("doc_id", "text")


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The table with `text` freed of repeated passages, and `removed`: an array of (start, end) of these in the text as it was.

    Offsets are code points, `end` exclusive. A passage goes with the white space after
    it. All rows and other columns stay; a text may become empty, a null one stays null.
    Rows equal in doc_id and text keep the same passages; rows without doc_id come first."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            found = windows(*spans.text_bytes(batch.column("text")), min_words)
            at = np.unique(found.anchor)
            row = found.words.row[at]
            # All that windows with this anchor can reach.
            start, end = np.maximum(at - (min_words - found.run), found.first[row]), np.minimum(at + min_words, found.first[row + 1])
            around = spans.mixed(found.hashes(start, end) + (at - start).astype(np.uint64))
            yield _rows(batch, found, at, hash=found.hashes(at, at + found.run), around=around)

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            found = windows(*spans.text_bytes(batch.column("text")), min_words)
            start = found.start[np.isin(found.anchor, found.places(batch.column("differs")))]
            yield _rows(batch, found, start, hash=found.hashes(start, start + min_words))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            texts = batch.column("text")
            data, offsets = spans.text_bytes(texts)
            found = windows(data, offsets, min_words)
            later = found.start[np.isin(found.anchor, found.places(batch.column("anchors"))) | np.isin(found.start, found.places(batch.column("windows")))]
            change = np.zeros(len(found.words.row) + 1, np.int64)
            change[later] += 1
            change[later + min_words] -= 1
            inside = np.cumsum(change)[:-1] > 0
            # Code points before each byte.
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            new, removed = texts.to_pylist(), []
            for i in range(len(new)):
                a, b = found.first[i : i + 2]
                edge = np.flatnonzero(np.diff(np.concatenate([[0], inside[a:b].astype(np.int8), [0]])))
                start, end = found.words.start[a + edge[::2]], found.words.end[a + edge[1::2] - 1]
                gone = list(zip(*[(points[x] - points[offsets[i]]).tolist() for x in (start, end)], strict=True))
                for a, b in reversed(gone):
                    new[i] = new[i][:a] + new[i][b:].lstrip()
                removed.append([{"start": a, "end": b} for a, b in gone])
            columns = {name: batch.column(name) for name in batch.schema.names if name not in ("text", "anchors", "windows")}
            yield pa.record_batch(columns | {"text": pa.array(new, pa.string()), "removed": pa.array(removed, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))})

    keyed = documents.select("doc_id", "text", row_id().alias("row_id"))
    place_kind = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, row_id bigint, word int"
    place = F.struct("doc_id", "row_id", "word")
    firsts = [F.min(place).alias("first"), F.max(place).alias("last")]

    # What is joined is written down first, so that the join can split the rows of a very common passage.
    found = saved(keyed.mapInArrow(anchors, f"{place_kind}, hash bigint, around bigint"))
    known = found.groupBy("hash").agg(*firsts, (F.min("around") != F.max("around")).alias("differs")).where("first <> last")
    known = saved(known.select("hash", "first", "differs"))
    repeated = saved(found.join(known, "hash").where(F.col("differs") | (place != F.col("first"))).select("row_id", "word", "differs"))

    unclear = repeated.where("differs").groupBy("row_id").agg(F.collect_set("word").alias("differs"))
    found = saved(keyed.join(unclear.hint("merge"), "row_id").mapInArrow(differing, f"{place_kind}, hash bigint"))
    known = saved(found.groupBy("hash").agg(*firsts).where("first <> last").select("hash", "first"))
    later = found.join(known, "hash").where(place != F.col("first")).select("row_id", F.lit(None).cast("int").alias("anchor"), F.col("word").alias("window"))
    later = later.unionByName(repeated.where("not differs").select("row_id", F.col("word").alias("anchor"), F.lit(None).cast("int").alias("window")))
    later = later.groupBy("row_id").agg(F.collect_set("anchor").alias("anchors"), F.collect_set("window").alias("windows"))

    # The other columns travel in one struct, so that their names can't clash with those used here.
    rest = F.struct(*[documents[x] for x in documents.columns if x != "text"], F.lit(0).alias("_")).alias("rest")
    whole = documents.select(rest, "text", row_id().alias("row_id")).join(later.hint("merge"), "row_id", "left").drop("row_id")
    schema = f"rest {whole.schema['rest'].dataType.simpleString()}, text string, removed array<struct<start:int,end:int>>"
    result = whole.mapInArrow(cut, schema)
    return result.select(*[F.col("text") if x == "text" else F.col("rest").getField(x).alias(x) for x in documents.columns], "removed")
