"""Phrases whose words stand together more often than their parts would alone.

Every run of words has a fingerprint: a polynomial over its words' own hashes, read off
prefix sums as in Rabin-Karp search. Only fingerprints travel, each with its count and
a pointer to one document that has it, and only the text of frequent phrases is written out.

A phrase can't be frequent unless all shorter ones inside it are. So runs of two words
and up are counted first, length by length, and a bitmap of the frequent ones decides
which longer runs are worth counting. The bitmap has a fixed size; when it fills up,
more runs are counted for nothing, but none is missed.

Two phrases can share a fingerprint. Occurrences of frequent ones are therefore counted
together with a second fingerprint of another base, and the words of each are looked up
in the text that the pointer names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm import spans
from pulseboard.sources.shared import saved

MAX_WORDS = 3
#: Phrases with fewer occurrences aren't looked at.
MIN_COUNT = 10
#: Phrases returned for each language.
TOP = 2000
#: Parts that a language's phrases are ranked in before the best of all are chosen.
PARTS = 64
#: A phrase goes if a longer one around it has this part of its occurrences.
INSIDE_PERCENT = 50
#: Bits of the bitmap of frequent fingerprints: 8 MB.
BITMAP_BITS = 1 << 26
OTHER_BASE = np.uint64(0xD1B54A32D192ED03)
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])


def polynomial(values: np.ndarray, base: np.uint64) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A hash of the values from one place to another, alike wherever they stand."""
    inverse = spans.powers(np.uint64(pow(int(base), -1, 1 << 64)), len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * spans.powers(base, len(values)), out=sums[1:])
    return lambda start, end: spans.mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


class Runs(NamedTuple):
    """All words of some texts: where they are, the piece they stand in, and their texts' languages as hashes."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    language: np.ndarray
    sums: list[Callable]
    bits: int

    def of(self, width: int) -> np.ndarray:
        """First words of the runs of `width` words that stand in one piece. The empty run occurs once for every word."""
        first = np.arange(max(0, len(self.row) - max(width - 1, 0)))
        last = first + max(width - 1, 0)
        return first[(self.piece[first] == self.piece[last]) & (self.row[first] == self.row[last])]

    def prints(self, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Both fingerprints of the runs of `width` words from there on. The same words in two languages are two phrases."""
        one, other = (spans.mixed(f(first, first + width) ^ self.language[self.row[first]]) for f in self.sums)
        return one >> np.uint64(64 - self.bits), other

    def text(self, first: int, width: int) -> str:
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[first : first + width], self.end[first : first + width], strict=True)).decode()


def runs(batch: pa.RecordBatch, bits: int) -> Runs:
    data, offsets = spans.text_bytes(batch.column("text"))
    data = spans.lowered(data)
    breaks = BREAKS[data]
    row, start, end = spans.ranges(offsets, breaks | (data == 32) | (data == 9))
    piece = np.concatenate([[0], np.cumsum(breaks)])[start]
    sums = [polynomial(polynomial(data, base)(start, end), base) for base in (spans.BASE, OTHER_BASE)]
    return Runs(data, row, start, end, piece, batch.column("language").to_numpy().view(np.uint64), sums, bits)


def bitmap_of(frequent: DataFrame) -> np.ndarray:
    """A bit for the end of each fingerprint in `frequent`."""
    word, bit = F.expr(f"shiftright(fingerprint & {BITMAP_BITS - 1}L, 6)"), F.expr("shiftleft(1L, cast(fingerprint & 63L as int))")
    table = frequent.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()  # at most BITMAP_BITS / 64 rows
    out = np.zeros(BITMAP_BITS // 64, np.int64)
    out[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return out.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
    """False only for fingerprints that aren't frequent."""
    place = fingerprint & np.uint64(BITMAP_BITS - 1)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def summed(batch: pa.RecordBatch, found: Runs, first: np.ndarray, prints: tuple[np.ndarray, ...], names: list[str]) -> pa.RecordBatch:
    """One row for each distinct combination of `prints`, with its count and the text of one occurrence.

    Should sorting part equal ones, they become two rows, which the shuffle sums up."""
    order = np.argsort(spans.mixed(prints[0] + prints[-1] * spans.BASE))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([x[order][1:] != x[order][:-1] for x in prints])
    at = np.flatnonzero(new)
    columns = [x[order[at]].view(np.int64) for x in prints]
    source = batch.column("source").take(pa.array(found.row[first[order[at]]]))
    return pa.record_batch([*map(pa.array, columns), pa.array(np.diff(np.append(at, len(order)))), source], [*names, "n", "source"])


def phrases(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, bits: int = 64) -> DataFrame:
    """lang, phrase and f: all phrases of up to `max_words` words with `min_count` or more occurrences.

    The empty phrase of a language has the number of its words. `bits` is the length of the
    first fingerprint."""
    lang = F.coalesce("lang", F.lit("und"))
    documents = documents.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"), F.xxhash64("doc_id", "text", lang).alias("source"))
    context, bitmap = documents.sparkSession.sparkContext, np.zeros(BITMAP_BITS // 64, np.uint64)

    def promising(found: Runs, width: int, known: np.ndarray) -> np.ndarray:
        """Runs of `width` words whose parts of one word less may be frequent."""
        first = found.of(width)
        for step in (0, 1) if width > 2 else ():
            first = first[in_bitmap(known, found.prints(first + step, width - 1)[0])]
        return first

    for width in range(2, max_words):
        shared = context.broadcast(bitmap)

        def shorter(batches: Iterator[pa.RecordBatch], width: int = width, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in spans.slices(batches):
                found = runs(batch, bits)
                first = promising(found, width, shared.value)
                yield summed(batch, found, first, found.prints(first, width)[:1], ["fingerprint"]).select(["fingerprint", "n"])

        counts = documents.mapInArrow(shorter, "fingerprint bigint, n bigint").groupBy("fingerprint").agg(F.sum("n").alias("n"))
        bitmap = bitmap | bitmap_of(counts.where(F.col("n") >= min_count))
    shared = context.broadcast(bitmap)

    def pointed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            found = runs(batch, bits)
            for width in range(max_words + 1):
                first = promising(found, width, shared.value)
                prints = found.prints(first, width)
                if 1 < width < max_words:
                    known = in_bitmap(shared.value, prints[0])
                    first, prints = first[known], (prints[0][known], prints[1][known])
                yield summed(batch, found, first, prints, ["fingerprint", "other"])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slices(batches):
            found, wanted = runs(batch, bits), batch.column("wanted")
            asked = pc.list_parent_indices(wanted).to_numpy()
            items = wanted.flatten()
            one, other, n = (items.field(x).to_numpy() for x in ("fingerprint", "other", "n"))
            left = {(r, a, b): c for r, a, b, c in zip(asked.tolist(), one.tolist(), other.tolist(), n.tolist(), strict=True)}
            rows = []
            for width in range(max_words + 1):
                first = found.of(width)
                prints = found.prints(first, width)
                some = np.isin(prints[0], one.view(np.uint64))
                first, prints = first[some], [x[some].view(np.int64) for x in prints]
                for at, *key in zip(first.tolist(), found.row[first].tolist(), prints[0].tolist(), prints[1].tolist(), strict=True):
                    if (times := left.pop(tuple(key), None)) is not None:
                        rows.append((batch.column("lang")[key[0]].as_py(), found.text(at, width), times))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["lang", "phrase", "f"])

    counts = documents.mapInArrow(pointed, "fingerprint bigint, other bigint, n bigint, source bigint")
    counts = counts.groupBy("fingerprint", "other").agg(F.sum("n").alias("n"), F.min("source").alias("source")).where(F.col("n") >= min_count)
    wanted = counts.groupBy("source").agg(F.collect_list(F.struct("fingerprint", "other", "n")).alias("wanted"))
    # Repeated rows write a phrase down several times.
    return documents.join(wanted, "source").mapInArrow(written, "lang string, phrase string, f bigint").distinct()


def collocations(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language in `documents` (doc_id, text, lang; other columns are ignored), by how much their words belong together.

    lang, rank (from 1), phrase, a (its occurrences), l and r (those of its two parts), n
    (all words of the language) and score: a million times a * a / (l * r), for the cut
    into two parts where that is lowest. Texts are cut at punctuation and line ends; A to Z
    count as a to z. Phrases mostly found inside a longer one are left out. A null text is
    empty, a null lang is `und`. Repeated rows count each time."""
    known = saved(phrases(documents, max_words, min_count))
    words = F.split("phrase", " ")
    candidates = known.where(F.size(words) > 1).withColumnRenamed("f", "a")
    parts = lambda k: F.struct(k.alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("left"), F.array_join(F.slice(words, k + 1, F.size(words)), " ").alias("right"))
    cuts = saved(candidates.select("lang", "phrase", "a", F.inline(F.transform(F.sequence(F.lit(1), F.size(words) - 1), parts))))
    of = lambda part, count: known.select("lang", F.col("phrase").alias(part), F.col("f").alias(count))
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    # Decimals, as the products may pass 64 bits.
    a, l, r = (f"cast({x} as decimal(16,0))" for x in "alr")
    cuts = cuts.withColumn("score", F.expr(f"{a} * {a} * 1000000 div ({l} * {r})"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    widths = F.sequence(F.lit(2), F.size(words) - 1)
    inner = F.flatten(F.transform(widths, lambda w: F.transform(F.sequence(F.lit(1), F.size(words) - w + 1), lambda i: F.array_join(F.slice(words, i, w), " "))))
    longer = candidates.where(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    held = F.coalesce(100 * F.col("around") >= INSIDE_PERCENT * F.col("a"), F.lit(False))
    best = best.join(longer, ["lang", "phrase"], "left").where(~held)

    # First the best of each part of a language, then the best of those.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    best = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    total = known.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
