"""Best-fit packing of tokenized documents into sequences of fixed length.

Pieces of one length are interchangeable, so the packing is planned on the count of
pieces of each length: at most `capacity` numbers, however large the corpus. Small
sets that dominate every other way to fill a sequence are fixed first (Martello and
Toth's reduction), then best fit packs what remains, longest first. Each piece finds
its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm import spans
from pulseboard.sources.shared import saved
from pulseboard.llm.word_tokens import word_encoder

CAPACITY = 4096
END_ID = 1
#: Pieces ranked together in one task, about.
RANKED_TOGETHER = 200_000


class Run(NamedTuple):
    """Pieces `first` to `first + count - 1` of one length go into sequences from `sequence` on, `each` in a row from `offset`."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


class Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        self.taken = np.zeros(capacity + 1, np.int64)
        self.runs: list[Run] = []
        self.sequences = 0

    def place(self, length: int, count: int, each: int, sequence: int, offset: int) -> None:
        self.runs.append(Run(length, int(self.taken[length]), count, each, sequence, offset))
        self.taken[length] += count
        self.left[length] -= count

    def fix(self, lengths: list[int], times: int) -> None:
        """`times` sequences that hold one piece of each of these lengths."""
        offset = 0
        for length in lengths:
            self.place(length, times, 1, self.sequences, offset)
            offset += length
        self.sequences += times

    def dominating(self, longest: int) -> tuple[list[int], int] | None:
        """A set with a piece of this length that is at least as good as any other, and how often there is one."""
        self.left[longest] -= 1
        others = np.flatnonzero(self.left)
        counts = self.left[others]
        self.left[longest] += 1
        room = self.capacity - longest
        smallest = np.repeat(others[:3], np.minimum(counts[:3], 3))[:3]
        if not len(smallest) or smallest[0] > room:
            return [longest], int(self.left[longest]) if len(others) else 1
        partner = int(others[np.searchsorted(others, room, "right") - 1])
        fits = int((np.cumsum(smallest) <= room).sum())
        if partner < room and fits > 1:
            if fits > 2:
                return None
            # At most two more pieces fit: one partner dominates if no two pieces fill more than it does.
            first = others[others <= room - others[0]]
            if len(first) and partner < (first + others[np.searchsorted(others, room - first, "right") - 1]).max():
                return None
        times = self.left[longest] // 2 if partner == longest else min(self.left[longest], self.left[partner])
        return [longest, partner], int(times)

    def reduce(self) -> None:
        """Fix dominating sets until there are none."""
        changed = True
        while changed:
            changed = False
            for length in np.flatnonzero(self.left)[::-1].tolist():
                while self.left[length] and (found := self.dominating(length)):
                    self.fix(*found)
                    changed = True

    def best_fit(self) -> None:
        """Longest first, each piece into the fullest sequence that has room for it."""
        open_ones: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]

        def fill(length: int, sequence: int, bins: int, room: int) -> int:
            """Put pieces into `bins` sequences with equal room; says how many were used."""
            each, count = room // length, int(self.left[length])
            full = min(bins, count // each)
            if full:
                self.place(length, full * each, each, sequence, self.capacity - room)
                open_ones[room - each * length].append((sequence, full))
            rest = count - full * each
            if full < bins and rest:
                self.place(length, rest, rest, sequence + full, self.capacity - room)
                open_ones[room - rest * length].append((sequence + full, 1))
                full += 1
            return full

        for length in np.flatnonzero(self.left)[::-1].tolist():
            for room in range(length, self.capacity):
                while self.left[length] and open_ones[room]:
                    sequence, bins = open_ones[room].pop()
                    used = fill(length, sequence, bins, room)
                    if used < bins:
                        open_ones[room].append((sequence + used, bins - used))
                if not self.left[length]:
                    break
            if self.left[length]:
                self.sequences += fill(length, self.sequences, int(self.left[length]), self.capacity)


def planned(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Where the pieces of each length go, given how many there are of each."""
    plan = Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.runs


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each run of at most `capacity` tokens of a text and its end id.

    With `with_ids` also ids, as little-endian 32-bit numbers. A null text is an empty one: it has the end id alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), END_ID.to_bytes(4, "little")
        for batch in spans.slices(batches):
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()
            rows, starts, found = [], [], []
            for row, ids in enumerate(encoder.encode(texts)):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    rows.append(row)
                    starts.append(at // 4)
                    found.append(ids[at : at + 4 * capacity])
            start = np.array(starts, np.int64)
            columns = {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())), "piece": (start // capacity).astype(np.int32), "start": start}
            columns |= {"length": np.array([len(x) // 4 for x in found], np.int64), "ids_crc32": np.array([zlib.crc32(x) for x in found], np.int64)}
            yield pa.record_batch(columns | ({"ids": pa.array(found, pa.binary())} if with_ids else {}))

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def packed(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The pieces of `token_pieces` with their place: sequence_id, and offset in that sequence.

    Every piece of every row is placed once; rows with equal ids or texts are packed like any others.
    An empty table gives no rows."""
    pieces = saved(token_pieces(documents, tokenizer_file, capacity, with_ids))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = np.array(planned(counts, capacity) or np.zeros((0, 6)), np.int64)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    most = max(counts.values(), default=0) + 1
    names = pieces.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint"

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = runs[np.searchsorted(runs[:, 0] * most + runs[:, 1], length * most + rank, "right") - 1]
            at = rank - run[:, 1]
            each = np.maximum(run[:, 3], 1)
            columns = {name: batch.column(name) for name in names}
            yield pa.record_batch(columns | {"sequence_id": run[:, 4] + at // each, "offset": run[:, 5] + at % each * length})

    # Ranks within a length, in shares that one task can sort: even if most pieces have the same length.
    shares = sum(counts.values()) // RANKED_TOGETHER + 1
    share = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares))
    pieces = pieces.withColumn("share", share)
    before = pieces.groupBy("length", "share").count().withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1)
    ranked = ranked.join(before.drop("count"), ["length", "share"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.select(*names, "rank").mapInArrow(placed, schema)
