"""Words and their hashes for whole Arrow text columns, in numpy.

The UTF-8 bytes of a column lie in one buffer, so the words of all its texts are
found and hashed by a few passes over that buffer, with no Python loop over words.
This takes about 50 bytes of memory for each byte of text; `slices` cuts a batch
into parts of a few megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SLICE_BYTES = 2 << 20


class Spans(NamedTuple):
    """Runs of bytes: their row, where they start and end in the buffer, and a 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text, or one row if that is longer."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(size):
            done = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, done + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the finaliser of murmur3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row begins, with the end last. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, every other byte as it is."""
    return data + (data - np.uint8(65) < 26) * np.uint8(32)


def white(data: np.ndarray) -> np.ndarray:
    """Space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums whose difference between two places, times `powers(INVERSE, ...)` of the first, is a hash of what lies between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums


def ranges(offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each run of bytes that `breaks` doesn't mark; no run goes beyond its row."""
    n = len(breaks)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~breaks
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    return np.searchsorted(offsets, start, "right") - 1, start, end


def hashed(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> Spans:
    row, start, end = ranges(offsets, breaks)
    sums = running_hash(data)
    return Spans(row, start, end, mixed((sums[end] - sums[start]) * powers(INVERSE, len(data) + 1)[start]))


def words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Runs of anything but white space."""
    return hashed(data, offsets, white(data))


def shingles(found: Spans, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct runs of `width` words of each row, and where each row's begin, with the end last.

    A row with fewer words has its whole word sequence as its one shingle, a row without words has none."""
    value, counts = found.hash, np.bincount(found.row, minlength=rows)
    n, ends = len(value), np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(n)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        part = np.zeros(n, np.uint64)
        part[: n - i] = value[i:]
        out = mixed(out * BASE + np.where(left > i, part, np.uint64(i + 1)))
    whole = left >= width
    whole[(ends - counts)[counts > 0]] = True
    out, sizes = out[whole], np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[bounds]
