"""Document fingerprints: the smallest hashes of a text's shingles.

A fingerprint holds the SIZE smallest 64-bit hashes of the distinct five-word
shingles, in rising order. Fingerprints of parts merge into the one of the whole, and
two of them estimate resemblance, containment and the number of distinct shingles.
Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
SIZE = 64


def words(text: Column) -> Column:
    """Runs of anything but white space; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, size)


def fingerprint(text: Column, size: int = SIZE, width: int = WIDTH) -> Column:
    """The sketch of a text, an array of at most `size` hashes: equal for equal texts, empty without words.

    A text with fewer than `width` words has all of them as its one shingle."""

    def joined(of: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(of) - width, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(of, i + j) for j in range(width)]))
        return F.when(F.size(of) > 0, smallest(hashes, size)).otherwise(F.array().cast("array<bigint>"))

    # One element to transform, so that the words are found once for all that reads them.
    return F.get(F.transform(F.array(F.transform(words(text), lambda w: F.xxhash64(w))), joined), 0)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Shared shingles as a part of all shingles of both, 0 to 1; 1 if neither has any."""
    both = merged(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """How many distinct shingles the text has: exact below `size`, else estimated from the largest hash kept."""
    share = (F.get(a, F.lit(size - 1)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The part of a's shingles that b has too, 0 to 1; 1 if a has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def spelled(a: Column) -> Column:
    """The hashes as text, 16 hexadecimal digits each."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_fingerprints(documents: DataFrame, **columns: str) -> DataFrame:
    """The table with a fingerprint for each named text column: with_fingerprints(documents, fingerprint="text")."""
    return documents.withColumns({name: fingerprint(F.col(text)) for name, text in columns.items()})
