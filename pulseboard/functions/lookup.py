"""Lookup in a table of fixed entries that travels in the query plan."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entries per hash bucket, about; Spark searches a map entry by entry.
ENTRIES_PER_BUCKET = 4


def literal_lookup(entries: Mapping[str, object], value_type: str) -> Callable[[Column], Column]:
    """A function from a string column to the entries' values, null where there is none.

    Values must fit JSON and ``value_type``, a Spark type. The table is one literal,
    parsed once per query however many entries there are."""
    size = len(entries) // ENTRIES_PER_BUCKET + 1
    buckets: list[dict] = [{} for _ in range(size)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % size][key] = value
    table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>")
    return lambda key: F.try_element_at(F.get(table, (F.crc32(key.cast("binary")) % size).cast("int")), key)
