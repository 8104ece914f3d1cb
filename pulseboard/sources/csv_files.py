"""Headed CSV files of source rows.

Columns are bound by header name, not position: the header is read first and the
explicit schema is applied to the files' own column order, then the result is put
in schema order. All files of a folder must have their columns in one order; reading
a file with another one fails instead of swapping values. Fields may hold commas, doubled quotes and line breaks
(``multiLine``; such files are read one task per file, so large inputs should
arrive as many files). Empty unquoted cells read as null, an empty quoted cell as
an empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Charsets Spark accepts without its legacy Java charset switch.
_STANDARD_CHARSETS = {"utf-8", "utf8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32"}

# Stands for a quoted empty cell while parsing, so it is not mistaken for null.
_QUOTED_EMPTY = "\u0000\u0001empty\u0001\u0000"


def csv_options(encoding: str) -> dict:
    """Reader options for headed, quoted CSV in the given encoding."""
    return {
        "header": "true",
        "encoding": encoding,
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": _QUOTED_EMPTY,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    if encoding.lower() not in _STANDARD_CHARSETS:
        # Spark 4 accepts other Java charsets (e.g. windows-1252) only with this switch.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read headed CSV files with an explicit schema, columns matched by name."""
    _allow_charset(spark, encoding)
    opts = csv_options(encoding)
    header = spark.read.options(**opts).csv(path).columns
    by_name = {f.name: f for f in schema.fields}
    missing = [n for n in by_name if n not in header]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}; it has {header}")
    file_schema = T.StructType([by_name.get(c, T.StructField(c, T.StringType())) for c in header])
    raw = spark.read.schema(file_schema).options(**opts, enforceSchema="false").csv(path)
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _QUOTED_EMPTY, F.lit("")).otherwise(c)
        out.append(c.alias(f.name))
    return raw.select(*out)
