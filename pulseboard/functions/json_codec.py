"""JSON message codec.

A message payload is UTF-8 bytes holding one JSON object. Decoding is done in one
pass of ``from_json`` into a struct of VARIANT fields: the variant keeps each value's
JSON kind, so the typing rules below are exact without a second parse.

Typing rules, per field kind:

* string  -- a JSON string as is, or a number's text as written; anything else is null.
* double  -- any JSON number; a bare ``NaN`` token is accepted by the parser but
  decodes to null.
* int     -- an integral number written without a decimal point, in int range;
  bigint likewise in its own range.
* boolean -- only JSON ``true`` or ``false``.

JSON null, a missing key or a key in the wrong case gives null for that field only.
A payload that is not a decodable JSON object gives null in every field. Parsers
forgive much that is not JSON (single quotes, text after the object), so validity is
tested on its own, strictly: each payload is either decodable or has a problem.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.operators.sizing import spread
from pulseboard.schemas import SALES_MESSAGE_FIELDS, TWEET_MESSAGE_FIELDS

_INTEGRAL_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FLOATING_KINDS = ["DOUBLE", "FLOAT"]


def payload_text(payload: Column) -> Column:
    """Payload bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def _nan_as_number(text: Column) -> Column:
    # Only used to test validity: a bare NaN token counts as a number, so swap it
    # for one. Inside a string the swap changes content, never validity.
    return F.regexp_replace(text, r"(?<![\w.+\\-])NaN(?![\w.+-])", "0")


def is_json(text: Column) -> Column:
    """True when the whole text is one JSON value (bare NaN allowed as a number).

    The parser stops after the first value, whatever follows. So the text is parsed as
    the first item of an array whose second and last is the text's own hash: it arrives
    there only if the text is one whole value."""
    fixed = _nan_as_number(text)
    seal = F.xxhash64(fixed).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), fixed, F.lit(","), seal, F.lit("]")), "array<string>", strict)
    return F.coalesce((F.size(items) == 2) & (F.get(items, 1) == seal), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object (bare NaN allowed as a value)."""
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False)) & is_json(text)


def payload_problem(payload: Column) -> Column:
    """Why a payload cannot be decoded at all, or null when it is a JSON object.

    Reasons, first that applies: null, empty, bad_utf8, unparseable, not_object.
    """
    raw = payload.cast("string")
    return (
        F.when(payload.isNull(), F.lit("null"))
        .when(F.octet_length(payload) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(raw), F.lit("bad_utf8"))
        .when(~is_json(raw), F.lit("unparseable"))
        .when(~raw.rlike(r"^\s*\{"), F.lit("not_object"))
    )


def number_as_written(text: Column, key: str) -> Column:
    """The text of a number field, character by character (`12.50`, `1e5`).

    Parsing would rewrite it, so all numbers outside strings are put in quotes first."""
    number = r"""\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)"""
    quoted = F.regexp_replace(text, number, '$1"$2"')
    return F.from_json(quoted, T.StructType([T.StructField(key, T.StringType())])).getField(key)


def _is_numeric(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL_KINDS, *_FLOATING_KINDS) | kind.startswith("DECIMAL")


def _is_nan(v: Column, kind: Column) -> Column:
    return kind.isin(*_FLOATING_KINDS) & F.isnan(F.try_variant_get(v, "$", "double"))


def field_kind(v: Column) -> Column:
    """JSON kind of a decoded variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, OBJECT<..>, ARRAY<..>, VOID for JSON null; null for a missing key."""
    return F.schema_of_variant(v)


def typed_value(v: Column, kind: str, k: Column, text: Column, key: str) -> Column:
    """Apply the typing rule of ``kind`` to one variant field, of JSON kind ``k``, that
    stands under ``key`` in ``text``."""
    if kind == "string":
        # An integer other than zero has one spelling only; other numbers are read again.
        return (
            F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
            .when(k.isin(*_INTEGRAL_KINDS) & (F.try_variant_get(v, "$", "bigint") != 0), v.cast("string"))
            .when(_is_numeric(k) & ~_is_nan(v, k), number_as_written(text, key))
        )
    if kind == "number":
        return F.when(_is_numeric(k) & ~_is_nan(v, k), number_as_written(text, key))
    if kind == "double":
        return F.when(_is_numeric(k) & ~_is_nan(v, k), F.try_variant_get(v, "$", "double"))
    if kind in ("int", "bigint"):
        return F.when(k.isin(*_INTEGRAL_KINDS), F.try_variant_get(v, "$", kind))
    if kind == "boolean":
        return F.when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    raise ValueError(f"unknown field kind {kind!r}")


def variant_record(text: Column, fields: Sequence[tuple[str, str, str]]) -> Column:
    """Parse the text once into a struct with one VARIANT per expected key."""
    schema = T.StructType([T.StructField(key, T.VariantType()) for key, _, _ in fields])
    return F.from_json(text, schema)


def with_variant_fields(df: DataFrame, payload: str, fields: Sequence[tuple[str, str, str]], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus, per field i, its variant ``_v{i}`` and JSON kind
    ``_k{i}``, the payload's ``_text``, and ``_ok`` (it is a JSON object).

    Each step is its own projection: the payload is parsed once per row, not once
    per field, because later steps reference the materialised columns.
    """
    text = spread(df).select(*keep, payload_text(F.col(payload)).alias("_text"))
    keep = [*keep, "_text"]
    parsed = text.select(*keep, is_json_object(F.col("_text")).alias("_ok"), variant_record(F.col("_text"), fields).alias("_rec"))
    split = parsed.select(*keep, "_ok", *[F.col("_rec").getField(key).alias(f"_v{i}") for i, (key, _, _) in enumerate(fields)])
    return split.select(
        *keep, "_ok", *[c for i in range(len(fields)) for c in (F.col(f"_v{i}"), field_kind(F.col(f"_v{i}")).alias(f"_k{i}"))]
    )


def decode_messages(df: DataFrame, fields: Sequence[tuple[str, str, str]], keep: Sequence[str] = ("msg_offset",), payload: str = "payload") -> DataFrame:
    """``keep`` columns plus the typed fields of each message; a payload that is not
    a decodable JSON object gives null in every field, and its row stays."""
    keep = list(keep)
    v = with_variant_fields(df, payload, fields, keep)
    return v.select(
        *keep,
        *[
            F.when(F.col("_ok"), typed_value(F.col(f"_v{i}"), kind, F.col(f"_k{i}"), F.col("_text"), key)).alias(name)
            for i, (key, name, kind) in enumerate(fields)
        ],
    )


def decode_payload(payload: Column, fields: Sequence[tuple[str, str, str]]) -> list[Column]:
    """Typed columns decoded from a payload column, as expressions (for small
    inputs; ``decode_messages`` parses each payload once and is the fast path)."""
    text = payload_text(payload)
    ok = is_json_object(text)
    rec = variant_record(text, fields)
    return [
        F.when(ok, typed_value(rec.getField(key), kind, field_kind(rec.getField(key)), text, key)).alias(name)
        for key, name, kind in fields
    ]


def decode_sales_payload(payload: Column) -> list[Column]:
    """The ten typed sales fields of an order message."""
    return decode_payload(payload, SALES_MESSAGE_FIELDS)


def decode_tweet_payload(payload: Column) -> list[Column]:
    """The four typed fields of a tweet message."""
    return decode_payload(payload, TWEET_MESSAGE_FIELDS)


def encode_json(named: Sequence[tuple[str, Column]]) -> Column:
    """One JSON object per row from (key, value) pairs. Nulls are written as JSON
    null and NaN doubles as null, never as a bare NaN token."""
    values = []
    for key, col in named:
        values.append(col.alias(key))
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})


def nan_to_null(c: Column) -> Column:
    """Null for NaN, the value otherwise."""
    return F.when(~F.isnan(c), c)
