"""Result comparison helpers: Spark rows against DuckDB rows, as multisets."""

import datetime
import math
import os

import duckdb

TABLES = ["order_rows", "tweet_rows", "order_feed", "tweet_feed", "brand_rules", "first_names", "polarity_words"]


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.5g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1.5e-6)
    return a == b


def assert_same_rows(got_names, got_rows, want_names, want_rows, context=""):
    assert list(got_names) == list(want_names), f"{context}: columns {got_names} != {want_names}"
    got = sorted(([_norm(v) for v in r] for r in got_rows), key=_key)
    want = sorted(([_norm(v) for v in r] for r in want_rows), key=_key)
    assert len(got) == len(want), f"{context}: {len(got)} rows != {len(want)} rows"
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, f"{context}: {len(bad)} rows differ, first: {bad[:3]}"


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
