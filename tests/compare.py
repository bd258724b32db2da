"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "raw_listings", "response_pages", "search_anchors", "saved_searches",
    "city_aliases", "known_cities", "transaction_labels", "service_pages",
]


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 3)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise(rows):
    """Rows sorted by a coarse key (floats to 3 decimals), each paired with
    its exact values for a tolerant comparison."""
    keyed = [(tuple(_norm(v) for v in r), tuple(r)) for r in rows]
    return sorted(keyed, key=lambda kv: repr(kv[0]))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def assert_same(spark_df, base_dir: str, sql: str):
    cols, expected = duck_rows(base_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = normalise(got), normalise(expected)
    same = len(a) == len(b) and all(ka == kb or _close(ra, rb) for (ka, ra), (kb, rb) in zip(a, b))
    if not same:
        ka, kb = [k for k, _ in a], [k for k, _ in b]
        missing = [r for r in kb if r not in set(ka)][:5]
        extra = [r for r in ka if r not in set(kb)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")
