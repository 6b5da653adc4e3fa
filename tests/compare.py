"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("credit_lines", "weight_lines", "text_lines", "weather_lines", "byte_records", "documents", "embeddings")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    # Floats are rounded only for ordering; the comparison itself uses a relative tolerance.
    return tuple(
        (1, round(v, 3)) if isinstance(v, float) else (0, "") if v is None else (2, repr(v)) for v in row
    )


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9) or (math.isinf(a) and a == b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_rows, duck_rows, rel: float = 1e-6):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)):
        return
    ma, mb = multiset(a), multiset(b)
    only_a = list((ma - mb).items())[:5]
    only_b = list((mb - ma).items())[:5]
    raise AssertionError(f"rows differ: {len(a)} vs {len(b)}\nonly spark: {only_a}\nonly sql: {only_b}")
