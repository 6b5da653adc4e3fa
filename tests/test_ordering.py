"""Sort order and placement of rows in partitions."""

from __future__ import annotations

import random

from spindle.operators import ordering


def _records(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = bytes(rnd.randrange(256) for _ in range(rnd.choice([0, 3, 10, 10, 10])))
        if i % 10 == 0:
            key = bytes(10)  # a hot key
        rows.append((bytearray(key), bytearray(rnd.randbytes(4))))
    rows += rows[:50]  # exact repeats
    return spark.createDataFrame(rows, "key binary, value binary"), rows


def _partitions(df):
    return df.rdd.glom().map(lambda part: [(bytes(r[0]), bytes(r[1])) for r in part]).collect()


def test_total_order_sort(spark):
    df, rows = _records(spark)
    parts = _partitions(ordering.total_order_sort(df, 5))
    flat = [r for p in parts for r in p]
    assert sorted(flat) == sorted((bytes(k), bytes(v)) for k, v in rows)
    keys = [k for k, _ in flat]
    assert keys == sorted(keys)  # unsigned byte order, shorter prefix first
    # The hot key is spread over more than one partition.
    assert sum(1 for p in parts if any(k == bytes(10) for k, _ in p)) > 1


def test_sort_records_keeps_keys_together(spark):
    df, rows = _records(spark)
    parts = _partitions(ordering.sort_records(df, 4))
    assert len(parts) == 4
    seen = {}
    for i, p in enumerate(parts):
        keys = [k for k, _ in p]
        assert keys == sorted(keys)
        for k in keys:
            assert seen.setdefault(k, i) == i
    assert sum(len(p) for p in parts) == len(rows)


def test_sort_by_year_title(spark):
    df = spark.createDataFrame([(2001, "b"), (2000, "z"), (2001, "a"), (2001, "b"), (1999, "é"), (1999, "e")], "year int, title string")
    got = [tuple(r) for r in ordering.sort_by_year_title(df).collect()]
    assert got == [(1999, "e"), (1999, "é"), (2000, "z"), (2001, "a"), (2001, "b")]
    parts = ordering.sort_by_year_title(df, 3).rdd.glom().collect()
    assert len(parts) == 3
    years = {}
    for i, p in enumerate(parts):
        pairs = [(r.year, r.title) for r in p]
        assert pairs == sorted(pairs)
        for y, _ in pairs:
            assert years.setdefault(y, i) == i


def test_sort_movies(spark):
    df = spark.createDataFrame([(2001, "b"), (2000, "z"), (2001, "b")], "year int, title string")
    assert [tuple(r) for r in ordering.sort_movies(df).collect()] == [(2000, "z"), (2001, "b"), (2001, "b")]
    assert [tuple(r) for r in ordering.sort_movies(df, "title").collect()] == [(2001, "b"), (2001, "b"), (2000, "z")]
