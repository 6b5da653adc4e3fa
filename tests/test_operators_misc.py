"""Numbering, approximate counts and merged record sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spindle.operators import approx, joins, records
from spindle.operators.numbering import number_within
from spindle.sources import delimited as dl
from tests.rows import as_set, line_table


def test_number_within_matches_row_number(spark):
    rnd = random.Random(3)
    rows = []
    for f in ("a", "b", "c"):
        for n in rnd.sample(range(1, 5000), 700 if f == "a" else 40):
            rows.append((f, n))
    df = spark.createDataFrame(rows, "file string, line_no long").repartition(5)
    got = number_within(df, "file", "line_no", chunk=64).select("file", "line_no", "number")
    want = df.select("file", "line_no", F.row_number().over(Window.partitionBy("file").orderBy("line_no")).alias("number"))
    assert as_set(got) == as_set(want)


def test_approx_distinct_titles_within_bounds(spark):
    rows = [(y, f"t{i % (y - 1990 + 1) * 37}") for y in range(1990, 2000) for i in range(400)] + [(1990, "t0")] * 50
    df = spark.createDataFrame(rows, "year int, title string")
    exact = dict(df.groupBy("year").agg(F.count_distinct("title")).collect())
    for year, est in approx.approx_titles_per_year(df).collect():
        assert abs(est - exact[year]) <= max(2, 0.05 * exact[year])
    assert {r.year for r in approx.approx_titles_per_year(df).collect()} == set(exact)


def test_approx_top_actors_small_input_is_exact(spark):
    from spindle.sources import delimited as dl

    # Made-up lines; an empty first field is not an actor.
    lines = line_table(spark, ["A\tx\t1"] * 5 + ["B\ty\t2"] * 3 + ["\tz\t3"] * 9 + ["C"])
    got = [tuple(r) for r in approx.approx_top_actors(dl.credits_lenient(lines), 2).collect()]
    assert got == [("A", 5), ("B", 3)]


def test_approx_top_actors_bounds_against_brute_force(spark):
    rnd = random.Random(11)
    # A long tail of made-up names plus a few heavy ones, over several partitions.
    names = [f"tail{rnd.randrange(20000)}" for _ in range(60000)] + ["hot"] * 9000 + ["warm"] * 3000 + ["mild"] * 1200
    rnd.shuffle(names)
    df = spark.createDataFrame([(a,) for a in names], "actor string").repartition(6)
    n, eps = 5, 0.0005
    got = approx.approx_top_actors(df, n, eps).collect()
    exact = dict(df.groupBy("actor").count().collect())
    total = len(names)
    assert len(got) == n
    for actor, count in got:
        assert exact[actor] - eps * total <= count <= exact[actor]
    nth = sorted(exact.values(), reverse=True)[n - 1]
    must = {a for a, c in exact.items() if c > nth + 2 * eps * total}
    assert must <= {a for a, _ in got}
    assert {"hot", "warm", "mild"} <= {a for a, _ in got}


def test_union_merged_aligns_by_name(spark):
    a = spark.createDataFrame([("T", "Ann", 2001)], "title string, actor string, year int")
    b = spark.createDataFrame([("T", 2001, 1.5)], "title string, year int, weight float")
    merged = records.union_merged(a, b)
    assert merged.columns == ["title", "actor", "year", "weight"]
    assert as_set(merged) == {("T", "Ann", 2001, None), ("T", None, 2001, 1.5)}


def test_sizing_conf_bounds():
    from spindle.session import MAX_SHUFFLE_PARTITIONS, sizing_conf

    small = sizing_conf(10 * 2**20, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    huge = sizing_conf(100 * 2**40, 8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    assert huge["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(128 * 2**20)


def test_work_dirs_live_below_the_checkpoint_folder(spark):
    from spindle.session import checkpoint_root, work_dir

    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a.startswith(root.rstrip("/")) and a != b


def test_number_within_keeps_null_groups(spark):
    df = spark.createDataFrame([("f", 1), ("f", 2), (None, 3), (None, 4)], "file string, line_no long")
    got = as_set(number_within(df, "file", "line_no").select("file", "line_no", "number"))
    assert got == {("f", 1, 1), ("f", 2, 2), (None, 3, 1), (None, 4, 2)}


def test_approx_top_actors_fills_the_list_from_a_flat_input(spark):
    actors = spark.range(5000).selectExpr("concat('a', id) AS actor").repartition(4)
    rows = approx.approx_top_actors(actors, 10).collect()
    assert len(rows) == 10 and all(0 < r["count"] <= 3 for r in rows)


def test_films_without_cast_fail_on_a_malformed_weight(spark):
    # Made-up weight lines; the second is malformed on purpose.
    films = line_table(spark, ["A\t2000\t1.5", "B\t2001\tabc"])
    with pytest.raises(Exception, match="(?i)cast|weight|number"):
        joins.films_without_cast(dl.weights(films), dl.credits(line_table(spark, []))).collect()
