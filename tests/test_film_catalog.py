"""The film table that follows a stream, over made-up lines in several orders and with restarts."""

from __future__ import annotations

import glob
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spindle.streaming import film_catalog as fc
from spindle.streaming import jobs as sj

CREDITS = ["Zed\tF\t2000", "Amy\tF\t2000", "Zed\tF\t2000", "\tF\t2000\t", "Amy\tF\t2001", "Bo\tG\t2000", "Bo\tG", "Bo\tG\t20x0", "\tH\t1999"]
WEIGHTS = ["F\t2000\t1.5", "F\t2000\t2.5", "K\t1950\tNaN", "F\t2000\tmuch", "G\t2000\t4\t", "G\t2000"]
WANTED = {
    ("F", 2000, "2.5", ("Amy", "Zed"), 4), ("F", 2001, "None", ("Amy",), 1), ("G", 2000, "4.0", ("Bo",), 1),
    ("H", 1999, "None", (), 1), ("K", 1950, "nan", (), 0),
}


def shown(films) -> set:
    return {(r.title, r.year, str(r.weight), tuple(r.actors), r.credits) for r in films.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_catalog_is_the_same_in_any_order_of_arrival(spark, tmp_dir, seed):
    rng = random.Random(seed)
    arriving = [(table, "x", n + 1, line) for table, lines in (("credits", CREDITS), ("weights", WEIGHTS)) for n, line in enumerate(lines)]
    rng.shuffle(arriving)
    schema = "table string, file string, line_no bigint, line string"
    os.makedirs(f"{tmp_dir}/in")
    for i in range(0, len(arriving), 6):
        spark.createDataFrame(arriving[i : i + 6], schema).coalesce(1).write.parquet(f"{tmp_dir}/in/{i:02}")
        # Each run stops after the files that are there and goes on from them the next time.
        for query in fc.start(sj.stream_parquet_folder(spark, f"{tmp_dir}/in/*", schema, 1), f"{tmp_dir}/out", f"{tmp_dir}/ck"):
            sj.run_to_end(query)
    assert shown(fc.read_films(spark, f"{tmp_dir}/out")) == WANTED
    assert shown(fc.read_films(spark, f"{tmp_dir}/out", year=2000)) == {f for f in WANTED if f[1] == 2000}
    assert shown(fc.read_films(spark, f"{tmp_dir}/out", title="F")) == {f for f in WANTED if f[0] == "F"}
    assert {tuple(r) for r in fc.read_title_counts(spark, f"{tmp_dir}/out").collect()} == {(2000, 2), (2001, 1), (1999, 1)}
    bad = {(r.table, r.line_no, r.reason) for r in fc.read_unusable(spark, f"{tmp_dir}/out").collect()}
    assert bad == {("credits", 7, "field_count"), ("credits", 8, "bad_year"), ("weights", 4, "bad_weight"), ("weights", 6, "field_count")}
    fc.compact(spark, f"{tmp_dir}/out", f"{tmp_dir}/whole")
    assert shown(fc.read_films(spark, f"{tmp_dir}/whole")) == WANTED


def test_a_batch_run_twice_counts_once(spark, tmp_dir):
    lines = spark.createDataFrame([("credits", "x", 1, CREDITS[0])], "table string, file string, line_no bigint, line string")
    for attempt in ("a", "b"):
        fc._write_films(fc.changes(lines), f"{tmp_dir}/films/load=0-{attempt}")
    assert shown(fc.read_films(spark, tmp_dir)) == {("F", 2000, "None", ("Zed",), 1)}
    assert fc.read_films(spark, f"{tmp_dir}/nothing").count() == 0


def test_lookups_by_year_and_title_read_a_small_part(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(fc, "ROW_GROUP", 1 << 12)
    films = spark.range(60_000).select(F.concat(F.lit("Film "), F.col("id")).alias("title"), (1950 + F.col("id") % 64).cast("int").alias("year"), F.array(F.lit("x")).alias("actors"), F.lit(1).cast("long").alias("credits"), F.lit(None).cast("double").alias("weight"), F.lit(None).cast("long").alias("line_no"))
    fc._write_films(films, f"{tmp_dir}/films/load=0-a")
    known = spark.range(1).select(F.xxhash64(F.lit("Film 77"))).first()[0]
    groups = []
    for path in glob.glob(f"{tmp_dir}/films/load=0-a/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for g in range(meta.num_row_groups):
            columns = {meta.row_group(g).column(c).path_in_schema: meta.row_group(g).column(c).statistics for c in range(meta.num_columns)}
            groups.append([columns[name].min <= value <= columns[name].max for name, value in (("year", 1960), ("hash", known))])
    assert len(groups) >= 32
    assert all(sum(side) < 0.35 * len(groups) for side in zip(*groups, strict=True))
    assert shown(fc.read_films(spark, tmp_dir, title="Film 77")) == {("Film 77", 1963, "None", ("x",), 1)}
