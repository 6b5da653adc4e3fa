"""Streaming jobs: files arriving over several runs, restarts on the same checkpoint, and late
or out-of-order rows. The final tables must equal the batch results over all input."""

from __future__ import annotations

import os

import pytest

from spindle.operators import text as tx, weather as wx
from spindle.sources import delimited as dl
from spindle.streaming import jobs as sj
from spindle.streaming import keyed_table as kt
from tests.rows import as_set, line_table


def _write_part(spark, df, folder, name):
    df.coalesce(1).write.mode("error").parquet(os.path.join(folder, name))


def test_word_count_across_restarts(spark, tmp_dir):
    src, ck, out = (os.path.join(tmp_dir, d) for d in ("in", "ck", "out"))
    os.makedirs(src)
    batches = [[("a.txt", "x y x"), ("a.txt", "")], [("b.txt", "y\tz"), ("b.txt", "x y x")], [("c.txt", "  z ")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "file string, line string").coalesce(1).write.parquet(os.path.join(src, f"batch{i}"))
        lines = sj.stream_parquet_folder(spark, os.path.join(src, "*"), "file string, line string")
        # A new query on the same checkpoint each time: a restart after a stop.
        sj.run_to_end(sj.start_keyed(sj.word_count_updates(lines), ck, out))
    all_rows = spark.createDataFrame([r for b in batches for r in b], "file string, line string")
    assert as_set(kt.read_current(spark, out, ["word"])) == as_set(tx.word_count(all_rows))
    # Running again with nothing new changes nothing.
    lines = sj.stream_parquet_folder(spark, os.path.join(src, "*"), "file string, line string")
    sj.run_to_end(sj.start_keyed(sj.word_count_updates(lines), ck, out))
    assert as_set(kt.read_current(spark, out, ["word"])) == as_set(tx.word_count(all_rows))


def test_latest_weight_arrives_out_of_order(spark, tmp_dir):
    src, ck, out = (os.path.join(tmp_dir, d) for d in ("in", "ck", "out"))
    newer = spark.createDataFrame([(9, "f", "Alpha\t2001\t9.5"), (3, "f", "bad line")], "line_no long, file string, line string")
    older = spark.createDataFrame([(2, "f", "Alpha\t2001\t1.0"), (4, "f", "Beta\t2001\tNaN")], "line_no long, file string, line string")
    for i, df in enumerate((newer, older)):
        _write_part(spark, df, src, f"p{i}")
        lines = sj.stream_parquet_folder(spark, os.path.join(src, "*"), "line_no long, file string, line string")
        sj.run_to_end(sj.start_keyed(sj.latest_weight_updates(lines), ck, out))
    got = {(r.title, r.year): (r.weight, r.line_no) for r in kt.read_current(spark, out, ["title", "year"]).collect()}
    assert got[("Alpha", 2001)] == (9.5, 9)
    assert got[("Beta", 2001)][1] == 4


def test_late_weather_records_update_their_year(spark, tmp_dir):
    from tests.test_weather import record

    src, ck, out = (os.path.join(tmp_dir, d) for d in ("in", "ck", "out"))
    first = [("x-1950", record(date="19500101", temp="+0100")), ("x-1951", record(date="19510101", temp="+0050"))]
    late = [("x-1955", record(date="19500601", temp="+0400")), ("x-1955", "too short")]
    for i, rows in enumerate((first, late)):
        _write_part(spark, spark.createDataFrame(rows, "file string, line string"), src, f"p{i}")
        recs = sj.stream_parquet_folder(spark, os.path.join(src, "*"), "file string, line string")
        sj.run_to_end(sj.start_keyed(sj.max_temperature_updates(recs), ck, out))
    assert as_set(kt.read_current(spark, out, ["year"])) == {("1950", 400), ("1951", 50)}
    assert as_set(wx.max_temperature(spark.createDataFrame(first + late[:1], "file string, line string"))) == {("1950", 400), ("1951", 50)}


def test_search_appends_exactly_once(spark, tmp_dir):
    src, ck, out = (os.path.join(tmp_dir, d) for d in ("in", "ck", "out"))
    rows = [("a", "Map reduce"), ("a", "Map reduce"), ("b", "nothing")]
    _write_part(spark, spark.createDataFrame(rows, "file string, line string"), src, "p0")
    for _ in range(2):
        lines = sj.stream_parquet_folder(spark, os.path.join(src, "*"), "file string, line string")
        sj.run_to_end(sj.start_search(lines, "map", ck, out))
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert sorted(got) == [("a", "Map reduce"), ("a", "Map reduce")]


@pytest.mark.parametrize("merge_every", [50, 2, 1])
def test_inverted_index_stream(spark, tmp_dir, merge_every):
    src, ck, out = (os.path.join(tmp_dir, d) for d in ("in", "ck", "out"))
    batches = [[("a.txt", "the cat"), ("a.txt", "")], [("b.txt", "the  dog"), ("b.txt", "   ")], [("a.txt", "the end"), ("c.txt", None)]]
    for i, rows in enumerate(batches):
        _write_part(spark, spark.createDataFrame(rows, "file string, line string"), src, f"p{i}")
        lines = sj.stream_parquet_folder(spark, os.path.join(src, "*"), "file string, line string")
        sj.run_to_end(sj.start_word_files(lines, ck, out, merge_every=merge_every))
    assert len(sj.current_segments(spark, out)) == {50: 3, 2: 2, 1: 1}[merge_every]
    assert not os.path.exists(os.path.join(ck, "state"))
    all_rows = spark.createDataFrame([r for b in batches for r in b], "file string, line string")
    assert as_set(sj.read_index(spark, out)) == as_set(tx.inverted_index(all_rows))


def test_credit_counts_skip_bad_years(spark, tmp_dir):
    src, ck, out = (os.path.join(tmp_dir, d) for d in ("in", "ck", "out"))
    # Made-up lines; the second has a corrupted year, the last too few fields.
    df = line_table(spark, ["A\tX\t2001", "B\tX\t20x1", "C\tY\t2001", "D\tZ"])
    _write_part(spark, df, src, "p0")
    lines = sj.stream_parquet_folder(spark, os.path.join(src, "*"), df.schema)
    sj.run_to_end(sj.start_keyed(sj.credits_per_year_updates(lines), ck, out))
    assert as_set(kt.read_current(spark, out, ["year"])) == {(2001, 2)}
    assert dl.credits_usable(df).count() == 2


def test_stream_of_text_files_and_compaction(spark, tmp_dir):
    src, ck, out, snap = (os.path.join(tmp_dir, d) for d in ("in", "ck", "out", "snap"))
    os.makedirs(src)
    for i, body in enumerate(["a b a\n\n", "b c\nc c\n"]):
        with open(os.path.join(src, f"doc {i}.txt"), "w", encoding="utf-8") as fh:
            fh.write(body)
        lines = sj.stream_lines(spark, src, max_files_per_trigger=1)
        sj.run_to_end(sj.start_keyed(sj.word_count_updates(lines), ck, out))
    want = {("a", 2), ("b", 2), ("c", 3)}
    assert as_set(kt.read_current(spark, out, ["word"])) == want
    kt.compact(spark, out, ["word"], snap)
    assert as_set(kt.read_current(spark, snap, ["word"])) == want


def test_set_aside_lines_are_kept(spark, tmp_dir):
    from tests.test_weather import record

    src, ck, out = (os.path.join(tmp_dir, d) for d in ("in", "ck", "out"))
    # Made-up lines; the second has a corrupted year, the last too few fields.
    df = line_table(spark, ["A\tX\t2001", "B\tX\t20x1", "D\tZ"])
    _write_part(spark, df, src, "p0")
    lines = sj.stream_parquet_folder(spark, os.path.join(src, "*"), df.schema)
    sj.run_to_end(sj.start_rejects(sj.credit_rejects(lines), ck, out))
    assert as_set(spark.read.parquet(out).select("line_no", "reason")) == {(2, "bad_year"), (3, "field_count")}
    weights = line_table(spark, ["X\t2001\t5", "X\t20x1\t5", "X\t2001\tmuch", "X\t2001"])
    assert as_set(sj.weight_rejects(weights).select("line_no", "reason")) == {(2, "bad_year"), (3, "bad_weight"), (4, "field_count")}
    wsrc, wck, wout = (os.path.join(tmp_dir, d) for d in ("win", "wck", "wout"))
    _write_part(spark, spark.createDataFrame([("f-1950", record()), ("f-1950", "short")], "file string, line string"), wsrc, "p0")
    recs = sj.stream_parquet_folder(spark, os.path.join(wsrc, "*"), "file string, line string")
    sj.run_to_end(sj.start_rejects(sj.weather_rejects(recs), wck, wout))
    assert [tuple(r) for r in spark.read.parquet(wout).collect()] == [("f-1950", "short", "short_record")]


def test_keyed_table_snapshots_bound_the_log(spark, tmp_dir):
    src, ck, out = (os.path.join(tmp_dir, d) for d in ("in", "ck", "out"))
    os.makedirs(src)
    rows = [[("a", "x y")], [("b", "y")], [("c", "z x")], [("d", "x")], [("e", "")]]
    for i, batch in enumerate(rows):
        spark.createDataFrame(batch, "file string, line string").coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
        lines = sj.stream_parquet_folder(spark, os.path.join(src, "*"), "file string, line string", max_files_per_trigger=1)
        sj.run_to_end(sj.start_keyed(sj.word_count_updates(lines), ck, out, keys=["word"], compact_every=2))
    snap = kt.latest_snapshot(spark, out)
    assert snap is not None and snap[0] == 3  # written after the fourth batch
    want = {("x", 3), ("y", 2), ("z", 1)}
    assert as_set(kt.read_current(spark, out, ["word"])) == want
    # A replayed snapshot attempt and a replayed batch change nothing.
    kt.write_snapshot(spark, out, ["word"], 3)
    assert as_set(kt.read_current(spark, out, ["word"])) == want


def test_stream_with_nothing_valid_reads_as_empty(spark, tmp_dir):
    from tests.test_weather import record

    src, ck, out = (os.path.join(tmp_dir, d) for d in ("in", "ck", "out"))
    # Made-up records: one too short, one with a corrupted temperature, one missing.
    rows = [("f-1950", "short"), ("f-1950", record(temp="+03a1")), ("f-1950", record(temp="+9999"))]
    _write_part(spark, spark.createDataFrame(rows, "file string, line string"), src, "p0")
    recs = sj.stream_parquet_folder(spark, os.path.join(src, "*"), "file string, line string")
    sj.run_to_end(sj.start_keyed(sj.max_temperature_updates(recs), ck, out, keys=["year"]))
    current = kt.read_current(spark, out, ["year"])
    assert current.columns == ["year", "max_temperature"] and current.count() == 0
    rck, rout = os.path.join(tmp_dir, "rck"), os.path.join(tmp_dir, "rout")
    sj.run_to_end(sj.start_rejects(sj.weather_rejects(recs), rck, rout))
    assert sorted(r.reason for r in spark.read.parquet(rout).collect()) == ["bad_temperature", "short_record"]


def test_stream_table_stored_as_a_folder(spark, tmp_dir):
    from spindle.plans import streams

    # Made-up credit lines, written as a folder of part files like any Spark-written table.
    df = line_table(spark, ["A\tX\t2001", "B\tY\t2001", "C\tZ\t1999", "bad"]).repartition(2)
    df.write.parquet(os.path.join(tmp_dir, "credit_lines.parquet"))
    assert as_set(streams.streaming_credits_per_year(spark, tmp_dir)) == {(2001, 2), (1999, 1)}
