"""Path-to-path jobs through real files: text, Avro, SequenceFiles and catalog tables."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.plans import films, jobs
from spindle.sources import avro, sequence, tables
from tests.rows import as_list, as_set

# Credit and weight lines made up for the test; some are malformed on purpose.
CREDITS = ["Ann\tAlpha\t2001", "Bob\tAlpha\t2001", "Ann\tAlpha\t2001", "Ann\tBeta\t2001\t\t",
           "Cy\tAlpha\t2003", "\tGamma\t2003", "Dee\tDelta\t", "Eve\tDelta\t2004\tx", ""]
WEIGHTS = ["Alpha\t2001\t7.50", "Beta\t2001\t3.0", "Beta\t2001\t4.25", "Omega\t2002\t9.0", "Gamma\t2003\t-1.5"]


def write_files(folder, files: dict[str, list[str]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder


def read_text_output(folder) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def in_folder(folder: str):
    """A function naming paths inside ``folder``."""

    def path(name: str) -> str:
        return os.path.join(folder, name)

    return path


def _header(folder: str) -> bytes:
    part = sorted(glob.glob(os.path.join(folder, "part-*.avro")))[0]
    with open(part, "rb") as fh:
        return fh.read(4096)


def embedded_schema(folder: str) -> dict:
    """The writer schema stored in the header of the first Avro file under ``folder``."""
    head = _header(folder)
    start = head.index(b'{"type":"record"')
    depth = 0
    for end in range(start, len(head)):
        depth += {ord("{"): 1, ord("}"): -1}.get(head[end], 0)
        if depth == 0:
            return json.loads(head[start:end + 1])
    raise AssertionError("no schema in the header")


def embedded_codec(folder: str) -> str:
    """The codec named in the header: after the key, a zig-zag varint length, then the bytes."""
    head = _header(folder)
    i = head.index(b"avro.codec") + len(b"avro.codec")
    shift = raw = 0
    while True:
        byte = head[i]
        i += 1
        raw |= (byte & 0x7F) << shift
        shift += 7
        if not byte & 0x80:
            break
    n = (raw >> 1) ^ -(raw & 1)
    return head[i:i + n].decode("ascii")


@pytest.fixture
def credits_dir(tmp_dir):
    return write_files(os.path.join(tmp_dir, "credits"), {"credits 1.list": CREDITS[:5], "credits-2.list": CREDITS[5:]})


@pytest.fixture
def weights_dir(tmp_dir):
    return write_files(os.path.join(tmp_dir, "weights"), {"weights.tsv": WEIGHTS})


def test_credits_per_year_job_writes_sorted_text(spark, credits_dir, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    jobs.credits_per_year(spark, credits_dir, out)
    assert read_text_output(out) == ["2001\t4", "2003\t2"]
    with pytest.raises(Exception):
        jobs.credits_per_year(spark, credits_dir, out)  # the output folder exists


def test_titles_per_year_reports_bad_records(spark, credits_dir, tmp_dir):
    counters = jobs.titles_per_year(spark, credits_dir, os.path.join(tmp_dir, "t"))
    # The blank line between the two files' contents and the final newline: the second file
    # ends with a blank line, which is a line of its own.
    assert counters["bad_records"] == 3
    assert read_text_output(os.path.join(tmp_dir, "t")) == ["2001\t2", "2003\t2"]


def test_min_count_from_configuration(spark, credits_dir, tmp_dir):
    spark.conf.set("spindle.min_count", "3")
    try:
        jobs.busy_years(spark, credits_dir, os.path.join(tmp_dir, "b"))
    finally:
        spark.conf.unset("spindle.min_count")
    assert read_text_output(os.path.join(tmp_dir, "b")) == []


def test_read_lines_keeps_file_base_names(spark, credits_dir):
    from spindle.sources.lines import read_lines

    names = {r.file for r in read_lines(spark, credits_dir).collect()}
    assert names == {"credits 1.list", "credits-2.list"}


def test_avro_round_trip_and_counts(spark, credits_dir, weights_dir, tmp_dir):
    c_out, w_out = os.path.join(tmp_dir, "c.avro"), os.path.join(tmp_dir, "w.avro")
    jobs.credits_to_avro(spark, credits_dir, c_out)
    jobs.weights_to_avro(spark, weights_dir, w_out)
    c = avro.read_avro(spark, c_out)
    assert c.columns == ["title", "actor", "year"]
    assert embedded_schema(c_out) == {"type": "record", "name": "Movie", "fields": [
        {"name": "title", "type": "string"}, {"name": "actor", "type": "string"}, {"name": "year", "type": "int"}]}
    assert as_list(c) == [("Alpha", "Ann", 2001), ("Alpha", "Bob", 2001), ("Alpha", "Ann", 2001),
                          ("Beta", "Ann", 2001), ("Alpha", "Cy", 2003), ("Gamma", "", 2003)]
    w = avro.read_avro(spark, w_out)
    assert str(w.schema["weight"].dataType) == "FloatType()"
    assert [f["type"] for f in embedded_schema(w_out)["fields"]] == ["string", "int", "float"]
    assert embedded_codec(w_out) == "deflate"
    assert as_set(films.credits_per_year_from_avro(spark, c_out)) == {(2001, 4), (2003, 2)}
    # Text or Avro output, chosen case-insensitively.
    jobs.avro_credits_per_year(spark, c_out, os.path.join(tmp_dir, "n.txt"), "text")
    assert read_text_output(os.path.join(tmp_dir, "n.txt")) == ["2001\t4", "2003\t2"]
    jobs.avro_credits_per_year(spark, c_out, os.path.join(tmp_dir, "n.avro"), "AVRO")
    assert as_set(avro.read_avro(spark, os.path.join(tmp_dir, "n.avro"))) == {(2001, 4), (2003, 2)}
    # Merged records: fields aligned by name, missing ones null.
    merged = jobs.merged_records(spark, c_out, w_out)
    assert merged.columns == ["title", "actor", "year", "weight"]
    assert merged.count() == 11
    # Join from Avro: the last weight record of a film wins.
    jobs.weights_with_cast(spark, c_out, w_out, os.path.join(tmp_dir, "j.avro"))
    j = avro.read_avro(spark, os.path.join(tmp_dir, "j.avro"))
    assert embedded_schema(os.path.join(tmp_dir, "j.avro"))["name"] == "MovieJoin"
    assert all(f["type"][0] == "null" for f in embedded_schema(os.path.join(tmp_dir, "j.avro"))["fields"])
    assert as_set(j) == {("Alpha", 2001, 7.5, "Ann,Ann,Bob"), ("Beta", 2001, 4.25, "Ann"),
                         ("Gamma", 2003, -1.5, ""), ("Omega", 2002, 9.0, "")}


def test_avro_bytes_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([(bytearray(b"\x00\xff pixels"),)], "b binary")
    path = os.path.join(tmp_dir, "bytes.avro")
    avro.write_avro(df, path, "Thumbnail")
    assert bytes(avro.read_avro(spark, path).first()["b"]) == b"\x00\xff pixels"


def test_sequence_round_trip(spark, credits_dir, tmp_dir):
    seq = os.path.join(tmp_dir, "seq")
    written = jobs.credits_to_sequence(spark, credits_dir, seq)
    parts = sorted(p for p in os.listdir(seq) if p.endswith(".seq") and not p.startswith("."))
    assert parts == written == ["credits 1.list.seq", "credits-2.list.seq"]  # one file per input file
    assert sequence.header_types(spark, seq) == ("org.apache.hadoop.io.IntWritable", "org.apache.hadoop.io.Text")
    first = [(r.key, r.value) for r in sequence.read_sequence(spark, os.path.join(seq, parts[0])).collect()]
    assert first == list(enumerate(CREDITS[:5], start=1))
    second = [(r.key, r.value) for r in sequence.read_sequence(spark, os.path.join(seq, parts[1])).collect()]
    assert second == list(enumerate(CREDITS[5:], start=1))
    assert sequence.read_sequence(spark, seq, limit=3).count() == 3
    counts = os.path.join(tmp_dir, "counts")
    jobs.sequence_credits_per_year(spark, seq, counts)
    assert sequence.header_types(spark, counts) == ("org.apache.hadoop.io.IntWritable", "org.apache.hadoop.io.IntWritable")
    assert as_set(sequence.read_sequence(spark, counts)) == {(2001, 4), (2003, 2)}


def test_byte_record_sort_jobs(spark, tmp_dir):
    rows = [(bytearray(bytes([b, 1])), bytearray(b"v")) for b in (5, 255, 0, 5, 128)] + [(bytearray(b""), bytearray(b""))]
    src = os.path.join(tmp_dir, "recs")
    sequence.write_sequence(spark.createDataFrame(rows, "key binary, value binary"), src, "key", "value", "bytes", "bytes")
    dst = os.path.join(tmp_dir, "sorted")
    jobs.total_order_sort(spark, src, dst, 3)
    keys = []
    for part in sorted(p for p in os.listdir(dst) if p.startswith("part-")):
        keys += [bytes(r.key) for r in sequence.read_sequence(spark, os.path.join(dst, part)).collect()]
    assert keys == sorted(bytes(k) for k, _ in rows)
    hashed = os.path.join(tmp_dir, "hashed")
    jobs.sort_records(spark, src, hashed, 2)
    files = [[bytes(r.key) for r in sequence.read_sequence(spark, p).collect()] for p in glob.glob(os.path.join(hashed, "part-*"))]
    assert all(keys == sorted(keys) for keys in files)
    assert sum(len(set(keys)) for keys in files) == len({bytes(k) for k, _ in rows})
    assert sum(map(len, files)) == len(rows)


NUMBERS = [2**40, 1, -5, 0, -(2**63), 7, 7]
TYPED = [("int", "int", [2003, -1, 7, 7]), ("bigint", "long", NUMBERS), ("string", "text", ["b", "", "é", "\U0001f600", "\uffff", "a"]), ("binary", "bytes", [bytearray(b"\xff"), bytearray(b"\x01a"), bytearray()])]


@pytest.mark.parametrize(("kind", "name", "values"), TYPED)
@pytest.mark.parametrize("total_order", [False, True])
def test_typed_sort_keeps_types_and_puts_a_key_in_one_file(spark, tmp_dir, kind, name, values, total_order):
    rows = [(v, n) for v in values * 3 for n in NUMBERS]
    src, dst = os.path.join(tmp_dir, "typed"), os.path.join(tmp_dir, "sorted")
    sequence.write_sequence(spark.createDataFrame(rows, f"key {kind}, value bigint"), src, "key", "value", name, "long")
    jobs.sort_typed_records(spark, src, dst, 3, total_order, name, "long")
    assert sequence.header_types(spark, dst) == (sequence.WRITABLES[name][0], "org.apache.hadoop.io.LongWritable")
    def plain(v):
        return v.encode() if kind == "string" else bytes(v) if kind == "binary" else v

    rows = [(plain(k), v) for k, v in rows]
    files = [[(plain(r.key), r.value) for r in sequence.read_sequence(spark, part).collect()] for part in sorted(glob.glob(os.path.join(dst, "part-*")))]
    order = [k for part in files for k, _ in part]
    keys = [{k for k, _ in part} for part in files]
    assert sum(map(len, keys)) == len(set.union(*keys)) == len({k for k, _ in rows})
    assert sorted(row for part in files for row in part) == sorted(rows)
    ends = [0]
    for part in files:
        ends.append(ends[-1] + len(part))
        assert order[ends[-2] : ends[-1]] == sorted(order[ends[-2] : ends[-1]])
    assert not total_order or order == sorted(order)


def test_typed_sort_refuses_other_types_without_output(spark, tmp_dir):
    src, dst = os.path.join(tmp_dir, "typed"), os.path.join(tmp_dir, "sorted")
    sequence.write_sequence(spark.createDataFrame([("a", 1)], "key string, value bigint"), src, "key", "value", "text", "long")
    for kinds in (("long", "long"), ("text", "int"), ("bytes", None)):
        with pytest.raises(ValueError, match="have a"):
            jobs.sort_typed_records(spark, src, dst, 2, False, *kinds)
    assert not os.path.exists(dst)


@pytest.mark.parametrize(("kind", "name", "values"), [("int", "int", [2003, -1, 7, 7]), ("string", "text", ["b", "", "é", "a"])])
def test_sort_jobs_keep_types_and_values(spark, tmp_dir, kind, name, values):
    rows = [(v, v) for v in values]
    src = os.path.join(tmp_dir, "typed")
    sequence.write_sequence(spark.createDataFrame(rows, f"key {kind}, value {kind}"), src, "key", "value", name, name)
    for job, folder in ((jobs.sort_records, "hashed"), (jobs.total_order_sort, "ordered")):
        dst = os.path.join(tmp_dir, folder)
        job(spark, src, dst, 2)
        assert sequence.header_types(spark, dst) == sequence.header_types(spark, src)
        assert sorted(tuple(r) for r in sequence.read_sequence(spark, dst).collect()) == sorted(rows)


def test_sequence_rows_are_unpickled_list_by_list():
    import pickle

    import pyarrow as pa

    lists = [[(1, "a"), (2, "b")], [], [(3, "c")]]
    given = pa.RecordBatch.from_arrays([pa.array([pickle.dumps(pairs) for pairs in lists])], ["value"])
    schema = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("value", T.StringType())])
    got = [list(zip(*batch.to_pydict().values(), strict=True)) for batch in sequence._unpickled([given], schema)]
    assert got == lists


def test_sequence_refuses_types_it_would_corrupt(spark, tmp_dir):
    df = spark.createDataFrame([(1, 2)], "k int, v bigint")
    for kinds in (("bytes", "long"), ("int", "int"), ("int", "text")):
        with pytest.raises(ValueError):
            sequence.write_sequence(df, os.path.join(tmp_dir, "no"), "k", "v", *kinds)
    with pytest.raises(Exception, match="can't hold nulls"):
        sequence.write_sequence(df.selectExpr("k", "nullif(v, 2) AS v"), os.path.join(tmp_dir, "no"), "k", "v", "int", "long")


def test_existing_tables_survive_a_clash_of_names(spark, credits_dir, tmp_dir):
    makers = {"TABLE taken_lines": "CREATE TABLE taken_lines AS SELECT 1 AS x", "VIEW taken": "CREATE VIEW taken AS SELECT 1 AS x", "TABLE taken": "CREATE TABLE taken AS SELECT 1 AS x"}
    makers |= {"VIEW global_taken": "CREATE TEMPORARY VIEW taken AS SELECT 1 AS x"}
    for name, statement in makers.items():
        spark.sql(statement)
        for declare in (tables.create_external_table, tables.create_partitioned_table):
            with pytest.raises(ValueError, match="choose another name"):
                declare(spark, "taken", credits_dir)
        held = name.split()[1].removeprefix("global_")
        assert spark.table(held).count() == 1
        spark.sql(f"DROP {name.split()[0]} {held}")
    first = tables.create_external_table(spark, "taken", credits_dir).count()
    # Declared again over the same files and over others.
    assert tables.create_external_table(spark, "taken", credits_dir).count() == first
    other = write_files(os.path.join(tmp_dir, "other"), {"x": CREDITS[:2]})
    assert tables.create_external_table(spark, "taken", other).count() == 2
    for part in ("one", "two"):
        assert jobs.movies_partitioned_table(spark, other, os.path.join(tmp_dir, part), table="taken").count() == 2


def test_external_table_counts_every_line(spark, credits_dir):
    count = jobs.movies_table_count(spark, credits_dir, table="movies_test")
    assert as_list(count) == [(len(CREDITS),)]  # the blank line is a row too
    tables = {r.tableName for r in spark.sql("SHOW TABLES").collect()}
    assert "movies_test" in tables
    row = spark.table("movies_test").filter(F.col("movie") == "Delta").orderBy("actor").first()
    assert (row.actor, row.movie, row.year) == ("Dee", "Delta", None)
    spark.sql("DROP VIEW movies_test")
    spark.sql("DROP TABLE movies_test_lines")
    assert os.listdir(credits_dir)  # the files stay


def test_partitioned_table_prunes_years(spark, credits_dir, tmp_dir):
    dest = os.path.join(tmp_dir, "by_year")
    table = jobs.movies_partitioned_table(spark, credits_dir, dest, table="movies_years_test")
    assert sorted(n for n in os.listdir(dest) if not n.startswith(".")) == ["_SUCCESS", "year=2001", "year=2003"]
    assert as_set(table) == {("Ann", "Alpha", 2001), ("Bob", "Alpha", 2001), ("Ann", "Beta", 2001),
                             ("Cy", "Alpha", 2003), ("", "Gamma", 2003)}
    assert table.count() == 6
    one_year = spark.table("movies_years_test").filter("year = 2003")
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2003" in plan
    assert as_set(one_year) == {("Cy", "Alpha", 2003), ("", "Gamma", 2003)}


def test_quarantine_splits_every_line(spark, tmp_dir):
    from tests.rows import line_table

    src = os.path.join(tmp_dir, "lines.parquet")
    # A made-up line with a corrupted year.
    line_table(spark, CREDITS + ["Zed\tOmega\t20x1"]).write.parquet(src)
    dst = os.path.join(tmp_dir, "checked")
    assert jobs.quarantine_credits(spark, src, dst) == {"good": 6, "bad": 4}
    assert sorted(n for n in os.listdir(dst) if not n.startswith(("_", "."))) == ["outcome=bad", "outcome=good"]
    good, bad = jobs.read_quarantine(spark, dst)
    assert as_set(bad.select("line_no", "reason")) == {(7, "field_count"), (8, "field_count"), (9, "field_count"), (10, "bad_year")}
    assert as_set(good.select("line_no")) == {(i,) for i in range(1, 7)}
    assert good.filter("line_no = 6").first().actor == ""


def test_quarantine_with_an_empty_side(spark, tmp_dir):
    from tests.rows import line_table

    clean = os.path.join(tmp_dir, "clean.parquet")
    line_table(spark, ["Ann\tAlpha\t2001"]).write.parquet(clean)
    assert jobs.quarantine_credits(spark, clean, os.path.join(tmp_dir, "c")) == {"good": 1, "bad": 0}
    good, bad = jobs.read_quarantine(spark, os.path.join(tmp_dir, "c"))
    assert (good.count(), bad.count()) == (1, 0)
    empty = os.path.join(tmp_dir, "empty.parquet")
    line_table(spark, []).write.parquet(empty)
    assert jobs.quarantine_credits(spark, empty, os.path.join(tmp_dir, "e")) == {"good": 0, "bad": 0}
    good, bad = jobs.read_quarantine(spark, os.path.join(tmp_dir, "e"))
    assert (good.count(), bad.count()) == (0, 0)


def test_weight_upsert_is_idempotent(spark, tmp_dir):
    from tests.rows import line_table

    table = os.path.join(tmp_dir, "weights_table")
    first = line_table(spark, ["Alpha\t2001\t1.0", "Beta\t2001\t2.0"])
    jobs.upsert_weights(spark, first, table)
    later = spark.createDataFrame([(5, "f", "Alpha\t2001\t9.0"), (1, "f", "Beta\t2001\t7.0")], "line_no long, file string, line string")
    jobs.upsert_weights(spark, later, table)
    current = as_set(jobs.read_weight_table(spark, table))
    # Alpha's newer line replaces the older one; Beta's replayed line 1 does not replace line 2.
    assert current == {("Alpha", 2001, 9.0, 5), ("Beta", 2001, 2.0, 2)}
    jobs.upsert_weights(spark, later, table)
    assert as_set(jobs.read_weight_table(spark, table)) == current


def test_generic_readers(spark, credits_dir, weights_dir, tmp_dir):
    from spindle.sources.delimited import read_delimited
    from spindle.sources.lines import read_weather

    strict = read_delimited(spark, weights_dir, [("title", "string"), ("year", "int"), ("weight", "double")])
    assert strict.count() == 5
    lenient = read_delimited(spark, credits_dir, [("actor", "string"), ("title", "string"), ("year", "int")], "lenient")
    assert lenient.count() == len(CREDITS)
    from tests.test_weather import record

    folder = write_files(os.path.join(tmp_dir, "weather"), {"x-1950": [record(temp="-0042", quality="4")]})
    assert [tuple(r) for r in read_weather(spark, folder).collect()] == [("1950", -42, "4")]
    # A made-up record one character too short.
    short = write_files(os.path.join(tmp_dir, "short"), {"x-1950": ["0" * 92]})
    with pytest.raises(Exception, match="shorter than 93"):
        read_weather(spark, short).collect()


def test_prefilter_exact_equals_semi_join(spark):
    from spindle.operators import bloom

    members = spark.createDataFrame([(f"k{i}",) for i in range(0, 400, 2)], "key string")
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(400)], "key string, n int")
    f = bloom.build(members, "key", 256, 2)  # small on purpose, so false positives occur
    rough = bloom.prefilter(rows, "key", f)
    exact = bloom.prefilter(rows, "key", f, exact_against=members)
    assert rough.count() > 200
    assert sorted(r.n for r in exact.collect()) == list(range(0, 400, 2))


def test_text_and_weather_jobs_write_expected_lines(spark, tmp_dir):
    from tests.test_weather import record

    text = write_files(os.path.join(tmp_dir, "text"), {"a.txt": ["The cat, the  hat.", ""], "b.txt": ["the cat's (hat) ", "   "]})
    out = in_folder(tmp_dir)
    jobs.word_count(spark, text, out("wc"))
    assert read_text_output(out("wc")) == ["(hat)\t1", "The\t1", "cat's\t1", "cat,\t1", "hat.\t1", "the\t2"]
    jobs.frequent_words(spark, text, out("fw"), min_count=1)
    assert read_text_output(out("fw")) == ["cat\t2", "the\t2"]
    jobs.mean_word_length(spark, text, out("mean"))
    assert read_text_output(out("mean")) == [f"7\t27\t{27 / 7}"]
    jobs.grep_count(spark, text, out("grep"), "([ch])at", 1)
    assert read_text_output(out("grep")) == ["2\tc", "2\th"]
    jobs.inverted_index(spark, text, out("ii"))
    assert read_text_output(out("ii"))[:2] == ["\ta.txt", "(hat)\tb.txt"]
    jobs.search_lines(spark, text, out("search"), "HAT\\.")
    assert read_text_output(out("search")) == ["a.txt\tThe cat, the  hat."]
    weather = write_files(os.path.join(tmp_dir, "weather"), {"s-1950": [record(temp="+0011"), record(date="19490101", temp="-0005")]})
    jobs.max_temperature(spark, weather, out("maxt"))
    assert read_text_output(out("maxt")) == ["1949\t-5", "1950\t11"]


def test_film_jobs_write_expected_lines(spark, credits_dir, weights_dir, tmp_dir):
    out = in_folder(tmp_dir)
    jobs.credits_per_actor(spark, credits_dir, out("actors"))
    assert read_text_output(out("actors")) == ["\t1", "Ann\t3", "Bob\t1", "Cy\t1"]
    jobs.top_actors(spark, credits_dir, out("top"), n=2)
    assert read_text_output(out("top")) == ["Ann\t3", "Bob\t1"]
    jobs.max_weight_per_year(spark, weights_dir, out("maxw"))
    assert read_text_output(out("maxw")) == ["2001\t7.5", "2002\t9.0", "2003\t-1.5"]
    jobs.sort_movies(spark, weights_dir, out("sortm"), by="title")
    assert read_text_output(out("sortm")) == ["2001\tAlpha", "2001\tBeta", "2001\tBeta", "2003\tGamma", "2002\tOmega"]
    jobs.sort_by_year_title(spark, weights_dir, out("syt"))
    assert read_text_output(out("syt")) == ["2001\tAlpha", "2001\tBeta", "2002\tOmega", "2003\tGamma"]
    jobs.search_credits_with_weight(spark, weights_dir, credits_dir, out("grepw"), "ann")
    assert sorted(read_text_output(out("grepw"))) == ["Ann\tAlpha\t2001\t7.5", "Ann\tAlpha\t2001\t7.5", "Ann\tBeta\t2001\t4.25"]
    jobs.top_weighted_credits(spark, weights_dir, credits_dir, out("twc"), n=2)
    assert sorted(read_text_output(out("twc"))) == ["Alpha\t2001\t7.5\tAnn", "Alpha\t2001\t7.5\tAnn", "Alpha\t2001\t7.5\tBob"]
    jobs.top_weighted_with_cast(spark, weights_dir, credits_dir, out("twa"), n=2)
    assert read_text_output(out("twa")) == ["Omega\t2002\t9.0\t{}", "Alpha\t2001\t7.5\t{(Ann),(Ann),(Bob)}"]
    jobs.top_actors(spark, credits_dir, out("top"), n=1)
    assert read_text_output(out("top")) == ["Ann\t3"]


def test_outputs_are_replaced_when_the_new_ones_are_complete(spark, credits_dir, weights_dir, tmp_dir):
    out = in_folder(tmp_dir)
    inputs = {"c": credits_dir, "w": weights_dir}
    runs = {
        "c.seq": lambda dst: jobs.credits_to_sequence(spark, inputs["c"], dst),
        "c.avro": lambda dst: jobs.credits_to_avro(spark, inputs["c"], dst),
        "w.avro": lambda dst: jobs.weights_to_avro(spark, inputs["w"], dst),
        "twc": lambda dst: jobs.top_weighted_credits(spark, inputs["w"], inputs["c"], dst),
        "twa": lambda dst: jobs.top_weighted_with_cast(spark, inputs["w"], inputs["c"], dst),
        "join": lambda dst: jobs.weights_with_cast(spark, out("c.avro"), out("w.avro"), dst),
    }
    for run_again in (False, True):
        for name, run in runs.items():
            run(out(name))
            assert any(not n.startswith((".", "_")) for n in os.listdir(out(name))), name
            assert len(glob.glob(out(f".{name}-replaced-*"))) == run_again
    # A malformed year fails the conversion; what was there stays, and nothing else is left.
    inputs["c"] = write_files(out("bad"), {"x": ["Ann\tAlpha\tsoon"]})
    before = sorted(os.listdir(tmp_dir))
    with pytest.raises(Exception, match="malformed year"):
        runs["c.avro"](out("c.avro"))
    assert sorted(os.listdir(tmp_dir)) == before
    assert avro.read_avro(spark, out("c.avro")).count() == 6


def test_outputs_never_replace_their_inputs(spark, credits_dir, tmp_dir):
    src = write_files(os.path.join(tmp_dir, "held", "in"), {"x": CREDITS})
    for dst in (src, os.path.join(tmp_dir, "held"), src + "/"):
        for given in (src, os.path.join(tmp_dir, "held", "*")):
            with pytest.raises(ValueError, match="choose another folder"):
                jobs.credits_to_avro(spark, given, dst)
    assert os.listdir(src) == ["x"]


def test_bloom_jobs(spark, credits_dir, tmp_dir):
    one, two, merged = (os.path.join(tmp_dir, n) for n in ("f1", "f2", "merged"))
    first = write_files(os.path.join(tmp_dir, "c1"), {"a": CREDITS[:3]})
    second = write_files(os.path.join(tmp_dir, "c2"), {"b": CREDITS[3:6]})
    jobs.build_bloom_filter(spark, first, one, num_bits=640, num_hashes=3)
    jobs.build_bloom_filter(spark, second, two, num_bits=640, num_hashes=3)
    jobs.merge_bloom_filters(spark, [one, two], merged)
    whole = os.path.join(tmp_dir, "whole")
    jobs.build_bloom_filter(spark, credits_dir, whole, num_bits=640, num_hashes=3)
    assert avro.read_avro(spark, merged).first().words == avro.read_avro(spark, whole).first().words
    hits = os.path.join(tmp_dir, "hits")
    jobs.bloom_prefilter(spark, merged, credits_dir, hits)
    assert len(read_text_output(hits)) == 6  # every valid credit line, no false negatives


@pytest.mark.parametrize("fmt", ["avro", "parquet"])
def test_total_order_sort_in_other_formats(spark, tmp_dir, fmt):
    rows = [(bytearray(bytes([b, 7])), bytearray(b"v")) for b in (9, 3, 200, 3, 0)]
    src, dst = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "dst")
    jobs.write_records(spark.createDataFrame(rows, "key binary, value binary"), src, fmt)
    jobs.total_order_sort(spark, src, dst, 2, input_format=fmt, output_format=fmt)
    keys = []
    for part in sorted(p for p in os.listdir(dst) if p.startswith("part-")):
        keys += [bytes(r.key) for r in jobs.read_records(spark, os.path.join(dst, part), fmt).collect()]
    assert keys == sorted(bytes(k) for k, _ in rows)


def test_read_lines_in_sub_folders(spark, tmp_dir):
    from spindle.sources.lines import read_lines

    write_files(os.path.join(tmp_dir, "nested", "inner"), {"deep.txt": ["x"]})
    write_files(os.path.join(tmp_dir, "nested"), {"top.txt": ["y"]})
    got = {(r.file, r.line) for r in read_lines(spark, os.path.join(tmp_dir, "nested"), recursive=True).collect()}
    assert got == {("deep.txt", "x"), ("top.txt", "y")}


def test_search_job_keeps_file_then_input_order(spark, tmp_dir):
    src = write_files(os.path.join(tmp_dir, "t"), {"b.txt": ["zeta hit", "alpha hit", "none"], "a.txt": ["HIT two", "x"]})
    out = os.path.join(tmp_dir, "o")
    jobs.search_lines(spark, src, out, "hit")
    assert read_text_output(out) == ["a.txt\tHIT two", "b.txt\tzeta hit", "b.txt\talpha hit"]


def test_tsv_lines_format_nulls_bags_and_numbers(spark):
    from spindle.sources.text_out import to_tsv_lines

    df = spark.createDataFrame(
        [("a", None, 7.5, ["x", None]), ("", 2001, float("nan"), [])],
        "s string, i int, d double, bag array<string>",
    )
    got = [r.value for r in to_tsv_lines(df).collect()]
    assert got == ["a\t\t7.5\t{(x),()}", "\t2001\tNaN\t{}"]
