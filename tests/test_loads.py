"""Loading raw lines into the film table and the weather archive."""

from __future__ import annotations

from spindle.plans import jobs
from tests.rows import as_set, line_table
from tests.test_weather import record


def test_film_catalog_sets_unusable_lines_aside(spark, tmp_dir):
    credits = line_table(spark, ["b\tx\t2000", "a\tx\t2000", "a\tx\t2000\t", "\ty\t2001", "a\tx", "a\tx\t????", ""])
    weights = line_table(spark, ["x\t2000\t1.5", "x\t2000\t2.5", "z\t1999\tNaN", "x\t2000\tabc", "x\tabc\t1", "x"])
    report = jobs.build_film_catalog(credits, weights, f"{tmp_dir}/catalog")
    assert report == {"credit_lines": {"usable": 4, "unusable": 3}, "weight_lines": {"usable": 3, "unusable": 3}}
    got = {(r.title, r.year, str(r.weight), tuple(r.actors)) for r in jobs.read_film_catalog(spark, f"{tmp_dir}/catalog").collect()}
    assert got == {("x", 2000, "2.5", ("a", "b")), ("y", 2001, "None", ()), ("z", 1999, "nan", ())}
    aside = spark.read.parquet(f"{tmp_dir}/catalog/unusable").select("table", "line_no", "reason")
    assert as_set(aside) == {
        ("credit_lines", 5, "field_count"), ("credit_lines", 6, "bad_year"), ("credit_lines", 7, "field_count"),
        ("weight_lines", 4, "bad_weight"), ("weight_lines", 5, "bad_year"), ("weight_lines", 6, "field_count"),
    }


def test_weather_archive_is_the_same_in_one_run_or_several(spark, tmp_dir):
    late = record(date="19500102", temp="+9999")
    # The last three are damaged on purpose: a date that doesn't exist, no number, and a short record.
    rows = [("a-1950", record()), ("a-1950", record()), ("a-1951", record()), ("a-1951", late), ("a-1951", record(date="19510203", quality="2")),
            ("b", record(date="19510230")), ("b", record(temp="+00x0")), ("b", "short")]
    whole = spark.createDataFrame(rows, "file string, line string")
    assert jobs.load_weather_archive(spark, whole, f"{tmp_dir}/one") == {"usable": 5, "unusable": 3}
    for file in ("a-1950", "a-1951", "b", "a-1951"):
        jobs.load_weather_archive(spark, whole.filter(whole.file == file), f"{tmp_dir}/many")
    one, many = (sorted(map(str, jobs.read_weather_archive(spark, f"{tmp_dir}/{name}").collect())) for name in ("one", "many"))
    assert one == many and len(one) == 3
    assert {jobs.load_weather_archive(spark, whole, f"{tmp_dir}/one")["unusable"] for _ in range(2)} == {3}
    assert spark.read.parquet(f"{tmp_dir}/one/unusable").count() == 3 and jobs.read_weather_archive(spark, f"{tmp_dir}/one").count() == 3
    assert {r.reason for r in spark.read.parquet(f"{tmp_dir}/one/unusable").collect()} == {"short", "bad_time", "bad_temperature"}
