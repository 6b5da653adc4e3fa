"""Streaming reports: each reads a line table below ``data_dir`` as a stream of arriving files,
runs until everything available is processed, and returns the result table it keeps.

Progress, state and results live in a fresh folder below the session's checkpoint folder, so
the same job restarted on that folder continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.plans.films import BUILD_FILM_CATALOG_SQL
from spindle.session import work_dir
from spindle.streaming import film_catalog
from spindle.streaming import jobs as sj
from spindle.streaming import keyed_table as kt

DEFAULT_SEARCH = "map|reduce"


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/output"


def streaming_credits_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit rows per year, kept current as credit files arrive; lines that cannot be counted
    are set aside with their reason in ``rejects`` next to the output."""
    ck, out = _folders(spark, "streaming_credits_per_year")
    lines = sj.stream_table(spark, data_dir, "credit_lines")
    rejects = sj.start_rejects(sj.credit_rejects(lines), ck + "-rejects", out + "-rejects")
    sj.run_to_end(sj.start_keyed(sj.credits_per_year_updates(lines), ck, out, keys=["year"]))
    sj.run_to_end(rejects)
    return kt.read_current(spark, out, ["year"])


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space word counts, kept current as text files arrive."""
    ck, out = _folders(spark, "streaming_word_count")
    lines = sj.stream_table(spark, data_dir, "text_lines").select("file", "line")
    sj.run_to_end(sj.start_keyed(sj.word_count_updates(lines), ck, out, keys=["word"]))
    return kt.read_current(spark, out, ["word"])


def streaming_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly maximum temperatures, kept current as weather files arrive, late records included;
    records too short to read are set aside in ``rejects`` next to the output."""
    ck, out = _folders(spark, "streaming_max_temperature")
    records = sj.stream_table(spark, data_dir, "weather_lines").select("file", "line")
    rejects = sj.start_rejects(sj.weather_rejects(records), ck + "-rejects", out + "-rejects")
    sj.run_to_end(sj.start_keyed(sj.max_temperature_updates(records.select("line")), ck, out, keys=["year"]))
    sj.run_to_end(rejects)
    return kt.read_current(spark, out, ["year"])


def streaming_latest_weight_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current weight table, upserted as weight lines arrive; lines that can't be used are set
    aside with their reason in ``rejects`` next to the output."""
    ck, out = _folders(spark, "streaming_latest_weight_per_film")
    lines = sj.stream_table(spark, data_dir, "weight_lines")
    rejects = sj.start_rejects(sj.weight_rejects(lines), ck + "-rejects", out + "-rejects")
    sj.run_to_end(sj.start_keyed(sj.latest_weight_updates(lines), ck, out, keys=["title", "year"]))
    sj.run_to_end(rejects)
    return kt.read_current(spark, out, ["title", "year"]).select("title", "year", "weight", "line_no")


def streaming_film_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film with its current weight, cast and number of credits, kept current as credit and weight
    files arrive; yearly title counts and unusable lines lie beside the table."""
    ck, out = _folders(spark, "streaming_film_catalog")
    lines = film_catalog.both_tables(sj.stream_table(spark, data_dir, "credit_lines"), sj.stream_table(spark, data_dir, "weight_lines"))
    for query in film_catalog.start(lines, out, ck):
        sj.run_to_end(query)
    return film_catalog.read_films(spark, out)


def streaming_search_lines(spark: SparkSession, data_dir: str, regex: str = DEFAULT_SEARCH) -> DataFrame:
    """Lines matching ``regex`` (ASCII case ignored), appended exactly once as text files arrive."""
    ck, out = _folders(spark, "streaming_search_lines")
    lines = sj.stream_table(spark, data_dir, "text_lines").select("file", "line")
    sj.run_to_end(sj.start_search(lines, regex, ck, out))
    return spark.read.parquet(out).select("file", "line")


def streaming_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-to-files index, kept current as text files arrive."""
    ck, out = _folders(spark, "streaming_inverted_index")
    lines = sj.stream_table(spark, data_dir, "text_lines").select("file", "line")
    sj.run_to_end(sj.start_word_files(lines, ck, out))
    return sj.read_index(spark, out)


# Reference SQL (DuckDB dialect) for the final tables, stated over the whole input.
STREAMING_CREDITS_PER_YEAR_SQL = """
SELECT year, count(*) AS count FROM (
  SELECT CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS year
  FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM credit_lines) WHERE len(f) = 3)
WHERE year IS NOT NULL GROUP BY year"""
STREAMING_MAX_TEMPERATURE_SQL = """
SELECT year, max(t) AS max_temperature FROM (
  SELECT substring(line, 16, 4) AS year, TRY_CAST(substring(line, 88, 5) AS INTEGER) AS t, substring(line, 93, 1) AS q
  FROM weather_lines WHERE length(line) >= 93)
WHERE t <> 9999 AND q IN ('0', '1', '4', '5', '9') GROUP BY year"""
STREAMING_LATEST_WEIGHT_PER_FILM_SQL = """
SELECT title, year, arg_max(weight, line_no) AS weight, max(line_no) AS line_no FROM (
  SELECT line_no, f[1] AS title,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[3], '[+-]?(NaN|Infinity|([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(f[3] AS DOUBLE) END AS weight
  FROM (SELECT line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM weight_lines) WHERE len(f) = 3)
WHERE year IS NOT NULL AND weight IS NOT NULL GROUP BY title, year"""
# The catalog loaded in one go, with the number of credits of each film.
STREAMING_FILM_CATALOG_SQL = f"""
SELECT c.*, coalesce(n.credits, 0) AS credits FROM ({BUILD_FILM_CATALOG_SQL}) c LEFT JOIN (
  SELECT f[2] AS title, TRY_CAST(f[3] AS INTEGER) AS year, count(*) AS credits
  FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM credit_lines) WHERE len(f) = 3 GROUP BY 1, 2) n
ON n.title = c.title AND n.year = c.year"""
