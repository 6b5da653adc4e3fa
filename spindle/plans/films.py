"""Reports over the film credit dump (``credit_lines``) and film weight file (``weight_lines``).

Both tables hold raw lines: ``line_no`` (unique, in load order), ``file`` and ``line``.
Each function reads the whole tables below ``data_dir`` and returns a DataFrame. Most build a
lazy plan only; the Bloom filter, partitioned-table and measured-join reports first write or
measure an intermediate result below the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions import fields as fl
from spindle.functions.bloom import optimal_size
from spindle.operators import approx, bloom, casts, joins, movies, ordering, records, sharded_bloom, titles, weights as wt
from spindle.operators.numbering import number_within
from spindle.plans import jobs
from spindle.session import work_dir, written
from spindle.sources import avro, sequence, tables
from spindle.sources import delimited as dl
from spindle.sources.lines import read_table

CREDITS = "credit_lines"
WEIGHTS = "weight_lines"


def credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CREDITS)


def weight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEIGHTS)


def credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid credits ``(line_no, file, actor, title, year)``."""
    return dl.credits(credit_lines(spark, data_dir))


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid weights ``(line_no, file, title, year, weight)``."""
    return dl.weights(weight_lines(spark, data_dir))


def current_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weight per film: the valid line with the largest ``line_no`` wins."""
    return wt.latest_weight_per_film(weights(spark, data_dir))


# Counting over credits ---------------------------------------------------------------------

def credits_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit rows per year."""
    return movies.credits_per_year(credits(spark, data_dir))


def credits_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit rows per actor; the year is never parsed."""
    return movies.credits_per_actor(credits(spark, data_dir).select("actor"))


def titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles per year."""
    return movies.titles_per_year(credits(spark, data_dir))


def busy_years(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Years with at least ``min_count`` distinct titles."""
    return movies.busy_years(credits(spark, data_dir), min_count)


def count_bad_credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of credit lines whose field count is not three."""
    return movies.count_bad_lines(credit_lines(spark, data_dir))


def read_credit_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credit line typed, with nulls for empty, missing or unparseable fields."""
    return dl.credits_lenient(credit_lines(spark, data_dir), carry=("line_no",))


def quarantine_bad_credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good credit lines, typed; see :func:`spindle.plans.jobs.quarantine_credits` for the
    job that also writes the bad lines with their reason."""
    classified = records.classify_credit_lines(credit_lines(spark, data_dir))
    return classified.filter(F.col("reason").isNull()).select("line_no", "actor", "title", "year")


def actors_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actors per film."""
    return movies.actors_per_film(credits(spark, data_dir))


def duplicate_credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank credit lines held by two or more rows."""
    return movies.duplicate_lines(credit_lines(spark, data_dir))


def cast_list_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's non-empty actor names in line order, joined by ', '."""
    return movies.cast_list_per_film(credits(spark, data_dir))


def top_actors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` actors with the most lines, counting every line under its first field."""
    return movies.top_actors(dl.credits_lenient(credit_lines(spark, data_dir), carry=()), n)


def approx_titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles per year (HyperLogLog++)."""
    return approx.approx_titles_per_year(credits(spark, data_dir))


def approx_top_actors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most credited actors of a very large dump."""
    return approx.approx_top_actors(dl.credits_lenient(credit_lines(spark, data_dir), carry=()), n)


def frequent_costars(spark: SparkSession, data_dir: str, min_films: int = 2) -> DataFrame:
    """Pairs of actors who share at least ``min_films`` films."""
    return casts.frequent_costars(credits(spark, data_dir), min_films)


def degrees_of_separation(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """How many shared films separate every actor from ``start`` (default: the one with the most films)."""
    return casts.degrees_of_separation(credits(spark, data_dir), start)


def actor_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: the first and last year credited and the number of distinct films."""
    return movies.career_span(credits(spark, data_dir))


# Weights ------------------------------------------------------------------------------------

def read_weight_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weight line typed, with nulls for empty, missing or unparseable fields."""
    return dl.weights_lenient(weight_lines(spark, data_dir), carry=("line_no",))


def latest_weight_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current weight table: one row per film, from its newest usable line."""
    usable = dl.weights_usable(weight_lines(spark, data_dir))
    return wt.latest_weight_per_film(usable).select("title", "year", "weight", "line_no")


def build_film_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One film table from both dumps, written by year, with each film's current weight and cast."""
    dest = work_dir(spark, "film_catalog")
    jobs.build_film_catalog(credit_lines(spark, data_dir), weight_lines(spark, data_dir), dest)
    return jobs.read_film_catalog(spark, dest)


def film_weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weight a film has had and the lines between which it was current."""
    return wt.weight_history(dl.weights_usable(weight_lines(spark, data_dir)))


def match_unweighted_films(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """For films without a weight, weighted films with nearly the same title."""
    return titles.match_unweighted_films(credits(spark, data_dir), weights(spark, data_dir), max_distance)


def max_weight_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest weight per year; NaN counts as absent."""
    return wt.max_weight_per_year(weights(spark, data_dir))


def top_weighted_films(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-weighted rows of the weight file."""
    return wt.top_weighted(dl.weights_lenient(weight_lines(spark, data_dir), carry=()), n)


def sort_by_year_title(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Distinct (year, title) of valid weight lines, ordered by year then title."""
    return ordering.sort_by_year_title(weights(spark, data_dir).select("year", "title"), partitions)


def sort_movies(spark: SparkSession, data_dir: str, by: str = "year") -> DataFrame:
    """(year, title) of every valid weight line, ordered by ``by``."""
    return ordering.sort_movies(weights(spark, data_dir).select("year", "title"), by)


# Joins -------------------------------------------------------------------------------------

def search_credits_with_weight(spark: SparkSession, data_dir: str, regex: str = "ghost") -> DataFrame:
    """Credits whose line matches ``regex`` (ASCII case ignored) with their film's current weight."""
    found = dl.credits(credit_lines(spark, data_dir), carry=["line"])
    return joins.search_credits_with_weight(found, current_weights(spark, data_dir), regex)


def weights_with_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weighted film with its weight (float) and sorted cast joined by ','."""
    return joins.weights_with_cast(credits(spark, data_dir), current_weights(spark, data_dir))


def _lenient_credits(spark, data_dir):
    return dl.credits_lenient(credit_lines(spark, data_dir), carry=())


def _lenient_weights(spark, data_dir):
    return dl.weights_lenient(weight_lines(spark, data_dir), carry=())


def top_weighted_credits(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-weighted rows, one output row per credit of their films."""
    return joins.top_weighted_credits(_lenient_weights(spark, data_dir), _lenient_credits(spark, data_dir), n)


def top_weighted_with_cast(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-weighted rows, each with the sorted array of its actors."""
    return joins.top_weighted_with_cast(_lenient_weights(spark, data_dir), _lenient_credits(spark, data_dir), n)


def films_without_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted films with no credit."""
    return joins.films_without_cast(weights(spark, data_dir), credits(spark, data_dir))


def credits_without_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited films with no weight, with their number of credit lines."""
    return joins.credits_without_weight(credits(spark, data_dir), weights(spark, data_dir))


def weighted_credits_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: weighted films appeared in and the sum of their current weights."""
    return joins.weighted_credits_per_actor(credits(spark, data_dir), current_weights(spark, data_dir))


# Records of several schemas ------------------------------------------------------------------

def credit_records(credits_df: DataFrame) -> DataFrame:
    """Credit records as converted to Avro ``Movie``: ``(title, actor, year)``."""
    return credits_df.select("title", "actor", "year")


def weight_records(weights_df: DataFrame) -> DataFrame:
    """Weight records as converted to Avro ``MovieWeights``: ``(title, year, weight float)``."""
    return weights_df.select("title", "year", F.col("weight").cast("float").alias("weight"))


def credits_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``Movie`` records the credit converter writes, in input order."""
    return credit_records(credits(spark, data_dir).orderBy("line_no"))


def weights_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``MovieWeights`` records the weight converter writes, in input order."""
    return weight_records(weights(spark, data_dir).orderBy("line_no"))


def merged_credit_weight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and weight records in one nullable record set ``(title, actor, year, weight)``."""
    return records.union_merged(credit_records(credits(spark, data_dir)), weight_records(weights(spark, data_dir)))


def credits_to_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file, key, value)``: every credit line keyed by its 1-based position in its file."""
    return number_within(credit_lines(spark, data_dir), "file", "line_no").select(
        "file", F.col("number").cast("int").alias("key"), F.col("line").alias("value")
    )


# Tables ---------------------------------------------------------------------------------------

def movies_partitioned_table(spark: SparkSession, data_dir: str, table: str = "movies_by_year") -> DataFrame:
    """Lay valid credits out in ``year=`` folders, register the partitioned table, return it."""
    valid = dl.credits_usable(credit_lines(spark, data_dir))
    dest = work_dir(spark, "movies_by_year")
    tables.lay_out_by_year(valid, dest)
    return tables.create_partitioned_table(spark, table, dest)


# Bloom filters --------------------------------------------------------------------------------

def film_keys(credits_df: DataFrame) -> DataFrame:
    """One ``key`` per row: the title, '_' and the year in plain decimal."""
    return credits_df.select(fl.film_key(F.col("title"), F.col("year")).alias("key"))


def build_bloom_filter(spark: SparkSession, data_dir: str, num_bits: int = 500, num_hashes: int = 3) -> DataFrame:
    """One Bloom filter over the film keys of the valid credit lines."""
    return bloom.build(film_keys(credits(spark, data_dir)), "key", num_bits, num_hashes)


def sized_bloom_filter(spark: SparkSession, data_dir: str, fpp: float = 0.01) -> DataFrame:
    """A Bloom filter of film keys sized for ``fpp`` from the exact number of distinct keys.

    The distinct keys are written once to a table below the checkpoint folder; the count that
    sizes the filter and the filter itself are both computed from that table, so the credit
    dump is parsed once.
    """
    path = work_dir(spark, "film_keys")
    film_keys(credits(spark, data_dir)).distinct().write.mode("error").parquet(path)
    keys = spark.read.parquet(path)
    n = keys.count()
    num_bits, num_hashes = optimal_size(n, fpp)
    built = bloom.build(keys, "key", num_bits, num_hashes)
    return built.select(
        F.lit(n).cast("long").alias("keys"),
        F.col("num_bits").cast("long").alias("num_bits"),
        "num_hashes",
        "words",
    )


def bloom_prefilter_credits(
    spark: SparkSession,
    data_dir: str,
    num_bits: int = 131072,
    num_hashes: int = 7,
    exact: bool = False,
) -> DataFrame:
    """Credits whose film may have a weight, found through a saved Bloom filter of weighted
    film keys; with ``exact`` the survivors are also checked against the real keys."""
    filter_path = work_dir(spark, "weighted_films_bloom")
    weighted = weights(spark, data_dir)
    save_bloom(bloom.build(film_keys(weighted), "key", num_bits, num_hashes), filter_path)
    loaded = load_bloom(spark, filter_path)
    truth = film_keys(weighted) if exact else None
    rows = credits(spark, data_dir).select("actor", "title", "year")
    return bloom.prefilter(rows, fl.film_key(F.col("title"), F.col("year")), loaded, exact_against=truth)


def sharded_bloom_prefilter_credits(spark: SparkSession, data_dir: str, fpp: float = 0.01) -> DataFrame:
    """Credits whose film may have a weight, by a filter in shards that no single machine has to hold."""
    keys = written(film_keys(weights(spark, data_dir)).distinct(), "weighted_film_keys")
    filters = written(sharded_bloom.build(keys, "key", *sharded_bloom.plan(keys.count(), fpp)), "sharded_bloom")
    rows = credits(spark, data_dir).select("actor", "title", "year")
    return sharded_bloom.probe(rows, fl.film_key(F.col("title"), F.col("year")), filters)


def save_bloom(filter_df: DataFrame, path: str, mode: str = "error") -> None:
    """Save a filter row as one Avro record."""
    avro.write_avro(filter_df.coalesce(1), path, record_name="BloomFilter", mode=mode)


def load_bloom(spark: SparkSession, path: str) -> DataFrame:
    """Load a filter saved by :func:`save_bloom`."""
    return avro.read_avro(spark, path).select(
        F.col("num_bits").cast("int").alias("num_bits"), F.col("num_hashes").cast("int").alias("num_hashes"), "words"
    )


# Counting over converted files ----------------------------------------------------------------

def credits_per_year_from_avro(spark: SparkSession, path: str) -> DataFrame:
    """``(year, count int)``: records per year over Avro credit records, schema from the files."""
    counted = movies.credits_per_year(avro.read_avro(spark, path).select("year"))
    return counted.select("year", F.col("count").cast("int").alias("count"))


def credits_per_year_from_sequence(spark: SparkSession, path: str) -> DataFrame:
    """``(year, count int)``: valid credit lines per year over the values of SequenceFiles."""
    values = sequence.read_sequence(spark, path).select(F.col("value").cast("string").alias("line"))
    counted = movies.credits_per_year(dl.credits(values))
    return counted.select("year", F.col("count").cast("int").alias("count"))


def merged_bloom_filter(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Load saved filters and OR them into one; filters of different shapes fail."""
    return bloom.merge(records.union_merged(*[load_bloom(spark, p) for p in paths]))


def table_row_count(spark: SparkSession, path: str, table: str = "movies") -> DataFrame:
    """Register ``table`` over the tab-separated credit files at ``path`` and count its rows."""
    tables.create_external_table(spark, table, path)
    return tables.table_count(spark, table)


# Reference SQL (DuckDB dialect) over the line tables registered as views under their names.
# Each constant states what the report of the same name returns; tests compare the two.

_CREDIT_FIELDS_SQL = "SELECT line_no, file, line, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM credit_lines"
_VALID_CREDITS_SQL = f"""
SELECT line_no, file, f[1] AS actor, f[2] AS title, CAST(f[3] AS INTEGER) AS year
FROM ({_CREDIT_FIELDS_SQL}) WHERE len(f) = 3"""
_LENIENT_CREDITS_SQL = """
SELECT line_no, nullif(f[1], '') AS actor, nullif(f[2], '') AS title,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS year
FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM credit_lines)"""
_VALID_WEIGHTS_SQL = """
SELECT line_no, f[1] AS title, CAST(f[2] AS INTEGER) AS year, CAST(f[3] AS DOUBLE) AS weight
FROM (SELECT line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM weight_lines) WHERE len(f) = 3"""
_LENIENT_WEIGHTS_SQL = """
SELECT line_no, nullif(f[1], '') AS title,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(f[3], '[+-]?(NaN|Infinity|([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)')
            THEN TRY_CAST(f[3] AS DOUBLE) END AS weight
FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM weight_lines)"""
_CURRENT_WEIGHTS_SQL = f"""
SELECT title, year, arg_max(weight, line_no) AS weight, max(line_no) AS line_no
FROM ({_VALID_WEIGHTS_SQL}) GROUP BY title, year"""
_TOP_WEIGHTED_SQL = f"""
SELECT title, year, weight FROM ({_LENIENT_WEIGHTS_SQL}) WHERE weight IS NOT NULL
ORDER BY weight DESC, title, year LIMIT 10"""

CREDITS_PER_YEAR_SQL = f"SELECT year, count(*) AS count FROM ({_VALID_CREDITS_SQL}) GROUP BY year"
CREDITS_PER_ACTOR_SQL = f"SELECT actor, count(*) AS count FROM ({_VALID_CREDITS_SQL}) GROUP BY actor"
TITLES_PER_YEAR_SQL = f"SELECT year, count(DISTINCT title) AS count FROM ({_VALID_CREDITS_SQL}) GROUP BY year"
BUSY_YEARS_SQL = f"SELECT * FROM ({TITLES_PER_YEAR_SQL}) WHERE count >= 5"
COUNT_BAD_CREDIT_LINES_SQL = f"SELECT count(*) FILTER (WHERE len(f) <> 3) AS bad_records FROM ({_CREDIT_FIELDS_SQL})"
READ_CREDIT_LINES_LENIENT_SQL = _LENIENT_CREDITS_SQL
QUARANTINE_GOOD_CREDIT_LINES_SQL = f"SELECT line_no, actor, title, year FROM ({_VALID_CREDITS_SQL})"
ACTORS_PER_FILM_SQL = f"SELECT title, year, count(DISTINCT actor) AS actors FROM ({_VALID_CREDITS_SQL}) GROUP BY title, year"
DUPLICATE_CREDIT_LINES_SQL = """
SELECT line, count(*) AS copies, min(line_no) AS first_line_no FROM credit_lines
WHERE line <> '' GROUP BY line HAVING count(*) >= 2"""
CAST_LIST_PER_FILM_SQL = f"""
SELECT title, year, coalesce(string_agg(actor, ', ' ORDER BY line_no) FILTER (WHERE actor <> ''), '') AS actors
FROM ({_VALID_CREDITS_SQL}) GROUP BY title, year"""
TOP_ACTORS_SQL = f"""
SELECT actor, count(*) AS count FROM ({_LENIENT_CREDITS_SQL}) WHERE actor IS NOT NULL
GROUP BY actor ORDER BY count DESC, actor LIMIT 10"""
READ_WEIGHT_LINES_LENIENT_SQL = _LENIENT_WEIGHTS_SQL
LATEST_WEIGHT_PER_FILM_SQL = _CURRENT_WEIGHTS_SQL
MAX_WEIGHT_PER_YEAR_SQL = f"""
SELECT year, max(CASE WHEN isnan(weight) THEN NULL ELSE weight END) AS max_weight
FROM ({_VALID_WEIGHTS_SQL}) GROUP BY year"""
TOP_WEIGHTED_FILMS_SQL = _TOP_WEIGHTED_SQL
SORT_BY_YEAR_TITLE_SQL = f"SELECT DISTINCT year, title FROM ({_VALID_WEIGHTS_SQL}) ORDER BY year, title"
SORT_MOVIES_SQL = f"SELECT year, title FROM ({_VALID_WEIGHTS_SQL}) ORDER BY year, title"
SEARCH_CREDITS_WITH_WEIGHT_SQL = f"""
SELECT c.actor, c.title, c.year, w.weight
FROM ({_VALID_CREDITS_SQL}) c JOIN ({_CURRENT_WEIGHTS_SQL}) w ON c.title = w.title AND c.year = w.year
WHERE c.line_no IN (SELECT line_no FROM credit_lines WHERE regexp_matches(line, '(?i)ghost'))"""
WEIGHTS_WITH_CAST_SQL = f"""
SELECT w.title, w.year, CAST(w.weight AS FLOAT) AS weight,
       coalesce(string_agg(c.actor, ',' ORDER BY c.actor) FILTER (WHERE c.actor <> ''), '') AS actor
FROM ({_CURRENT_WEIGHTS_SQL}) w LEFT JOIN ({_VALID_CREDITS_SQL}) c ON c.title = w.title AND c.year = w.year
GROUP BY w.title, w.year, w.weight"""
TOP_WEIGHTED_CREDITS_SQL = f"""
SELECT t.title, t.year, t.weight, c.actor
FROM ({_TOP_WEIGHTED_SQL}) t JOIN ({_LENIENT_CREDITS_SQL}) c ON c.title = t.title AND c.year = t.year"""
TOP_WEIGHTED_WITH_CAST_SQL = f"""
SELECT t.title, t.year, t.weight, coalesce(list_sort(list(c.actor) FILTER (WHERE c.line_no IS NOT NULL), 'ASC', 'NULLS FIRST'), []) AS actors
FROM (SELECT DISTINCT * FROM ({_TOP_WEIGHTED_SQL})) t
LEFT JOIN ({_LENIENT_CREDITS_SQL}) c ON c.title = t.title AND c.year = t.year
GROUP BY t.title, t.year, t.weight"""
FILMS_WITHOUT_CAST_SQL = f"""
SELECT DISTINCT title, year FROM ({_VALID_WEIGHTS_SQL}) w
WHERE NOT EXISTS (SELECT 1 FROM ({_VALID_CREDITS_SQL}) c WHERE c.title = w.title AND c.year = w.year)"""
CREDITS_WITHOUT_WEIGHT_SQL = f"""
SELECT title, year, count(*) AS credits FROM ({_VALID_CREDITS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({_VALID_WEIGHTS_SQL}) w WHERE c.title = w.title AND c.year = w.year)
GROUP BY title, year"""
WEIGHTED_CREDITS_PER_ACTOR_SQL = f"""
SELECT p.actor, count(*) AS films, sum(w.weight) AS total_weight
FROM (SELECT DISTINCT actor, title, year FROM ({_VALID_CREDITS_SQL})) p
JOIN ({_CURRENT_WEIGHTS_SQL}) w ON p.title = w.title AND p.year = w.year
WHERE NOT isnan(w.weight) GROUP BY p.actor"""
CREDITS_TO_AVRO_SQL = f"SELECT title, actor, year FROM ({_VALID_CREDITS_SQL})"
WEIGHTS_TO_AVRO_SQL = f"SELECT title, year, CAST(weight AS FLOAT) AS weight FROM ({_VALID_WEIGHTS_SQL})"
MERGED_CREDIT_WEIGHT_RECORDS_SQL = f"""
SELECT title, actor, year, NULL::FLOAT AS weight FROM ({_VALID_CREDITS_SQL})
UNION ALL
SELECT title, NULL AS actor, year, CAST(weight AS FLOAT) AS weight FROM ({_VALID_WEIGHTS_SQL})"""
CREDITS_TO_SEQUENCE_SQL = """
SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY line_no) AS INTEGER) AS key, line AS value
FROM credit_lines"""
MOVIES_PARTITIONED_TABLE_SQL = f"""
SELECT actor, title AS movie, year FROM (
  SELECT f[1] AS actor, f[2] AS title,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS year
  FROM ({_CREDIT_FIELDS_SQL}) WHERE len(f) = 3) WHERE year IS NOT NULL"""
MOVIES_TABLE_COUNT_SQL = "SELECT count(*) AS count FROM credit_lines"
CREDIT_COUNTS_PER_YEAR_INT_SQL = f"SELECT year, CAST(count(*) AS INTEGER) AS count FROM ({_VALID_CREDITS_SQL}) GROUP BY year"
ACTOR_CAREER_SPAN_SQL = f"""
SELECT actor, min(year) AS first_year, max(year) AS last_year, count(DISTINCT (title, year)) AS films
FROM ({_VALID_CREDITS_SQL}) GROUP BY actor"""
_CAST_SQL = f"""
SELECT DISTINCT actor, title, year FROM ({_VALID_CREDITS_SQL}) WHERE actor NOT IN ('', 'Crowd, Uncredited')"""
FREQUENT_COSTARS_SQL = f"""
WITH members AS ({_CAST_SQL})
SELECT a.actor, b.actor AS costar, count(*) AS films
FROM members a JOIN members b ON a.title = b.title AND a.year = b.year AND a.actor < b.actor
GROUP BY a.actor, b.actor HAVING count(*) >= 2"""
DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE members AS MATERIALIZED ({_CAST_SQL}),
pairs AS MATERIALIZED (
  SELECT DISTINCT a.actor, b.actor AS other FROM members a JOIN members b ON a.title = b.title AND a.year = b.year),
found(actor, distance) USING KEY (actor) AS (
  SELECT * FROM (SELECT actor, 0 FROM members GROUP BY actor ORDER BY count(*) DESC, actor LIMIT 1)
  UNION
  SELECT p.other, min(f.distance) + 1 FROM found f JOIN pairs p ON p.actor = f.actor
  WHERE p.other NOT IN (SELECT actor FROM recurring.found) GROUP BY p.other)
SELECT actor, distance FROM (SELECT DISTINCT actor FROM members) LEFT JOIN found USING (actor)"""
FILM_WEIGHT_HISTORY_SQL = f"""
SELECT title, year, weight, line_no AS from_line, lead(line_no) OVER (PARTITION BY title, year ORDER BY line_no) AS to_line
FROM (SELECT *, lag(weight) OVER (PARTITION BY title, year ORDER BY line_no) AS before FROM ({_VALID_WEIGHTS_SQL}))
WHERE before IS DISTINCT FROM weight"""
MATCH_UNWEIGHTED_FILMS_SQL = f"""
WITH weighted AS (SELECT DISTINCT title, year FROM ({_VALID_WEIGHTS_SQL})),
without AS (SELECT DISTINCT title, year FROM ({_VALID_CREDITS_SQL}) EXCEPT SELECT * FROM weighted),
codes AS (SELECT a.title, b.title AS match_title FROM (SELECT DISTINCT title FROM without) a, (SELECT DISTINCT title FROM weighted) b
  WHERE abs(length(a.title) - length(b.title)) <= 2)
SELECT a.title, a.year, b.title AS match_title, b.year AS match_year, levenshtein(a.title, b.title) AS distance
FROM codes c JOIN without a ON a.title = c.title JOIN weighted b ON b.title = c.match_title
WHERE levenshtein(a.title, b.title) <= 2"""
BUILD_FILM_CATALOG_SQL = f"""
SELECT title, year, any_value(weight) AS weight, coalesce(list(DISTINCT actor ORDER BY actor) FILTER (WHERE actor <> ''), []) AS actors
FROM (SELECT title, year, actor FROM ({_VALID_CREDITS_SQL})) FULL JOIN ({_CURRENT_WEIGHTS_SQL}) USING (title, year)
GROUP BY title, year"""
