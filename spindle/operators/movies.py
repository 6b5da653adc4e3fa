"""Counting and grouping over film credits ``(actor, title, year)``.

Aggregations rely on Spark's partial (map-side) aggregation, so a hot key such as a
placeholder actor or a busy year is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions import fields as fl

FILM = ["title", "year"]


def count_bad_lines(lines: DataFrame, expected_fields: int = 3) -> DataFrame:
    """One row ``bad_records``: lines whose field count (after dropping trailing empty fields)
    is not ``expected_fields``; blank lines count as bad. Empty input gives 0."""
    n = F.size(fl.strict_fields(F.col("line")))
    return lines.agg(F.count_if(n != expected_fields).alias("bad_records"))


def credits_per_year(credits: DataFrame) -> DataFrame:
    """``(year, count)``: credit rows per year (rows, not films; repeats count)."""
    return credits.groupBy("year").agg(F.count(F.lit(1)).alias("count"))


def credits_per_actor(credits: DataFrame) -> DataFrame:
    """``(actor, count)``: credit rows per actor, byte-exact names, the empty name included."""
    return credits.groupBy("actor").agg(F.count(F.lit(1)).alias("count"))


def titles_per_year(credits: DataFrame) -> DataFrame:
    """``(year, count)``: exact number of distinct titles per year.

    Spark expands the distinct count into an aggregation on (year, title) followed by one on
    year, so a busy year is spread over many tasks by title first.
    """
    return credits.groupBy("year").agg(F.count_distinct("title").alias("count"))


def busy_years(credits: DataFrame, min_count: int = 5) -> DataFrame:
    """Years with at least ``min_count`` distinct titles (a filter on groups, not a row cap)."""
    return titles_per_year(credits).filter(F.col("count") >= min_count)


def actors_per_film(credits: DataFrame) -> DataFrame:
    """``(title, year, actors)``: distinct actor names per film."""
    return credits.groupBy(*FILM).agg(F.count_distinct("actor").alias("actors"))


def career_span(credits: DataFrame) -> DataFrame:
    """``(actor, first_year, last_year, films)``: the years of an actor's first and last credit
    and the number of distinct films credited.

    The distinct film count is expanded into a shuffle on (actor, title, year) first, so an
    actor credited in a large share of all films is spread over many tasks.
    """
    return credits.groupBy("actor").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("title", "year").alias("films"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """``(line, copies, first_line_no)`` for each non-blank line text held by two or more rows."""
    return (
        lines.filter(F.col("line") != "")
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .filter(F.col("copies") >= 2)
    )


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def group_concat(df: DataFrame, keys, value: str, sep: str = ", ", order_by: str | None = None, skip_empty: bool = True) -> DataFrame:
    """Join each group's ``value`` strings with ``sep``.

    Values are ordered by ``order_by`` when given, else by the value itself; repeats are kept;
    null values, and empty ones when ``skip_empty``, are left out, and a group with none gives
    ''. The result column is named after ``value``. Each task keeps partial lists that are
    merged and ordered once per group.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = f"CASE WHEN `{value}` <> '' THEN `{value}` END" if skip_empty else f"`{value}`"
    order = order_by or value
    joined = F.expr(f"listagg({kept}, {_sql_string(sep)}) WITHIN GROUP (ORDER BY `{order}`)")
    return df.groupBy(*keys).agg(F.coalesce(joined, F.lit("")).alias(value))


def cast_list_per_film(credits: DataFrame) -> DataFrame:
    """``(title, year, actors)``: the non-empty actor names of each film in line order,
    repeats kept, joined by ', '. Needs a ``line_no`` column."""
    out = group_concat(credits, FILM, "actor", sep=", ", order_by="line_no")
    return out.withColumnRenamed("actor", "actors")


def top_actors(lenient_credits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` actors with the most lines, by count descending then name.

    Every line counts under its first field; a null actor counts 0, so it never ranks.
    """
    counts = lenient_credits.groupBy("actor").agg(F.count("actor").alias("count"))
    counts = counts.filter(F.col("actor").isNotNull())
    return counts.orderBy(F.desc("count"), F.asc("actor")).limit(n)
