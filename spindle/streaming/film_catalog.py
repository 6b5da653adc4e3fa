"""A film table that follows arriving credit and weight files.

Each batch adds one folder with what it changes: for every film it touches, the new credits, names
and weight. Readers add up the folders film by film, so a batch rewrites nothing, and arrival order doesn't
matter. Rows lie in Z-order of year and title, so their Parquet statistics rule out most
of the table for a lookup by either. A batch that is run again after a stop writes a second copy of its
folder, of which readers take one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindle.operators import records as rec
from spindle.sources.fs import complete_loads

FILM = ["title", "year"]
FILMS = "title string, year int, actors array<string>, credits bigint, weight double, line_no bigint, hash bigint, load string"
TITLES = "year int, titles bigint, load string"
UNUSABLE = "table string, file string, line_no bigint, line string, reason string, load string"
ROW_GROUP = 1 << 20
# Years from here on have their own place in the order of rows; earlier ones share the first.
FIRST_YEAR = 1850


def both_tables(credit_lines: DataFrame, weight_lines: DataFrame) -> DataFrame:
    """Lines (file, line_no, line) of both inputs in one table or stream, with their ``table``."""
    columns = ["file", "line_no", "line"]
    return credit_lines.select(F.lit("credits").alias("table"), *columns).unionByName(weight_lines.select(F.lit("weights").alias("table"), *columns))


def _read(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rec.classify_credit_lines(lines.filter(F.col("table") == "credits")), rec.classify_weight_lines(lines.filter(F.col("table") == "weights"))


def changes(lines: DataFrame) -> DataFrame:
    """What ``lines`` add to each film: actors, credits, and the newest weight with its line_no."""
    credits, weights = (rows.filter("reason IS NULL") for rows in _read(lines))
    casts = credits.groupBy(*FILM).agg(F.collect_set(F.when(F.col("actor") != "", F.col("actor"))).alias("actors"), F.count("*").alias("credits"))
    newest = weights.groupBy(*FILM).agg(F.max_by("weight", "line_no").alias("weight"), F.max("line_no").alias("line_no"))
    return casts.join(newest, FILM, "full")


def merged(parts: DataFrame) -> DataFrame:
    """One row per film from the rows of several batches."""
    actors = F.array_sort(F.array_distinct(F.flatten(F.collect_list("actors"))))
    return parts.groupBy(*FILM).agg(
        F.max_by("weight", "line_no").alias("weight"), actors.alias("actors"), F.coalesce(F.sum("credits"), F.lit(0)).alias("credits"), F.max("line_no").alias("line_no")
    )


def _spot(year: Column, title_hash: Column) -> Column:
    """Eight bits of the year and of the title's hash in turns: near places share both."""
    y, t = F.greatest(F.lit(0), F.least(F.lit(255), year - FIRST_YEAR)), F.shiftrightunsigned(title_hash, 56).cast("int")
    return sum((F.shiftleft(F.shiftright(bits, i).bitwiseAND(1), 2 * i + side) for i in range(8) for side, bits in ((1, y), (0, t))), F.lit(0))


def _write_films(rows: DataFrame, path: str) -> None:
    placed = rows.withColumn("hash", F.xxhash64("title")).withColumn("spot", _spot(F.col("year"), F.col("hash")))
    ordered = placed.repartitionByRange("spot", "hash").sortWithinPartitions("spot", "hash").drop("spot")
    ordered.write.option("parquet.block.size", ROW_GROUP).parquet(path)


def _loads(spark: SparkSession, path: str) -> list[str]:
    """One complete folder for each batch below ``path``."""
    each = {name.split("-")[0]: name for name in sorted(complete_loads(spark, path))}
    return list(each.values())


def start(lines: DataFrame, catalog: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keep the film table, the unusable lines and the yearly title counts below ``catalog`` current.

    ``lines`` is a stream from :func:`both_tables`. Started again with the same folders after a
    stop, it neither loses nor recounts rows. Spark's state holds the distinct titles of each year, spread by
    film; everything else lies in files.
    """

    def add(batch: DataFrame, number: int) -> None:
        name = f"load={number}-{uuid.uuid4().hex}"
        bad = [rows.filter("reason IS NOT NULL").select("table", "file", "line_no", "line", "reason") for rows in _read(batch)]
        bad[0].unionByName(bad[1]).write.parquet(f"{catalog}/unusable/{name}")
        _write_films(changes(batch), f"{catalog}/films/{name}")

    def count(batch: DataFrame, number: int) -> None:
        batch.groupBy("year").agg(F.count("*").alias("titles")).write.parquet(f"{catalog}/titles/load={number}-{uuid.uuid4().hex}")

    credited = _read(lines)[0].filter("reason IS NULL").select(*FILM).dropDuplicates(FILM)
    queries = []
    for name, rows, write in (("films", lines, add), ("titles", credited, count)):
        writer = rows.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/{name}").foreachBatch(write)
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return queries


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    loads = _loads(spark, path)
    return spark.read.schema(schema).parquet(path).filter(F.col("load").isin(loads)) if loads else spark.createDataFrame([], schema)


def read_films(spark: SparkSession, catalog: str, year: int | None = None, title: str | None = None) -> DataFrame:
    """The current films (title, year, weight, actors, credits), all or those of a ``year`` or ``title``.

    ``weight`` is null without a usable weight line, and ``actors`` are distinct names in byte order.
    """
    parts = _table(spark, f"{catalog}/films", FILMS)
    if year is not None:
        parts = parts.filter(F.col("year") == year)
    if title is not None:
        # The hash is what the rows are ordered by.
        known = spark.range(1).select(F.xxhash64(F.lit(title))).first()[0]
        parts = parts.filter((F.col("hash") == known) & (F.col("title") == title))
    return merged(parts).select(*FILM, "weight", "actors", "credits")


def read_title_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """The number of distinct credited titles of each year (year, titles)."""
    return _table(spark, f"{catalog}/titles", TITLES).groupBy("year").agg(F.sum("titles").alias("titles"))


def read_unusable(spark: SparkSession, catalog: str) -> DataFrame:
    """Lines that were set aside: table, file, line_no, line, reason."""
    return _table(spark, f"{catalog}/unusable", UNUSABLE).drop("load")


def compact(spark: SparkSession, catalog: str, dest: str) -> None:
    """Write the films of ``catalog`` as one folder of a new catalog, for lookups after very many batches."""
    _write_films(merged(_table(spark, f"{catalog}/films", FILMS)).select("title", "year", "actors", "credits", "weight", "line_no"), f"{dest}/films/load=0-{uuid.uuid4().hex}")
