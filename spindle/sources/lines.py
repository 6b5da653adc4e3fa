"""Line sources: folders of text files and Parquet line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def base_name(metadata_file_name) -> F.Column:
    """Decode the URL-encoded file name Spark reports ('a%20b.txt' -> 'a b.txt')."""
    return F.url_decode(F.replace(metadata_file_name, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row ``(file, line)`` per line of the files under ``path``; blank lines are kept.

    ``file`` is the base name of the file holding the line. Splits of large files are read in
    parallel; no row passes through Python. With ``recursive`` files in sub-folders are read
    too.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    df = reader.text(path)
    return df.select(base_name(F.col("_metadata.file_name")).alias("file"), F.col("value").alias("line"))


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_lines`, with ``position``: a struct that orders lines by file and offset.

    Within a file, a later line has a larger position; positions of different files compare by
    file name. It stands in for a line number when the input has none.
    """
    df = spark.read.text(path)
    return df.select(
        base_name(F.col("_metadata.file_name")).alias("file"),
        F.col("value").alias("line"),
        F.struct(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("position"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_fixed_width(spark: SparkSession, path: str, layout: dict, min_length: int | None = None) -> DataFrame:
    """Read fixed-width records: ``layout`` maps a column name to ``(first position, width)``
    (1-based) or to ``(first position, width, type)``.

    With ``min_length`` a shorter record fails the job. A typed field that does not parse is
    null.
    """
    line = F.col("value")
    df = spark.read.text(path)
    if min_length is not None:
        df = df.filter(
            F.when(F.length(line) >= min_length, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"record shorter than {min_length} characters: "), line))
            )
        )
    cols = []
    for name, spec in layout.items():
        col = F.substring(line, spec[0], spec[1])
        if len(spec) > 2 and spec[2] != "string":
            col = col.try_cast(spec[2])
        cols.append(col.alias(name))
    return df.select(*cols)


WEATHER_LAYOUT = {"year": (16, 4), "temperature": (88, 5, "int"), "quality": (93, 1)}


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """``(year, temperature, quality)`` of the weather records under ``path``."""
    return read_fixed_width(spark, path, WEATHER_LAYOUT, min_length=93)
