"""External catalog tables over tab-separated files left in place.

Spark's CSV reader skips blank lines and turns empty fields into null, which would lose lines
of a credit dump. So a table is declared in two parts: an external ``text`` table
``<name>_lines`` with one row per line of the files, and a view ``<name>`` that splits each
line into typed columns. Both are listed by ``SHOW TABLES``. ``DROP VIEW <name>`` and ``DROP TABLE
<name>_lines`` remove them and leave the files.

Both parts carry a mark in their properties. Declaring a table again, over the same files or others,
replaces marked parts only; any other table or view of these names is an error and stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions import fields as fl

MOVIE_COLUMNS = (("actor", "string"), ("movie", "string"), ("year", "int"))
MARK = "spindle.declared"


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def _typed_view_sql(name: str, source: str, columns, partition: str | None = None, keep_empty: bool = False) -> str:
    parts = []
    for i, (col, dtype) in enumerate(columns):
        if col == partition:
            continue
        raw = f"get(split(value, '\\t', -1), {i})"
        if not (keep_empty and dtype == "string"):
            raw = f"nullif({raw}, '')"
        if dtype == "int":
            raw = f"CASE WHEN {raw} RLIKE '{fl.INT_PATTERN.replace(chr(92), chr(92) * 2)}' THEN try_cast({raw} AS INT) END"
        elif dtype != "string":
            raw = f"try_cast({raw} AS {dtype})"
        parts.append(f"{raw} AS `{col}`")
    if partition:
        parts.append(f"`{partition}`")
    return f"CREATE VIEW `{name}` TBLPROPERTIES ('{MARK}' = 'true') AS SELECT {', '.join(parts)} FROM `{source}`"


def _release(spark: SparkSession, name: str) -> str:
    """Drop the earlier declaration of ``name`` and return the name of its line table."""
    raw = f"{name}_lines"
    there = [part for part in (name, raw) if spark.catalog.tableExists(part)]
    for part in there:
        if MARK not in {r.key for r in spark.sql(f"SHOW TBLPROPERTIES `{part}`").collect()}:
            raise ValueError(f"{part} exists and was not declared by this library; choose another name")
    for part in there:
        spark.sql(f"DROP {'VIEW' if part == name else 'TABLE'} `{part}`")
    return raw


def create_external_table(spark: SparkSession, name: str, path: str, columns=MOVIE_COLUMNS) -> DataFrame:
    """Declare ``name`` over the tab-separated files at ``path`` without copying them.

    Every line is a row; missing, empty or unparseable fields read as null.
    """
    raw = _release(spark, name)
    spark.sql(f"CREATE TABLE `{raw}` (value STRING) USING text LOCATION '{_quote(path)}' TBLPROPERTIES ('{MARK}' = 'true')")
    spark.sql(_typed_view_sql(name, raw, columns))
    return spark.table(name)


def lay_out_by_year(credits: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``actor<TAB>title`` lines under one ``year=YYYY`` folder per year.

    Rows are range-partitioned on (year, title) first, so a busy year is written by several
    tasks and each task writes only a few year folders.
    """
    lines = credits.select(F.concat_ws("\t", "actor", "title").alias("value"), "year", "title")
    (
        lines.repartitionByRange("year", "title")
        .select("value", "year")
        .write.mode(mode)
        .partitionBy("year")
        .text(path)
    )


def create_partitioned_table(spark: SparkSession, name: str, path: str, partition: str = "year") -> DataFrame:
    """Declare ``name`` over a ``year=`` folder layout and register every partition folder.

    A filter on the year reads only the matching folders.
    """
    raw = _release(spark, name)
    spark.sql(
        f"CREATE TABLE `{raw}` (value STRING, `{partition}` INT) USING text "
        f"PARTITIONED BY (`{partition}`) LOCATION '{_quote(path)}' TBLPROPERTIES ('{MARK}' = 'true')"
    )
    spark.catalog.recoverPartitions(raw)
    cols = (("actor", "string"), ("movie", "string"), (partition, "int"))
    # Laid-out files hold only valid credits, so empty names stay empty rather than null.
    spark.sql(_typed_view_sql(name, raw, cols, partition=partition, keep_empty=True))
    return spark.table(name)


def table_count(spark: SparkSession, name: str) -> DataFrame:
    """One row ``count``: the number of rows of table ``name``."""
    return spark.table(name).agg(F.count(F.lit(1)).alias("count"))


def save_bucketed(df: DataFrame, name: str, keys, buckets: int, path: str | None = None) -> DataFrame:
    """Save ``df`` as catalog table ``name`` bucketed and sorted by ``keys``.

    Two tables bucketed the same way on the join keys are joined, and grouped by those keys,
    without a shuffle. With ``path`` the files live at that location (an external table).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    writer = df.write.mode("error").format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
