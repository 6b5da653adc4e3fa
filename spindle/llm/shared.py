"""Intermediate tables, pairs of blocks and connected components for the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.session import work_dir


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def small_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Let this session pass rows to Python about ``size`` bytes at a time, unless it has a limit of its own.

    An executor holds several copies of a batch for each of its tasks, so batches of whole texts at Spark's default
    of 64 MB take most of a small executor's memory.
    """
    if spark.conf.get(BATCH_BYTES, "1") == "1":
        spark.conf.set(BATCH_BYTES, str(size))


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of queries that run inside are removed as soon as their query ends.

    Otherwise they stay until the driver happens to collect its garbage, and those of successive steps add up.
    """
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def once_udf(result: str) -> Callable:
    """An Arrow function of type ``result`` that runs once per row, also where later steps filter by what it returns.

    Spark would otherwise move such a filter, or that of ``explode``, before the function and call it for both,
    each time in a Python worker of its own. Twice as many workers then stay on every executor.
    """
    return lambda function: F.arrow_udf(function, result).asNondeterministic()


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder below the checkpoint folder, and read from there.

    Later steps don't compute the rows again, and they survive the loss of any executor.
    """
    small_batches(df.sparkSession)
    path = work_dir(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_cells(rows: DataFrame, by: list[str], block: int, size: str = "1") -> DataFrame:
    """``rows`` with an ``id``, dealt so that any two with equal ``by`` meet in one cell.

    A key with many rows is split into parts whose rows have a total ``size`` (an SQL expression) of
    about ``block``, and a cell holds two parts ``x`` and ``y`` or, where these are equal, one. Cells lie whole and in a row in one task; keys with
    one row have none. Adds ``cell``, ``part``, ``x`` and ``y``.
    """
    parts = rows.groupBy(*by).agg(F.count("*").alias("n"), F.sum(F.expr(size)).alias("total")).filter("n > 1").select(*by, F.ceil(F.col("total") / block).cast("int").alias("parts"))
    placed = rows.join(parts, by).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    paired = placed.withColumn("o", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns({"x": F.least("part", "o"), "y": F.greatest("part", "o")})
    return paired.withColumn("cell", F.xxhash64(*by, "x", "y")).drop("o", "parts").repartition("cell").sortWithinPartitions("cell")


def each_cell(batches: Iterable) -> Iterator:
    """The rows of each cell with two rows or more, as Arrow tables, from batches in order of ``cell``."""
    import pyarrow as pa

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        cells = rows.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b - a > 1:
                yield rows.slice(a, b - a)
        held = rows.slice(cuts[-1])
    if held is not None and held.num_rows > 1:
        yield held


def smallest_reachable(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each row the smallest id it reaches over the links ``i``-``j``."""
    least = ids.copy()
    while True:
        old = least.copy()
        np.minimum.at(least, i, old[j])
        np.minimum.at(least, j, least[i])
        if (least == old).all():
            return least


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (node, component), component the smallest node.

    ``links`` holds pairs of longs ``a`` and ``b``; nodes without a link to another node have no
    row. Each round points every neighbour of a node at the smallest one it knows, first among
    larger and then among smaller neighbours, until every node points straight at the smallest
    of its component. The number of rounds grows with the logarithm of the longest chain.
    """
    edges = stage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = stage(small.filter("a <> b").distinct(), "links")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = new
