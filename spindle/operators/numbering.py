"""Dense 1-based numbering of rows within a group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20
NULL_CHUNK = -(2**63)


def number_within(df: DataFrame, group: str, order: str, chunk: int | Column = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``number``: the 1-based rank of each row within its ``group`` by ``order``.

    ``order`` must be an integer that is unique within a group. Rows are cut into chunks of
    ``chunk`` consecutive ``order`` values; each chunk is numbered on its own (at most
    ``chunk`` rows per window task, so a huge group is spread over many tasks), and a small
    table of chunk sizes gives every chunk the count of rows before it. The big side is
    shuffled once, on (group, chunk), and the offset join reuses that partitioning.

    ``chunk`` may instead be a column that orders the chunks of a group, such as the start
    offset of the file split a line was read from; ``order`` then only has to increase within
    a chunk.
    """
    raw = chunk if isinstance(chunk, Column) else F.expr(f"`{order}` div {int(chunk)}")
    # Rows with a null order take the smallest chunk (numbered first); the group goes into a
    # struct, which compares equal even when the group is null, so every row is kept.
    with_chunk = df.withColumn("_chunk", F.coalesce(raw.cast("long"), F.lit(NULL_CHUNK))).withColumn("_gk", F.struct(F.col(group).alias("g")))
    sizes = with_chunk.groupBy("_gk", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_gk").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_gk", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = Window.partitionBy("_gk", "_chunk").orderBy(order)
    numbered = with_chunk.withColumn("_local", F.row_number().over(local))
    return (
        numbered.join(offsets, ["_gk", "_chunk"], "inner")
        .withColumn("number", F.col("_before") + F.col("_local"))
        .drop("_gk", "_chunk", "_local", "_before")
    )
