"""An archive of text lines that answers regular-expression searches from the few blocks that can hold a match.

Every load adds a folder of lines, cut into numbered blocks in the order in which they came, and a folder of
three-letter pieces with the blocks that hold them, sorted by piece. A search looks up the
pieces that its pattern needs, reads the blocks that have them all, and tests their lines. Nothing
that an earlier load wrote is changed.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.regex_grams import grams, needed
from spindle.sources.fs import complete_loads

LINES = "block bigint, file string, line string, load string"
PIECES = "piece bigint, block bigint, load string"
# Bits of a line's running number within a block: 1,024 lines.
BLOCK_BITS = 10
# Bytes of a row group: small, so that a filter on the block skips most of a file.
ROW_GROUP = 1 << 20
# Blocks whose numbers a search looks at one by one, and ranges of them that it reads. A pattern found in more is searched everywhere.
MOST_BLOCKS = 20_000
MOST_RANGES = 200


def _pieces(batches):
    import pyarrow as pa

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            found = grams("\n".join(batch.column("line").slice(a, b - a).to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), blocks[a] if b > a else 0))], ["piece", "block"])


def add_lines(lines: DataFrame, archive: str) -> str:
    """Add all rows (file, line) to ``archive`` and return the name of the load; null lines count as empty.

    Its lines are searched once both folders are complete, so a stopped run leaves nothing that is found.
    """
    spark, load = lines.sparkSession, uuid.uuid4().hex
    path = f"{archive}/lines/load={load}"
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block")
    lines.select(block, "file", F.coalesce("line", F.lit("")).alias("line")).write.option("parquet.block.size", ROW_GROUP).parquet(path)
    found = spark.read.parquet(path).select("block", "line").mapInArrow(_pieces, "piece bigint, block bigint").distinct()
    found.repartitionByRange("piece", "block").sortWithinPartitions("piece", "block").write.option("parquet.block.size", ROW_GROUP).parquet(f"{archive}/pieces/load={load}")
    return load


def _holding(pieces: DataFrame, clauses: list) -> DataFrame:
    """(load, block) of the blocks that meet all ``clauses``."""

    def with_all(wanted: frozenset[int]) -> DataFrame:
        return pieces.filter(F.col("piece").isin(list(wanted))).groupBy("load", "block").count().filter(F.col("count") == len(wanted)).select("load", "block")

    each = [reduce(DataFrame.unionByName, map(with_all, set(clause))).distinct() for clause in clauses]
    return reduce(lambda a, b: a.join(b, ["load", "block"], "left_semi"), each)


def _ranges(blocks: list[tuple[str, int]]) -> list[tuple[str, int, int]]:
    """``blocks`` as at most about MOST_RANGES ranges (load, first, last), joined where the gaps are smallest."""
    blocks = sorted(blocks)
    gaps = sorted((b - a for (x, a), (y, b) in zip(blocks, blocks[1:], strict=False) if x == y), reverse=True)
    widest = gaps[MOST_RANGES] if len(gaps) > MOST_RANGES else 1
    made: list[tuple[str, int, int]] = []
    for load, block in blocks:
        if made and made[-1][0] == load and block - made[-1][2] <= widest:
            made[-1] = (load, made[-1][1], block)
        else:
            made.append((load, block, block))
    return made


def candidates(spark: SparkSession, archive: str, pattern: str) -> DataFrame | None:
    """The lines of the blocks that can hold a match of ``pattern``; None if these are too many or it asks for no letters."""
    clauses, loads = needed(pattern), complete_loads(spark, f"{archive}/pieces")
    if not clauses or not loads:
        return None
    pieces = spark.read.schema(PIECES).parquet(f"{archive}/pieces").filter(F.col("load").isin(loads))
    blocks = [tuple(r) for r in _holding(pieces, clauses).limit(MOST_BLOCKS + 1).collect()]
    if len(blocks) > MOST_BLOCKS:
        return None
    near = [(F.col("load") == load) & F.col("block").between(a, b) for load, a, b in _ranges(blocks)]
    return spark.read.schema(LINES).parquet(f"{archive}/lines").filter(reduce(lambda a, b: a | b, near, F.lit(False)))


def search(spark: SparkSession, archive: str, patterns: list[str]) -> DataFrame:
    """(pattern, file, line) for each distinct pattern and each archived line with a match of it.

    Patterns are in Java syntax and ignore the case of ASCII letters. Those that ask for no fixed letters,
    or for letters that occur nearly everywhere, are searched together in one pass over all lines.
    """
    found, everywhere = [], []
    for pattern in dict.fromkeys(patterns):
        some = candidates(spark, archive, pattern)
        if some is None:
            everywhere.append(F.when(F.col("line").rlike(f"(?i){pattern}"), F.lit(pattern)))
        else:
            found.append(some.filter(F.col("line").rlike(f"(?i){pattern}")).select(F.lit(pattern).alias("pattern"), "file", "line"))
    # The pieces are written last, so loads without them aren't complete.
    loads = complete_loads(spark, f"{archive}/pieces")
    if everywhere and loads:
        rows = spark.read.schema(LINES).parquet(f"{archive}/lines").filter(F.col("load").isin(loads))
        found.append(rows.select(F.explode(F.array_compact(F.array(*everywhere))).alias("pattern"), "file", "line"))
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], "pattern string, file string, line string"))
