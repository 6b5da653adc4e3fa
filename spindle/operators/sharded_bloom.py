"""Bloom filters of any size, kept as one row per shard.

A hash of the key picks its shard, and each shard is a filter of its own, in the shape that
:mod:`spindle.operators.bloom` uses for a whole one. Building merges the words of all shards in Spark.
Probing sends rows to the task that holds their shard, one filter in memory at a time, so neither
the driver nor a broadcast ever holds the filter.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.functions import bloom as bf

# Tasks that share the rows of one shard, so that a very frequent key doesn't keep a single one busy.
SPREAD = 16
# Keys of one shard: its filter takes about a megabyte at a false-positive rate of 1%.
SHARD_KEYS = 1_000_000


def _hashes(key: Column, shards: int, num_bits: int) -> dict[str, Column]:
    return {"_shard": F.pmod(F.xxhash64(F.lit("shard"), key), F.lit(shards)).cast("int"), "_a": bf.hash_a(key, num_bits), "_b": bf.hash_b(key, num_bits)}


def _places(batch, num_bits: int, num_hashes: int) -> np.ndarray:
    """The bit positions (row, hash) of the keys of an Arrow batch within their shards."""
    a, b = (batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("_a", "_b"))
    return (a[:, None] + np.arange(num_hashes) * b[:, None]) % num_bits


def plan(keys: int, fpp: float = 0.01) -> tuple[int, int, int]:
    """(shards, num_bits, num_hashes) for so many distinct keys; the bits are those of one shard."""
    shards = max(1, math.ceil(keys / SHARD_KEYS))
    # Shards differ in size by chance; four deviations more make all of them keep the rate.
    each = math.ceil(keys / shards + 4 * math.sqrt(keys / shards))
    return (shards, *bf.optimal_size(each, fpp))


def build(keys: DataFrame, key: str | Column, shards: int, num_bits: int, num_hashes: int) -> DataFrame:
    """One row (shard, num_bits, num_hashes, words) per shard: the filter of the non-null ``key`` values.

    Repeated keys change nothing, and neither do order and partitioning. Without keys all words are zero.
    """
    bf.check_size(num_bits, num_hashes)
    size = bf.num_words(num_bits)

    def words_of(batches):
        import pyarrow as pa

        for batch in batches:
            at = _places(batch, num_bits, num_hashes).ravel()
            place = np.repeat(batch.column("_shard").to_numpy().astype(np.int64), num_hashes) * size + (at >> 6)
            order = np.argsort(place, kind="stable")
            found, first = np.unique(place[order], return_index=True)
            bits = np.left_shift(np.uint64(1), (at[order] & 63).astype(np.uint64))
            merged = np.bitwise_or.reduceat(bits, first) if len(first) else bits
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(merged.view(np.int64))], ["place", "bits"])

    given = F.col(key) if isinstance(key, str) else key
    hashed = keys.select(given.alias("_key")).filter("_key IS NOT NULL").select(*(c.alias(n) for n, c in _hashes(F.col("_key"), shards, num_bits).items()))
    zeros = keys.sparkSession.range(shards * size).select(F.col("id").alias("place"), F.lit(0).cast("long").alias("bits"))
    merged = hashed.mapInArrow(words_of, "place bigint, bits bigint").unionByName(zeros).groupBy("place").agg(F.bit_or("bits").alias("bits"))
    shard = F.expr(f"place div {size}").cast("int").alias("shard")
    rows = merged.groupBy(shard).agg(F.array_sort(F.collect_list(F.struct("place", "bits"))).getField("bits").alias("words"))
    return rows.select("shard", F.lit(num_bits).alias("num_bits"), F.lit(num_hashes).alias("num_hashes"), "words")


def probe(rows: DataFrame, key: str | Column, filters: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``key`` may be in the filter that :func:`build` made; null keys are in none."""
    shape = filters.select("num_bits", "num_hashes").distinct().collect()
    if len(shape) != 1:
        raise ValueError("the shards of a filter must have one shape, and there must be at least one")
    num_bits, num_hashes = shape[0]
    count = filters.agg(F.max("shard")).first()[0] + 1
    given = F.col(key) if isinstance(key, str) else key
    tested = rows.select(F.struct("*").alias("_row"), given.alias("_key")).filter("_key IS NOT NULL")
    tested = tested.select("_row", *(c.alias(n) for n, c in _hashes(F.col("_key"), count, num_bits).items()), (F.spark_partition_id() % SPREAD).alias("_part"))
    held = filters.select(F.col("shard").alias("_shard"), F.col("words").alias("_words"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    # Within a task the filter of a shard comes right before the rows that need it.
    both = tested.unionByName(held, allowMissingColumns=True).repartition("_shard", "_part").sortWithinPartitions("_shard", F.col("_words").isNull())

    def test(batches):
        import pyarrow as pa

        shard = words = None
        for batch in batches:
            shards = batch.column("_shard").to_numpy()
            keep = np.zeros(batch.num_rows, bool)
            cuts = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(a, b - a)
                while part.num_rows and part.column("_words")[0].is_valid:
                    shard, words = shards[a], part.column("_words")[0].values.to_numpy().view(np.uint64)
                    part, a = part.slice(1), a + 1
                if part.num_rows and shard == shards[a]:
                    at = _places(part, num_bits, num_hashes)
                    keep[a:b] = (words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).all(1)
            yield batch.filter(pa.array(keep)).select(["_row"])

    schema = both.select("_row").schema
    return both.mapInArrow(test, schema).select("_row.*")
