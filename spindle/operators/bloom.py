"""Bloom filters over film keys, built and probed inside Spark.

Spark computes the two hashes of every key with its own JVM hash functions. Each task then
sets the bits of its keys in a local word array (a per-task filter, vectorised with numpy in
``mapInPandas``) and emits only its non-zero words; a grouped ``bit_or`` merges them. The final
filter is a dense array of ``ceil(num_bits / 64)`` longs whose size depends only on
``num_bits``. Probing ships that array to every task and tests whole Arrow batches at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.functions import bloom as bf

FILTER_SCHEMA = "num_bits int, num_hashes int, words array<bigint>"
# Largest filter, in bytes, that is shipped to every task for probing.
MAX_PROBE_BYTES = 256 * 1024 * 1024


def _partial_filters(num_bits: int, num_hashes: int):
    """The per-task step of :func:`build`: OR the bits of a task's keys into local words.

    The returned function uses only numpy and pandas and is shipped by value, so executors do
    not need this package installed.
    """
    n_words = (num_bits + 63) // 64

    def per_task(batches):
        words = np.zeros(n_words, dtype=np.uint64)
        steps = np.arange(num_hashes, dtype=np.int64)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            a = pdf["a"].to_numpy(np.int64)
            b = pdf["b"].to_numpy(np.int64)
            # (a + i * b) mod num_bits; a and b are already reduced modulo num_bits.
            pos = ((a[:, None] + steps[None, :] * b[:, None]) % np.int64(num_bits)).ravel()
            np.bitwise_or.at(words, pos >> 6, np.left_shift(np.uint64(1), (pos & 63).astype(np.uint64)))
        nz = np.nonzero(words)[0]
        if len(nz):
            yield pd.DataFrame({"w": nz.astype(np.int32), "bits": words[nz].view(np.int64)})

    return per_task


def build(keys: DataFrame, key: str | Column, num_bits: int = 500, num_hashes: int = 3) -> DataFrame:
    """One row ``(num_bits, num_hashes, words)``: the filter of the non-null ``key`` values.

    The result does not depend on partitioning or row order; empty input gives zero words.
    """
    bf.check_size(num_bits, num_hashes)
    k = F.col(key) if isinstance(key, str) else key
    hashes = keys.select(k.alias("_key")).filter(F.col("_key").isNotNull()).select(
        bf.hash_a(F.col("_key"), num_bits).alias("a"), bf.hash_b(F.col("_key"), num_bits).alias("b")
    )
    partial = hashes.mapInPandas(_partial_filters(num_bits, num_hashes), "w int, bits bigint")
    return dense(partial, num_bits, num_hashes)


def dense(words: DataFrame, num_bits: int, num_hashes: int) -> DataFrame:
    """OR sparse ``(w, bits)`` rows into the dense filter row; words without a row are zero."""
    zeros = words.sparkSession.range(bf.num_words(num_bits)).select(F.col("id").cast("int").alias("w"), F.lit(0).cast("long").alias("bits"))
    each = words.unionByName(zeros).groupBy("w").agg(F.bit_or("bits").alias("bits"))
    gathered = each.agg(F.array_sort(F.collect_list(F.struct("w", "bits"))).alias("ws"))
    return gathered.select(
        F.lit(num_bits).cast("int").alias("num_bits"),
        F.lit(num_hashes).cast("int").alias("num_hashes"),
        F.transform("ws", lambda x: x["bits"]).alias("words"),
    )


def merge(filters: DataFrame) -> DataFrame:
    """OR together filter rows that share ``num_bits`` and ``num_hashes``; mixed shapes fail.

    Words are OR-ed position by position through a grouped ``bit_or``; the shape check rides
    along in the same aggregation.
    """
    exploded = filters.select(
        F.col("num_bits").cast("int").alias("nb"),
        F.col("num_hashes").cast("int").alias("nh"),
        F.posexplode("words").alias("w", "bits"),
    )
    per_word = exploded.groupBy("w").agg(
        F.bit_or("bits").alias("bits"),
        F.min("nb").alias("nb_lo"), F.max("nb").alias("nb_hi"),
        F.min("nh").alias("nh_lo"), F.max("nh").alias("nh_hi"),
    )
    folded = per_word.agg(
        F.array_sort(F.collect_list(F.struct("w", "bits"))).alias("ws"),
        F.min("nb_lo").alias("nb_lo"), F.max("nb_hi").alias("nb_hi"),
        F.min("nh_lo").alias("nh_lo"), F.max("nh_hi").alias("nh_hi"),
    )
    same = (F.col("nb_lo") == F.col("nb_hi")) & (F.col("nh_lo") == F.col("nh_hi"))
    fail = F.raise_error(F.lit("Bloom filters differ in num_bits or num_hashes"))
    return folded.select(
        F.when(same, F.col("nb_lo")).otherwise(fail).cast("int").alias("num_bits"),
        F.when(same, F.col("nh_lo")).otherwise(fail).cast("int").alias("num_hashes"),
        F.transform("ws", lambda x: x["bits"]).alias("words"),
    )


def probe(rows: DataFrame, key: str | Column, bloom: DataFrame, max_bytes: int = MAX_PROBE_BYTES) -> DataFrame:
    """Rows of ``rows`` whose ``key`` may be in the single-row filter ``bloom``.

    The filter row is read once and shipped to every task as a broadcast value; its size is
    ``num_bits / 8`` bytes and is checked against ``max_bytes``. Rows are filtered in place,
    without a join or a shuffle: Spark computes the key hashes, and a vectorised pandas UDF
    tests the bits of a whole Arrow batch at a time.
    """
    row = bloom.select("num_bits", "num_hashes", "words").first()
    if row is None:
        raise ValueError("the Bloom filter table is empty")
    num_bits, num_hashes = int(row["num_bits"]), int(row["num_hashes"])
    if bf.num_words(num_bits) * 8 > max_bytes:
        raise ValueError(f"a filter of {num_bits} bits exceeds the probe limit of {max_bytes} bytes")
    words = rows.sparkSession.sparkContext.broadcast(np.asarray(row["words"], dtype=np.int64).view(np.uint64))

    steps = np.arange(num_hashes, dtype=np.int64)

    @F.pandas_udf("boolean")
    def may_contain(a: pd.Series, b: pd.Series) -> pd.Series:
        w = words.value
        av, bv = a.to_numpy(np.int64), b.to_numpy(np.int64)
        pos = (av[:, None] + steps[None, :] * bv[:, None]) % np.int64(num_bits)
        bits = (w[pos >> 6] >> (pos & 63).astype(np.uint64)) & np.uint64(1)
        return pd.Series(bits.all(axis=1))

    k = F.col(key) if isinstance(key, str) else key
    hashed = rows.withColumn("_bloom_a", bf.hash_a(k, num_bits)).withColumn("_bloom_b", bf.hash_b(k, num_bits))
    hit = F.when(F.col("_bloom_a").isNull(), F.lit(False)).otherwise(may_contain("_bloom_a", "_bloom_b"))
    return hashed.filter(hit).drop("_bloom_a", "_bloom_b")


def prefilter(rows: DataFrame, key: str | Column, bloom: DataFrame, exact_against: DataFrame | None = None) -> DataFrame:
    """Approximate semi-join: rows whose ``key`` may be in ``bloom``.

    With ``exact_against`` (a one-column DataFrame of the true keys) the survivors are also
    semi-joined against it, so the result is exact; the filter has then already removed most
    non-members before that shuffle.
    """
    kept = probe(rows, key, bloom)
    if exact_against is None:
        return kept
    k = F.col(key) if isinstance(key, str) else key
    truth = exact_against.select(exact_against.columns[0]).withColumnRenamed(exact_against.columns[0], "_bloom_key").distinct()
    return kept.withColumn("_bloom_key", k).join(truth, "_bloom_key", "left_semi").drop("_bloom_key")
