"""Bloom filter laws: no false negatives, bounded bits, independence from partitioning,
merging equals building over the union, and false-positive rates near the target."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spindle.functions.bloom import expected_fpp, num_words, optimal_size
from spindle.operators import bloom, sharded_bloom


def keys_df(spark, keys, partitions=4):
    return spark.createDataFrame([(k,) for k in keys], "key string").repartition(partitions)


def popcount(words):
    return sum(bin(w & 0xFFFFFFFFFFFFFFFF).count("1") for w in words)


KEYS = [f"Film {i}_{1990 + i % 30}" for i in range(2000)] + ["", "é_2001", "\U0001F600_1999"]


def test_no_false_negatives_and_bit_bound(spark):
    f = bloom.build(keys_df(spark, KEYS), "key", num_bits=20000, num_hashes=5)
    row = f.first()
    assert (row.num_bits, row.num_hashes, len(row.words)) == (20000, 5, 313)
    assert popcount(row.words) <= 5 * len(set(KEYS))
    kept = bloom.probe(keys_df(spark, KEYS), "key", f)
    assert kept.count() == len(KEYS)


def test_same_bits_under_any_partitioning(spark):
    a = bloom.build(keys_df(spark, KEYS, 1), "key", 4096, 3).first().words
    b = bloom.build(keys_df(spark, list(reversed(KEYS)) * 2, 7), "key", 4096, 3).first().words
    assert a == b


def test_empty_input_gives_zero_words(spark):
    f = bloom.build(spark.createDataFrame([], "key string"), "key", 500, 3).first()
    assert f.words == [0] * 8


def test_null_keys_are_ignored(spark):
    df = spark.createDataFrame([(None,), ("a",)], "key string")
    f = bloom.build(df, "key", 500, 3)
    assert popcount(f.first().words) <= 3
    assert bloom.probe(df, "key", f).collect() == [("a",)]


def test_merge_equals_union(spark):
    left, right = KEYS[:1000], KEYS[1000:]
    fl = bloom.build(keys_df(spark, left), "key", 8192, 4)
    fr = bloom.build(keys_df(spark, right), "key", 8192, 4)
    merged = bloom.merge(fl.unionByName(fr)).first()
    whole = bloom.build(keys_df(spark, KEYS), "key", 8192, 4).first()
    assert (merged.num_bits, merged.num_hashes, merged.words) == (whole.num_bits, whole.num_hashes, whole.words)


def test_merge_rejects_mixed_shapes(spark):
    a = bloom.build(keys_df(spark, KEYS[:10]), "key", 640, 3)
    b = bloom.build(keys_df(spark, KEYS[10:20]), "key", 640, 4)
    with pytest.raises(Exception, match="differ"):
        bloom.merge(a.unionByName(b)).collect()


def test_sized_filter_meets_its_false_positive_rate(spark):
    n, fpp = 5000, 0.01
    num_bits, num_hashes = optimal_size(n, fpp)
    assert num_bits == math.ceil(-n * math.log(fpp) / math.log(2) ** 2) and num_hashes == 7
    members = spark.range(n).select(F.concat(F.lit("in-"), F.col("id").cast("string")).alias("key"))
    f = bloom.build(members, "key", num_bits, num_hashes)
    outsiders = spark.range(100000).select(F.concat(F.lit("out-"), F.col("id").cast("string")).alias("key"))
    false_hits = bloom.probe(outsiders, "key", f).count()
    assert false_hits <= 1.5 * fpp * 100000
    assert bloom.probe(members, "key", f).count() == n


def test_rate_matches_theory_for_small_filters(spark):
    members = spark.range(300).select(F.col("id").cast("string").alias("key"))
    f = bloom.build(members, "key", 4096, 3)
    outsiders = spark.range(1000, 41000).select(F.col("id").cast("string").alias("key"))
    rate = bloom.probe(outsiders, "key", f).count() / 40000
    assert rate <= expected_fpp(4096, 3, 300) + 0.01


def test_optimal_size_edges():
    assert optimal_size(0, 0.01) == (64, 1)
    with pytest.raises(ValueError):
        optimal_size(10, 1.5)


def test_null_keys_are_never_members(spark):
    from spindle.functions.bloom import might_contain

    f = bloom.build(keys_df(spark, KEYS), "key", 512, 3).first()
    df = spark.createDataFrame([(None,), ("Film 1_1991",)], "key string")
    got = [r.hit for r in df.select(might_contain(F.col("key"), F.lit(f.words), 512, 3).alias("hit")).collect()]
    assert got == [False, True]


def test_oversized_filters_are_refused():
    from spindle.functions.bloom import check_size

    with pytest.raises(ValueError):
        optimal_size(400_000_000, 0.0001)
    with pytest.raises(ValueError):
        check_size(2**31, 3)


@pytest.mark.parametrize("shards", [1, 7])
def test_sharded_filter_answers_like_a_set(spark, shards):
    # One key holds a third of all rows, and some are null.
    values = [f"k{i}" for i in range(2000)] + ["hot"] * 1000 + [None] * 5
    keys = spark.createDataFrame([(v,) for v in values], "key string").repartition(6)
    _, num_bits, num_hashes = sharded_bloom.plan(2001 // shards)
    filters = sharded_bloom.build(keys, "key", shards, num_bits, num_hashes)
    assert [(r.shard, len(r.words)) for r in filters.orderBy("shard").collect()] == [(i, num_words(num_bits)) for i in range(shards)]
    rows = keys.withColumn("words", F.lit("clash")).unionByName(spark.range(20_000).select(F.concat(F.lit("other"), "id").alias("key"), F.lit("x").alias("words")))
    found = Counter(r.key for r in sharded_bloom.probe(rows, "key", filters).collect())
    assert {k: n for k, n in found.items() if not k.startswith("other")} == {v: n for v, n in Counter(values).items() if v}
    assert sum(k.startswith("other") for k in found) < 0.02 * 20_000


def test_sharded_filter_without_keys(spark):
    none = spark.createDataFrame([], "key string")
    filters = sharded_bloom.build(none, "key", 2, 100, 3)
    assert all(set(r.words) == {0} for r in filters.collect()) and filters.count() == 2
    assert sharded_bloom.probe(spark.createDataFrame([("a",)], "key string"), "key", filters).count() == 0
    with pytest.raises(ValueError, match="one shape"):
        sharded_bloom.probe(none, "key", filters.limit(0))
    assert sharded_bloom.plan(5_000_000_000)[0] == 5000
