"""Ranking files from the word index: made-up lines, added at once or in several loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from spindle.sources import word_index

ROWS = [("a", "Sort the DATA, sort"), ("a", "data1 café"), ("b", "data"), ("b", None), ("c", "... !"), ("d", "data data data data and much more text"), ("d", "data"), ("b", "data")]
QUERIES = ["data", "sort data", "CAFé", "sort data", "missing", "!"]


def test_index_gives_the_same_ranks_in_one_load_or_several(spark, tmp_dir):
    table = spark.createDataFrame(ROWS, "file string, line string").withColumn("word", F.lit("clash"))
    assert word_index.rank_files(spark, f"{tmp_dir}/one", QUERIES).count() == 0
    word_index.add_files(table, f"{tmp_dir}/one")
    for i in range(0, len(ROWS), 2):
        word_index.add_files(spark.createDataFrame(ROWS[i : i + 2], "file string, line string"), f"{tmp_dir}/many")
    word_index.add_files(table.limit(0), f"{tmp_dir}/many")
    one, many = (sorted((r.query, r.rank, r.file, round(r.score, 9)) for r in word_index.rank_files(spark, f"{tmp_dir}/{name}", QUERIES, 2).collect()) for name in ("one", "many"))
    assert one == many
    assert [(q, rank, file) for q, rank, file, _ in one] == [("CAFé", 1, "a"), ("data", 1, "b"), ("data", 2, "d"), ("sort data", 1, "a"), ("sort data", 2, "b")]
