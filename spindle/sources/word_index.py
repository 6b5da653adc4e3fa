"""A word index of text files that ranks them for queries, and grows by adding files.

Every load adds two tables: how often each word occurs in each file, sorted by word, and how many words
each file has. Nothing that an earlier load wrote is changed or read. A query reads the rows of its own
words only, and adds up what the loads hold of a file that came in several parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.sources.fs import complete_loads

WORDS = "word string, file string, n bigint, load string"
FILES = "file string, words bigint, load string"
ROW_GROUP = 8 << 20
# How soon further occurrences of a word count less, and how much longer files count less.
SATURATION, LENGTH = 1.2, 0.75


def words_of(text: Column) -> Column:
    """Runs of Unicode letters, combining marks and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)


def add_files(lines: DataFrame, index: str) -> str:
    """Add all rows (file, line) to ``index`` and return the name of the load; null lines have no words.

    A stopped run leaves nothing that is found.
    """
    load = uuid.uuid4().hex
    read = lines.select("file", F.coalesce(words_of(F.col("line")), F.array().cast("array<string>")).alias("words"))
    counts = read.select("file", F.explode("words").alias("word")).groupBy("word", "file").agg(F.count("*").alias("n"))
    placed = counts.repartitionByRange("word", "file").sortWithinPartitions("word", "file")
    placed.write.option("parquet.block.size", ROW_GROUP).parquet(f"{index}/words/load={load}")
    read.groupBy("file").agg(F.sum(F.size("words")).alias("words")).write.parquet(f"{index}/files/load={load}")
    return load


def rank_files(spark: SparkSession, index: str, queries: Iterable[str], n: int = 10) -> DataFrame:
    """The ``n`` best files for each distinct query: query, rank, file, score.

    A file's score adds up, over the words of the query, how rare the word is among all files times how
    often the file has it, for its length (the BM25 formula). Files without any of the words are left out. Scores are compared to six
    decimals, and ties go to the first file name in byte order.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word"))
    # The files are written last, so loads without them aren't complete.
    loads = F.col("load").isin(complete_loads(spark, f"{index}/files"))
    if not complete_loads(spark, f"{index}/files"):
        return spark.createDataFrame([], "query string, rank int, file string, score double")
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    found = spark.read.schema(WORDS).parquet(f"{index}/words").filter(loads & F.col("word").isin(wanted))
    found = found.groupBy("word", "file").agg(F.sum("n").alias("n"))
    files = spark.read.schema(FILES).parquet(f"{index}/files").filter(loads).groupBy("file").agg(F.sum("words").alias("words"))
    total, mean = files.agg(F.count("*"), F.avg("words")).first()
    spread = found.groupBy("word").agg(F.count("*").alias("files"))
    rare = F.log(1 + (total - F.col("files") + 0.5) / (F.col("files") + 0.5))
    held = SATURATION * (1 - LENGTH + LENGTH * F.col("words") / F.lit(mean or 1.0))
    part = rare * (SATURATION + 1) * F.col("n") / (F.col("n") + held)
    scored = found.join(spread, "word").join(files, "file").select("word", "file", part.alias("part"))
    # The queries are the caller's own list.
    scored = scored.join(F.broadcast(asked), "word").groupBy("query", "file").agg(F.sum("part").alias("score"))
    order = Window.partitionBy("query").orderBy(F.round("score", 6).desc(), "file")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select("query", "rank", "file", "score")
