"""Searches of the line archive against a search through all lines."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from spindle.sources import line_archive


PATTERNS = ["mapreduce", "café|naïve", "(data|file)s? (node|disk)", "[^ ]{12}", "", "ab+cde", "x(foo|bar){2}y", "(?:abc)?def", "a{0}bcd", r"\bword\b", r"tab\there", "(foo.*bar|bazz)", "(?<=abc)def", r"\x41bc", "(?i)ABC", r"\Qa.b\E", "^$", r"a\.bcd", "[a-c]def[xyz]+ghi", "É", "abc{2,}d", "(ab|c)*def", "(ab|c)+def"]


parts = st.sampled_from(["a", "b", "cd", "abc", "(ab|cd)", "(a|bc|)", "[ab]", ".", "a?", "b*", "c+", "(ab)+", "(abc|d){2}", "b{0,2}", "^", "$", r"\.", "(?:a(b|cd)?)", "|", r"\w"])


def by_hand(rows, patterns) -> list:
    flags = re.IGNORECASE | re.ASCII
    return sorted((p, file, line or "") for p in dict.fromkeys(patterns) for file, line in rows if re.search(p, line or "", flags))


@pytest.mark.parametrize("most", [20_000, 3])
def test_search_equals_a_search_through_all_lines(spark, tmp_dir, monkeypatch, most):
    monkeypatch.setattr(line_archive, "BLOCK_BITS", 2)
    monkeypatch.setattr(line_archive, "MOST_BLOCKS", most)
    monkeypatch.setattr(line_archive, "MOST_RANGES", 2)
    rng = random.Random(3)
    words = ["data", "node", "FILES", "disk", "café", "CAFÉ", "naïve", "MapReduce", "x", "a\tb", "\U0001f600", "abcdefghijklm"]
    rows = [(f"f{i % 7}", " ".join(rng.choices(words, k=rng.randint(0, 6)))) for i in range(300)] + [("g", None), ("g", ""), ("f1", "rare word"), ("f1", "rare word")]
    table = spark.createDataFrame(rows, "file string, line string").withColumn("block", F.lit("clash")).repartition(3)
    patterns = ["mapreduce", "café|naïve", "(data|file)s? (node|disk)", "[^ ]{12}", "", "rare", "rare", "nowhere"]
    assert line_archive.search(spark, f"{tmp_dir}/a", patterns).count() == 0
    line_archive.add_lines(table.filter("file <> 'f1'"), f"{tmp_dir}/a")
    line_archive.add_lines(table.filter("file = 'f1'"), f"{tmp_dir}/a")
    line_archive.add_lines(table.limit(0), f"{tmp_dir}/a")
    found = sorted(tuple(r) for r in line_archive.search(spark, f"{tmp_dir}/a", patterns).collect())
    assert found == by_hand(rows, patterns)


def test_a_rare_word_reads_a_small_part(spark, tmp_dir):
    lines = spark.range(0, 200_000, 1, 4).select(F.lit("f").alias("file"), F.when(F.col("id") == 77_777, "the needle").otherwise(F.concat(F.lit("hay "), F.sha2(F.col("id").cast("string"), 256))).alias("line"))
    line_archive.add_lines(lines, f"{tmp_dir}/a")
    some = line_archive.candidates(spark, f"{tmp_dir}/a", "needle")
    assert 0 < some.count() <= 1024
    assert line_archive.search(spark, f"{tmp_dir}/a", ["NEEDLE"]).first().line == "the needle"
