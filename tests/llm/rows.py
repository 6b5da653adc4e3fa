"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def corpus(spark, texts: list[str | None], extra: str = "id"):
    """Documents 0, 1, ... with the given texts and a column whose name may clash."""
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, SCHEMA).withColumn(extra, F.lit("x"))


ODD = [None, "", " \n\t ", "one", "same words here", "same words here", "a " * 40, "x" * 5000, "é   \U0001f600 ß\x1c"]
