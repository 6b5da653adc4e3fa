"""Approximate counts for very large inputs, with stated error bounds."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_titles_per_year(credits: DataFrame, log2_size: int = 14) -> DataFrame:
    """``(year, count)``: HyperLogLog estimate of distinct titles per year.

    A sketch of 2**14 buckets has a standard error of 0.8%, so estimates stay within 5% with very high
    probability; small sets are counted nearly exactly. Each task keeps one fixed-size sketch per
    year, so the shuffle is tiny whatever the input size.
    """
    return credits.groupBy("year").agg(F.hll_sketch_estimate(F.hll_sketch_agg("title", log2_size)).alias("count"))


def _frequent_items(column: str, k: int, n: int):
    """The per-task step of :func:`approx_top_actors`: a Misra-Gries summary of at most ``k``
    counters over the task's values, fed with exact counts of each Arrow batch.

    Merging two summaries adds their counters and, when more than ``k`` remain, subtracts the
    (k+1)-th largest count from all and drops those left at zero or below. Every count is then
    an underestimate by at most (rows seen) / (k + 1). Dropped values are no more frequent than that:
    the first ``n`` of them by name are added with a count of 1, so that equally frequent values
    still fill the list. The function uses only pandas and is
    shipped by value.
    """

    def per_task(batches):
        summary = pd.Series(dtype="int64")
        names: list[str] = []
        for pdf in batches:
            counts = pdf[column].value_counts()
            names = sorted({*names, *counts.index})[: k + n]
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        spare = [name for name in names if name not in summary.index][:n]
        summary = pd.concat([summary, pd.Series(1, index=spare, dtype="int64")]) if spare else summary
        if len(summary):
            yield pd.DataFrame({column: summary.index.astype(str), "count": summary.to_numpy(dtype="int64")})

    return per_task


def approx_top_actors(actors: DataFrame, n: int = 10, eps: float = 0.0005) -> DataFrame:
    """The ``n`` most credited non-null actors, ``(actor, count)`` by count descending, with
    every count at most ``eps * N`` below the exact one (N = number of non-null lines).

    Each task keeps a mergeable frequent-items summary of ``ceil(1 / eps)`` counters, so the
    shuffle carries at most that many rows per task whatever the number of distinct actors;
    summing the summaries keeps the error bound. Any actor whose count exceeds the n-th largest
    by more than ``2 * eps * N`` ranks in the top ``n``.
    """
    k = math.ceil(1 / eps)
    named = actors.filter(F.col("actor").isNotNull()).select("actor")
    partial = named.mapInPandas(_frequent_items("actor", k, n), "actor string, count bigint")
    counts = partial.groupBy("actor").agg(F.sum("count").alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("actor")).limit(n)
