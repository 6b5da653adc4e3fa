"""Operators over film weights ``(title, year, weight)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILM = ["title", "year"]


def latest_weight_per_film(weights: DataFrame, order: str = "line_no") -> DataFrame:
    """One row per film: the weight on its line with the largest ``order`` value.

    ``max_by`` is combined per task before the shuffle, so a film with many corrections costs
    one row per task; with a numeric ``order`` both aggregates have fixed-width buffers and
    run as a hash aggregation. Returns ``title, year, weight`` and the winning ``order``.
    """
    return weights.groupBy(*FILM).agg(
        F.max_by("weight", order).alias("weight"),
        F.max(order).alias(order),
    )


def max_weight_per_year(weights: DataFrame) -> DataFrame:
    """``(year, max_weight)``: a true maximum; NaN counts as absent, so an all-NaN year is null."""
    w = F.col("weight")
    return weights.groupBy("year").agg(F.max(F.when(~F.isnan(w), w)).alias("max_weight"))


def top_weighted(weights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-weighted rows: weight descending (NaN first), then title, then year.

    Null weights are excluded. Each task keeps its own top ``n`` before the final merge.
    """
    rows = weights.filter(F.col("weight").isNotNull()).select("title", "year", "weight")
    return rows.orderBy(F.desc("weight"), F.asc("title"), F.asc("year")).limit(n)


def weight_history(weights: DataFrame, order: str = "line_no") -> DataFrame:
    """``(title, year, weight, from_line, to_line)``: each weight a film has had, and where it began and ended.

    A line that repeats the weight before it starts nothing new; NaN equals NaN. ``to_line`` is
    null for the current weight. Both windows share one shuffle on the film.
    """
    by = Window.partitionBy(*FILM).orderBy(order)
    before = weights.select(*FILM, "weight", F.col(order).alias("from_line"), F.lag("weight").over(by).alias("before"))
    starts = before.filter(~F.col("before").eqNullSafe(F.col("weight"))).drop("before")
    return starts.withColumn("to_line", F.lead("from_line").over(Window.partitionBy(*FILM).orderBy("from_line")))
