"""Equi-joins of credits and weights on the film key ``(title, year)``.

Broadcasts are used only for sides with a size bound: a top-n list (at most n rows) or a
weight table whose size is measured first (:func:`spindle.functions.sizing.broadcast_if_small`).
Everything else is a shuffle join, which adaptive execution may split when a film is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions.sizing import DEFAULT_BROADCAST_LIMIT, broadcast_if_small
from spindle.operators.weights import top_weighted

FILM = ["title", "year"]


def search_credits_with_weight(
    credits: DataFrame,
    current_weights: DataFrame,
    regex: str,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Credits whose ``line``, as it was read, contains a match of ``regex`` (ASCII case ignored),
    each with its film's weight; films without a weight give nothing.

    ``current_weights`` holds one row per film. It is shipped whole to every task when its
    measured size is within ``broadcast_limit``, so the credits are never shuffled.
    """
    # A malformed year fails the job on any line, so the searched text depends on the year as well.
    text = F.coalesce(F.when(F.col("year").isNull(), F.lit("")), "line")
    hits = credits.filter(text.rlike("(?i)" + regex)).select("actor", "title", "year")
    small = broadcast_if_small(current_weights.select(*FILM, "weight"), broadcast_limit)
    return hits.join(small, FILM, "inner").select("actor", "title", "year", "weight")


def weights_with_cast(credits: DataFrame, current_weights: DataFrame) -> DataFrame:
    """One row per weighted film: ``(title, year, weight float, actor)`` where ``actor`` is the
    film's non-empty actor names sorted in byte order, repeats kept, joined by ','; '' when
    the film has no credits. Films without weight are left out.

    The join and the grouping share one hash partitioning on the film key, so the credits are
    shuffled once.
    """
    cast = credits.filter(F.col("actor") != "").select(*FILM, "actor")
    w = current_weights.filter(F.col("title").isNotNull()).select(*FILM, "weight")
    joined = w.join(cast, FILM, "left")
    return joined.groupBy(*FILM, "weight").agg(
        F.array_join(F.array_sort(F.collect_list("actor")), ",").alias("actor")
    ).select(*FILM, F.col("weight").cast("float").alias("weight"), "actor")


def top_weighted_credits(weights: DataFrame, credits: DataFrame, n: int = 10) -> DataFrame:
    """The top ``n`` weight rows joined to their credits: one row per (top row, credit); an actor may be null.

    The top list is at most ``n`` rows and is broadcast; the credits are filtered in place.
    """
    top = F.broadcast(top_weighted(weights, n))
    return top.join(credits.select(*FILM, "actor"), FILM, "inner").select("title", "year", "weight", "actor")


def top_weighted_with_cast(weights: DataFrame, credits: DataFrame, n: int = 10) -> DataFrame:
    """The top ``n`` weight rows, one per distinct ``(title, year, weight)``, each with the sorted
    array of its actors: repeats kept, nulls of credits without an actor first, empty without credits.

    The top list (at most ``n`` rows) is computed once when this is called. Credits are cut
    down to the top films by a broadcast semi-join, so only their lines are shuffled.
    """
    ranked = top_weighted(weights, n).distinct()
    # At most n rows: computed once and reused by both joins instead of ranking twice.
    top = F.broadcast(ranked.sparkSession.createDataFrame(ranked.collect(), ranked.schema))
    # A struct is null only where a film has no credit, and lists leave out nothing but nulls.
    cast = credits.select(*FILM, F.struct("actor").alias("credit")).join(top, FILM, "left_semi")
    joined = top.join(cast, FILM, "left")
    return joined.groupBy(*FILM, "weight").agg(F.sort_array(F.collect_list("credit")).getField("actor").alias("actors"))


def films_without_cast(weights: DataFrame, credits: DataFrame) -> DataFrame:
    """Distinct weighted films that occur in no credit. A weight that isn't a number fails the job."""
    films = credits.select(*FILM).distinct()
    # The filter keeps all rows; it makes Spark read the weight, and so fail on a malformed one.
    return weights.filter(F.col("weight").isNotNull()).select(*FILM).distinct().join(films, FILM, "left_anti")


def credits_without_weight(credits: DataFrame, weights: DataFrame) -> DataFrame:
    """Credited films with no weight line, with their number of credit lines."""
    per_film = credits.groupBy(*FILM).agg(F.count(F.lit(1)).alias("credits"))
    return per_film.join(weights.filter(F.col("weight").isNotNull()).select(*FILM).distinct(), FILM, "left_anti")


def weighted_credits_per_actor(credits: DataFrame, current_weights: DataFrame) -> DataFrame:
    """``(actor, films, total_weight)`` over films with a current weight that is neither null nor
    NaN; each film counts once per actor however many credit lines it has.

    The join comes first, so that only credits of weighted films are shuffled to drop repeated ones.
    """
    w = current_weights.filter(F.col("weight").isNotNull() & ~F.isnan("weight")).select(*FILM, "weight")
    pairs = credits.select("actor", *FILM).join(w, FILM).distinct()
    return pairs.groupBy("actor").agg(F.count(F.lit(1)).alias("films"), F.sum("weight").alias("total_weight"))


def film_catalog(credits: DataFrame, current_weights: DataFrame) -> DataFrame:
    """``(title, year, weight, actors)``: every film of either input, with its weight (null without one)
    and its distinct non-empty actor names in byte order (an empty array without any)."""
    named = F.when(F.col("actor") != "", F.col("actor"))
    casts = credits.groupBy(*FILM).agg(F.array_sort(F.collect_set(named)).alias("actors"))
    films = casts.join(current_weights.select(*FILM, "weight"), FILM, "full")
    return films.select(*FILM, "weight", F.coalesce("actors", F.array().cast("array<string>")).alias("actors"))
