"""Actors linked by the films they share.

A cast is one row per actor and film, ``(actor, title, year)``. Placeholder names stand for many
people, so callers list them in ``excluded``; they and the empty name are no actors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.session import written

FILM = ["title", "year"]
PLACEHOLDERS = ("Crowd, Uncredited",)
# Most actors of a film that one task pairs with as many others.
BLOCK = 1000
# Pairs that one task counts, few enough to do so in memory.
PAIRS = 2_000_000


def cast_members(credits: DataFrame, excluded: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """Each actor of each film once."""
    return credits.filter(~F.col("actor").isin("", *excluded)).select("actor", *FILM).distinct()


def _casts_in_blocks(casts: DataFrame, block: int) -> DataFrame:
    """Each ``cast`` cut into blocks, one row for every two of them (``cast``, ``later``) and for each with itself (``same``)."""
    firsts = F.expr(f"sequence(1, size(cast), {block})")
    pairs = casts.withColumn("x", F.explode(firsts)).withColumn("y", F.explode(firsts)).filter("x <= y")
    return pairs.select(F.slice("cast", F.col("x"), block).alias("cast"), F.slice("cast", F.col("y"), block).alias("later"), F.expr("x = y").alias("same"))


def frequent_costars(credits: DataFrame, min_films: int = 2, excluded: Sequence[str] = PLACEHOLDERS, block: int = BLOCK) -> DataFrame:
    """``(actor, costar, films)``: pairs who share at least ``min_films`` films, smaller name first.

    Actors with fewer films than that can't be in such a pair and are dropped before casts are
    paired; most names of a large dump have one film only. The others are numbered, and each cast sends
    every actor the numbers of those with more films as one list, which takes far less room than
    rows of names. As the rarer actor of a pair counts it, no task gets all pairs of a very busy one.
    A cast of more than ``block`` actors is paired part by part in separate tasks.
    """
    cast = written(cast_members(credits, excluded).dropna(subset=FILM), "cast")
    counts = cast.groupBy("actor").agg(F.count("*").alias("n")).filter(F.col("n") >= min_films)
    busy = written(counts.withColumn("id", F.monotonically_increasing_id()), "busy-actors")
    members = cast.join(busy, "actor").groupBy(*FILM).agg(F.sort_array(F.collect_list(F.struct("n", "id"))).alias("members"))
    casts = written(members.filter("size(members) > 1").select(F.col("members.id").alias("cast")), "casts")
    total = casts.agg(F.sum(F.expr("size(cast) * (size(cast) - 1L) div 2"))).first()[0] or 0
    blocks = _casts_in_blocks(casts, block).repartition("cast", "later")
    each = blocks.select(F.posexplode("cast").alias("at", "a"), "later", "same")
    lists = each.select("a", F.slice("later", F.expr("if(same, at + 2, 1)"), block).alias("others")).filter("size(others) > 0")
    tasks = max(total // PAIRS + 1, credits.sparkSession.sparkContext.defaultParallelism)
    pairs = lists.repartition(tasks, "a").select("a", F.explode("others").alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("films")).filter(F.col("films") >= min_films)
    named = shared.join(busy.select(F.col("id").alias("a"), F.col("actor").alias("x")), "a").join(busy.select(F.col("id").alias("b"), F.col("actor").alias("y")), "b")
    return named.select(F.least("x", "y").alias("actor"), F.greatest("x", "y").alias("costar"), "films")


def degrees_of_separation(credits: DataFrame, start: str | None = None, excluded: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """``(actor, distance)``: how many shared films lead from ``start`` to each actor.

    Without ``start``, it is the actor with the most films, of several the smallest name.
    Actors whom no chain of films reaches have a null distance.

    Each step goes from the actors found last to their films and on to the casts of those, so a
    cast is opened once and never paired with itself. Every step is written, and a lost executor
    costs one step at most.
    """
    cast = written(cast_members(credits, excluded), "cast")
    if start is None:
        first = cast.groupBy("actor").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "actor").first()
        start = first.actor if first else ""
    found = latest = written(cast.filter(F.col("actor") == start).select("actor", F.lit(0).alias("distance")).distinct(), "reached")
    opened, step = None, 0
    while not latest.isEmpty():
        step += 1
        films = cast.join(latest, "actor", "left_semi").select(*FILM).distinct()
        films = written(films if opened is None else films.join(opened, FILM, "left_anti"), "opened-films")
        opened = films if opened is None else opened.unionByName(films)
        met = cast.join(films, FILM, "left_semi").select("actor").distinct()
        latest = written(met.join(found, "actor", "left_anti").withColumn("distance", F.lit(step)), "reached")
        found = found.unionByName(latest)
    return cast.select("actor").distinct().join(found, "actor", "left")
