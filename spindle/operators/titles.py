"""Pairs of nearly equal titles."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Segments in which two titles must agree before they are compared.
SHARED = 4


def _alignments(edits: int, parts: int) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """Every way in which two titles cut into ``parts`` segments can agree in all but ``edits`` of them.

    Yields the number of the choice of segments, by how many code points the first title is longer, and the
    ``edits`` + 1 runs of segments between the gaps as (first, end, shift). Edits that fall into one segment
    also give up its neighbours, so what follows a gap of ``n`` segments moves by at most ``n``.
    """
    for choice, dropped in enumerate(itertools.combinations(range(parts), edits)):
        gaps = [[part for _, part in run] for _, run in itertools.groupby(enumerate(dropped), lambda x: x[1] - x[0])]
        firsts, ends = [0, *(gap[-1] + 1 for gap in gaps)], [*(gap[0] for gap in gaps), parts]
        for moves in itertools.product(*(range(-len(gap), len(gap) + 1) for gap in gaps)):
            shifts = [0, *itertools.accumulate(moves)]
            runs = list(zip(firsts, ends, shifts, strict=True))
            yield choice, shifts[-1], runs + [(0, 0, 0)] * (edits + 1 - len(runs))


def _keys(titles: DataFrame, ways: list, parts: int) -> DataFrame:
    """``(title, key)`` for each of ``ways``: a hash of the text that it keeps, and of the other title's length."""
    fields = ["choice", "longer", *(f"{name}{i}" for i in range(len(ways[0][2])) for name in ("first", "end", "shift"))]
    values = [(choice, longer, *itertools.chain(*runs)) for choice, longer, runs in ways]
    every = titles.sparkSession.createDataFrame(values, ", ".join(f"{field} int" for field in fields))
    rows = titles.select("title").crossJoin(F.broadcast(every)).withColumn("length", F.length("title") - F.col("longer")).filter("length >= 0")

    def kept(i: int):
        first, end = (f"({x}{i} * (length div {parts}) + least({x}{i}, length % {parts}))" for x in ("first", "end"))
        return F.expr(f"substring(title, int({first} + shift{i} + 1), int({end} - {first}))")

    return rows.select("title", F.xxhash64("choice", "length", *map(kept, range(len(ways[0][2])))).alias("key"))


def title_candidates(left: DataFrame, right: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(title, match_title)``: among them all pairs of titles at most ``max_distance`` edits apart, some repeatedly.

    Of a title cut into ``max_distance`` + ``SHARED`` segments, the edits leave at least ``SHARED`` whole. Titles
    that agree in so much of their text are few, even where most titles are built from the same common words.
    """
    parts = max_distance + SHARED
    ways = list(_alignments(max_distance, parts))
    unmoved = [way for way in ways if not any(shift for _, _, shift in way[2])]
    places = _keys(left.select("title").distinct(), ways, parts)
    indexed = _keys(right.select("title").distinct(), unmoved, parts).withColumnRenamed("title", "match_title")
    return places.join(indexed, "key").drop("key")


def near_titles(left: DataFrame, right: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(title, match_title, distance)``: distinct titles of both sides at most ``max_distance`` edits apart.

    An edit inserts, deletes or replaces one code point.
    """
    distance = F.levenshtein("title", "match_title", max_distance)
    pairs = title_candidates(left, right, max_distance).withColumn("distance", distance)
    return pairs.filter("distance >= 0").distinct()


def match_unweighted_films(credits: DataFrame, weights: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(title, year, match_title, match_year, distance)``: for each credited film without a weight, the
    weighted films of any year whose titles are at most ``max_distance`` edits away."""
    # The filter keeps all rows; it makes Spark read the weight, and so fail on a malformed one.
    weighted = weights.filter(F.col("weight").isNotNull()).select("title", "year").distinct()
    without = credits.select("title", "year").distinct().join(weighted, ["title", "year"], "left_anti")
    matches = weighted.select(F.col("title").alias("match_title"), F.col("year").alias("match_year"))
    pairs = near_titles(without, weighted, max_distance)
    return without.join(pairs, "title").join(matches, "match_title").select("title", "year", "match_title", "match_year", "distance")
