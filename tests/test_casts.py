"""Actors linked by films, films linked by titles, and the history of weights, on small rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from spindle.operators import casts, titles
from spindle.operators.weights import weight_history
from tests.rows import as_set

CREDITS = "actor string, title string, year int"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        old, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            old, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, old + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_near_titles_misses_no_pair(spark, most):
    pick = random.Random(most)
    names = {"".join(pick.choices("ab\U0001f600 ", k=pick.randrange(12))) for _ in range(150)} | {"", "a", "ab"}
    left, right = sorted(names)[::2], sorted(names)[1::2] + ["", "ab"]
    got = titles.near_titles(*(spark.createDataFrame([(t,) for t in side], "title string") for side in (left, right)), most)
    want = {(a, b, edits(a, b)) for a, b in itertools.product(left, right) if edits(a, b) <= most}
    assert as_set(got) == want
    assert got.count() == len(want)


def test_titles_of_common_words_are_seldom_compared(spark):
    pick = random.Random(5)
    names = ["Return of the " + "".join(pick.choices("abcdefghij", k=12)) + " to the Golden Season" for _ in range(600)]
    left, right = (spark.createDataFrame([(t,) for t in side], "title string") for side in (names[:300], names[300:]))
    # There are 90,000 pairs, and all of them agree in the last third of the title.
    assert titles.title_candidates(left, right).count() < 9000
    assert titles.near_titles(left, right).count() == 0


def test_separation_follows_long_chains_and_leaves_islands_null(spark):
    chain = [(f"a{i + k}", f"film {i}", 2000) for i in range(9) for k in (0, 1)]
    rows = [*chain, *chain, ("alone", "other", 2000), ("Crowd, Uncredited", "other", 2000), ("Crowd, Uncredited", "film 0", 2000), ("", "film 0", 2000)]
    got = casts.degrees_of_separation(spark.createDataFrame(rows, CREDITS), start="a0")
    assert as_set(got) == {(f"a{i}", i) for i in range(10)} | {("alone", None)}


def test_separation_of_no_actors_is_empty(spark):
    assert casts.degrees_of_separation(spark.createDataFrame([], CREDITS)).count() == 0


def test_costars_count_films_once_and_order_names(spark):
    rows = [("b", "x", 1), ("a", "x", 1), ("a", "x", 1), ("b", "x", 2), ("a", "x", 2), ("c", "x", 1), ("c", "y", 1), ("a", "y", 3)]
    assert as_set(casts.frequent_costars(spark.createDataFrame(rows, CREDITS))) == {("a", "b", 2)}


def test_weight_history_keeps_returning_weights_and_joins_equal_ones(spark):
    nan = float("nan")
    rows = [("x", 1, 7.5, 9), ("x", 1, 7.5, 2), ("x", 1, 7.5, 3), ("x", 1, 1.0, 5), ("y", 1, nan, 1), ("y", 1, nan, 4)]
    got = weight_history(spark.createDataFrame(rows, "title string, year int, weight double, line_no long"))
    assert {tuple(map(str, r)) for r in got.collect()} == {
        ("x", "1", "7.5", "2", "5"), ("x", "1", "1.0", "5", "9"), ("x", "1", "7.5", "9", "None"), ("y", "1", "nan", "1", "None"),
    }


@pytest.mark.parametrize("block", [3, 1000])
def test_costars_of_large_casts_equal_brute_force(spark, block):
    pick = random.Random(block)
    films = {(f"film {i}", 2000 + i % 2): {f"a{pick.randrange(60)}" for _ in range(size)} for i, size in enumerate([50, 40, 9, 3, 2, 1])}
    rows = [(actor, *film) for film, cast in films.items() for actor in cast] * 2
    shared = Counter(pair for cast in films.values() for pair in itertools.combinations(sorted(cast), 2))
    got = casts.frequent_costars(spark.createDataFrame(rows, CREDITS), block=block)
    assert sorted(map(tuple, got.collect())) == sorted((*pair, n) for pair, n in shared.items() if n >= 2)


def test_costars_are_counted_without_moving_single_pairs(spark):
    rows = [(actor, title, 1) for actor in "abc" for title in "xy"]
    plan = casts.frequent_costars(spark.createDataFrame(rows, CREDITS))._jdf.queryExecution().toString()
    assert "hashpartitioning(a#" in plan
    assert not re.search(r"hashpartitioning\((a|actor)#\d+L?, (b|costar)#", plan)
