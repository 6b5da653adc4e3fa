"""Credits and weights: parsing regimes, counts, joins, with hand-checked expectations."""

from __future__ import annotations

import math

import pytest

from spindle.operators import joins, movies, weights as wt
from spindle.sources import delimited as dl
from tests.rows import as_list, as_set, line_table

# Credit and weight lines made up for the test; some are malformed on purpose.
CREDITS = [
    "Ann\tAlpha\t2001",
    "Bob\tAlpha\t2001",
    "Ann\tAlpha\t2001",
    "Ann\tBeta\t2001\t\t",
    "Cy\tAlpha\t2003",
    "\tGamma\t2003",
    "Dee\tDelta\t",
    "Eve\tDelta\t2004\tx",
    "",
]
WEIGHTS = [
    "Alpha\t2001\t7.50",
    "Beta\t2001\t3.0",
    "Beta\t2001\t4.25",
    "Omega\t2002\t9.0",
    "Gamma\t2003\t-1.5",
]


@pytest.fixture
def credit_lines(spark):
    return line_table(spark, CREDITS)


@pytest.fixture
def weight_lines(spark):
    return line_table(spark, WEIGHTS, "weights")


def test_bad_line_count(credit_lines):
    # The last three lines: two fields, four fields, and the blank line.
    assert as_list(movies.count_bad_lines(credit_lines)) == [(3,)]


def test_bad_line_count_of_nothing(spark):
    assert as_list(movies.count_bad_lines(line_table(spark, []))) == [(0,)]


def test_credits_per_year(credit_lines):
    assert as_set(movies.credits_per_year(dl.credits(credit_lines))) == {(2001, 4), (2003, 2)}


def test_credits_per_actor_keeps_empty_name(credit_lines):
    got = as_set(movies.credits_per_actor(dl.credits(credit_lines).select("actor")))
    assert got == {("", 1), ("Ann", 3), ("Bob", 1), ("Cy", 1)}


def test_titles_per_year(credit_lines):
    assert as_set(movies.titles_per_year(dl.credits(credit_lines))) == {(2001, 2), (2003, 2)}


def test_busy_years_keeps_equal_count(credit_lines):
    assert as_set(movies.busy_years(dl.credits(credit_lines), 2)) == {(2001, 2), (2003, 2)}
    assert as_set(movies.busy_years(dl.credits(credit_lines), 3)) == set()


def test_bad_year_fails_year_jobs_only(spark):
    # A made-up line with a corrupted year.
    lines = line_table(spark, ["Ann\tAlpha\t20x1", "Bob\tAlpha\t2001"])
    with pytest.raises(Exception, match="malformed year"):
        movies.credits_per_year(dl.credits(lines)).collect()
    # The actor count never parses the year.
    assert as_set(movies.credits_per_actor(dl.credits(lines).select("actor"))) == {("Ann", 1), ("Bob", 1)}
    # Lenient reading turns it into null.
    assert as_list(dl.credits_lenient(lines).select("year").orderBy("line_no")) == [(None,), (2001,)]


@pytest.mark.parametrize("text,value", [("2001", 2001), ("+2001", 2001), ("-0012", -12), ("0002001", 2001),
                                        (" 2001", None), ("2001 ", None), ("????", None), ("", None),
                                        ("2147483648", None), ("-2147483648", -2147483648), ("1e3", None)])
def test_lenient_year(spark, text, value):
    lines = line_table(spark, [f"Ann\tAlpha\t{text}"])
    assert as_list(dl.credits_lenient(lines).select("year")) == [(value,)]


def test_lenient_keeps_every_line(credit_lines):
    got = as_list(dl.credits_lenient(credit_lines).orderBy("line_no"))
    assert len(got) == len(CREDITS)
    assert got[5] == (6, "part-0", None, "Gamma", 2003)
    assert got[6] == (7, "part-0", "Dee", "Delta", None)
    assert got[8] == (9, "part-0", None, None, None)


@pytest.mark.parametrize("text,ok", [("4.945", 4.945), ("7.50", 7.5), ("+3.1", 3.1), ("-0.412", -0.412),
                                     ("1.2e+00", 1.2), ("NaN", "nan"), ("Infinity", math.inf),
                                     ("-Infinity", -math.inf), (".5", 0.5), ("5.", 5.0),
                                     ("nan", None), ("1d", None), ("0x10", None), (" 1.0", None), ("", None)])
def test_lenient_weight(spark, text, ok):
    lines = line_table(spark, [f"Alpha\t2001\t{text}"])
    (value,) = as_list(dl.weights_lenient(lines).select("weight"))[0]
    if ok == "nan":
        assert math.isnan(value)
    else:
        assert value == ok


def test_max_weight_per_year_is_a_true_maximum(spark, weight_lines):
    extra = line_table(spark, ["Zed\t2005\tNaN", "Neg\t2006\t-3.0", "Neg2\t2006\t-2.0"], "more")
    got = as_set(wt.max_weight_per_year(dl.weights(weight_lines.unionByName(extra))))
    assert got == {(2001, 7.5), (2002, 9.0), (2003, -1.5), (2005, None), (2006, -2.0)}


def test_latest_weight_wins_by_line_number(spark):
    lines = line_table(spark, ["Alpha\t2001\t7.5", "Alpha\t2001\t9.0", "Alpha\t2001\t2.0", "Beta\t2001\tNaN"])
    got = {r[:2]: (r[2], r[3]) for r in as_list(wt.latest_weight_per_film(dl.weights(lines)))}
    assert got[("Alpha", 2001)] == (2.0, 3)
    assert math.isnan(got[("Beta", 2001)][0])


def test_top_weighted_orders_nan_first_then_title(spark):
    lines = line_table(spark, ["B\t2001\t5", "A\t2001\t5", "C\t2001\tNaN", "D\t2001\t", "E\t2001\t9", "A\t2000\t5"])
    got = as_list(wt.top_weighted(dl.weights_lenient(lines), 4))
    assert [r[:2] for r in got] == [("C", 2001), ("E", 2001), ("A", 2000), ("A", 2001)]


def test_search_credits_with_weight(credit_lines, weight_lines):
    current = wt.latest_weight_per_film(dl.weights(weight_lines))
    got = sorted(as_list(joins.search_credits_with_weight(dl.credits(credit_lines, carry=["line"]), current, "ann")))
    assert got == [("Ann", "Alpha", 2001, 7.5), ("Ann", "Alpha", 2001, 7.5), ("Ann", "Beta", 2001, 4.25)]


def test_search_can_span_fields(credit_lines, weight_lines):
    current = wt.latest_weight_per_film(dl.weights(weight_lines))
    credits = dl.credits(credit_lines, carry=["line"])
    got = as_list(joins.search_credits_with_weight(credits, current, "bob\talpha"))
    assert got == [("Bob", "Alpha", 2001, 7.5)]
    # Cy's film (Alpha, 2003) has no weight, so a match there gives nothing.
    assert as_list(joins.search_credits_with_weight(credits, current, "^cy\t")) == []


def test_search_reads_the_line_as_it_was(spark, weight_lines):
    lines = line_table(spark, ["Ann\tAlpha\t+2001", "Bob\tAlpha\t2001\t\t", "Cy\tAlpha\t2001"])
    current = wt.latest_weight_per_film(dl.weights(weight_lines))
    for regex, actor in ((r"\+2001", "Ann"), (r"\t\t$", "Bob"), (r"[^+]2001$", "Cy")):
        got = as_list(joins.search_credits_with_weight(dl.credits(lines, carry=["line"]), current, regex))
        assert got == [(actor, "Alpha", 2001, 7.5)]
    with pytest.raises(Exception, match="malformed year"):
        bad = dl.credits(line_table(spark, ["Ann\tAlpha\tsoon"]), carry=["line"])
        joins.search_credits_with_weight(bad, current, "nothing here").collect()


def test_credits_without_an_actor_are_null_and_first(spark):
    weights = dl.weights_lenient(line_table(spark, ["F\t2000\t5", "G\t2000\t4"]))
    credits = dl.credits_lenient(line_table(spark, ["Zed\tF\t2000", "\tF\t2000", "Amy\tF\t2000", "\tF\t2000"]))
    assert as_set(joins.top_weighted_credits(weights, credits)) == {("F", 2000, 5.0, a) for a in (None, "Amy", "Zed")}
    cast = {r.title: r.actors for r in joins.top_weighted_with_cast(weights, credits).collect()}
    assert cast == {"F": [None, None, "Amy", "Zed"], "G": []}


def test_weights_with_cast(credit_lines, weight_lines):
    current = wt.latest_weight_per_film(dl.weights(weight_lines))
    got = as_set(joins.weights_with_cast(dl.credits(credit_lines), current))
    assert got == {("Alpha", 2001, 7.5, "Ann,Ann,Bob"), ("Beta", 2001, 4.25, "Ann"),
                   ("Gamma", 2003, -1.5, ""), ("Omega", 2002, 9.0, "")}


def test_films_without_cast_and_credits_without_weight(credit_lines, weight_lines):
    assert as_set(joins.films_without_cast(dl.weights(weight_lines), dl.credits(credit_lines))) == {("Omega", 2002)}
    assert as_set(joins.credits_without_weight(dl.credits(credit_lines), dl.weights(weight_lines))) == {("Alpha", 2003, 1)}


def test_weighted_credits_per_actor_counts_each_film_once(credit_lines, weight_lines):
    current = wt.latest_weight_per_film(dl.weights(weight_lines))
    got = as_set(joins.weighted_credits_per_actor(dl.credits(credit_lines), current))
    assert got == {("Ann", 2, 11.75), ("Bob", 1, 7.5), ("", 1, -1.5)}


def test_top_weighted_credits_and_cast(spark, credit_lines, weight_lines):
    w = dl.weights_lenient(weight_lines)
    c = dl.credits_lenient(credit_lines)
    got = sorted(as_list(joins.top_weighted_credits(w, c, 2)))
    # Top two rows are Omega (no credits, vanishes) and Alpha 2001.
    assert got == [("Alpha", 2001, 7.5, "Ann"), ("Alpha", 2001, 7.5, "Ann"), ("Alpha", 2001, 7.5, "Bob")]
    cast = as_set(joins.top_weighted_with_cast(w, c, 2).selectExpr("title", "year", "weight", "array_join(actors, '|')"))
    assert cast == {("Omega", 2002, 9.0, ""), ("Alpha", 2001, 7.5, "Ann|Ann|Bob")}


def test_cast_list_in_line_order(spark):
    lines = line_table(spark, ["Zed\tF\t2000", "\tF\t2000", "Amy\tF\t2000", "Zed\tF\t2000", "Solo\tG\t2000", "\tH\t2000"])
    got = as_set(movies.cast_list_per_film(dl.credits(lines)))
    assert got == {("F", 2000, "Zed, Amy, Zed"), ("G", 2000, "Solo"), ("H", 2000, "")}


def test_group_concat_with_order(spark):
    df = spark.createDataFrame([("Delta", 9, "z"), ("Delta", 20, "a"), ("Delta", 10, "m"), ("Echo", 1, "q")], "k string, o int, v string")
    assert as_set(movies.group_concat(df, "k", "v", order_by="o")) == {("Delta", "z, m, a"), ("Echo", "q")}


def test_actors_per_film_and_duplicates(credit_lines):
    assert as_set(movies.actors_per_film(dl.credits(credit_lines))) == {
        ("Alpha", 2001, 2), ("Beta", 2001, 1), ("Alpha", 2003, 1), ("Gamma", 2003, 1)}
    assert as_list(movies.duplicate_lines(credit_lines)) == [("Ann\tAlpha\t2001", 2, 1)]


def test_top_actors_counts_every_line_but_null(spark):
    lines = line_table(spark, ["Ann\tA\t1", "Ann", "", "\tB\t2", "Bob\tC\t3\tx"])
    got = as_list(movies.top_actors(dl.credits_lenient(lines), 10))
    assert got == [("Ann", 2), ("Bob", 1)]


def test_partial_counts_of_a_year_add_up(spark):
    rows = [f"Actor {i}\tFilm {i % 4}\t{1990 + i % 2}" for i in range(50)]
    lines = line_table(spark, rows).repartition(7)
    assert as_set(movies.credits_per_year(dl.credits(lines))) == {(1990, 25), (1991, 25)}


def test_career_span(credit_lines):
    got = as_set(movies.career_span(dl.credits(credit_lines)))
    assert got == {("Ann", 2001, 2001, 2), ("Bob", 2001, 2001, 1), ("Cy", 2003, 2003, 1), ("", 2003, 2003, 1)}


def test_group_concat_quotes_separator_and_keeps_empty_values(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, ""), ("k", 3, "a"), ("z", 1, None)], "k string, o int, v string")
    got = dict(as_list(movies.group_concat(df, "k", "v", sep="'\\\\", order_by="o", skip_empty=False)))
    assert got == {"k": "'\\\\b'\\\\a", "z": ""}
    assert dict(as_list(movies.group_concat(df, "k", "v", sep="|"))) == {"k": "a|b", "z": ""}


def test_null_current_weight_is_not_a_weighted_film(spark, credit_lines):
    current = spark.createDataFrame([("Alpha", 2001, None), ("Beta", 2001, 4.25)], "title string, year int, weight double")
    got = as_set(joins.weighted_credits_per_actor(dl.credits(credit_lines), current))
    assert got == {("Ann", 1, 4.25)}
