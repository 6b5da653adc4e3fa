"""Text reports on hand-written lines that tell the four tokenizers apart."""

from __future__ import annotations

from collections import Counter

import pytest

from spindle.operators import text as tx
from tests.rows import as_list, as_set, text_table

LINES = [
    ("a.txt", 'The cat, the  hat.'),
    ("a.txt", ""),
    ("b.txt", "the cat's (hat) "),
    ("b.txt", "   "),
]


@pytest.fixture
def lines(spark):
    return text_table(spark, LINES)


def counts(df):
    return dict(as_list(df))


def test_whitespace_word_count(lines):
    assert counts(tx.word_count(lines)) == {"The": 1, "the": 2, "cat,": 1, "cat's": 1, "hat.": 1, "(hat)": 1}


def test_punctuation_is_strictly_above_minimum(lines):
    assert counts(tx.frequent_words(lines, 0)) == {"The": 1, "the": 2, "cat": 2, "s": 1, "hat": 1, "(hat)": 1}
    assert counts(tx.frequent_words(lines, 1)) == {"the": 2, "cat": 2}
    assert counts(tx.frequent_words(lines, 2)) == {}


def test_quotes_parens(lines):
    assert counts(tx.word_count(lines, "quotes_parens")) == {"The": 1, "the": 2, "cat": 1, "cat's": 1, "hat": 1, "hat.": 1}


def test_tab_splits_only_whitespace_tokens(spark):
    df = text_table(spark, [("t", "a\tb")])
    assert counts(tx.word_count(df)) == {"a": 1, "b": 1}
    assert counts(tx.word_count(df, "quotes_parens")) == {"a\tb": 1}


def test_mean_word_length_in_utf16_units(spark, lines):
    assert as_list(tx.mean_word_length(lines)) == [(7, 27, 27 / 7)]
    emoji = text_table(spark, [("e", "a\U0001F600 bb")])
    assert as_list(tx.mean_word_length(emoji)) == [(2, 5, 2.5)]


def test_mean_word_length_of_nothing(spark):
    assert as_list(tx.mean_word_length(text_table(spark, [("f", "  ")]))) == [(0, 0, None)]
    assert as_list(tx.mean_word_length(text_table(spark, []))) == [(0, 0, None)]


def test_grep_count_group_and_order(lines):
    got = as_list(tx.grep_count(lines, "([ch])at", 1))
    assert got == [(2, "c"), (2, "h")]
    got = as_list(tx.grep_count(lines, "(x)?at", 1))
    assert got == [(4, "")]


def test_grep_counts_every_match_in_a_line(spark):
    df = text_table(spark, [("f", "abab ab"), ("f", "abab ab")])
    assert as_list(tx.grep_count(df, "ab")) == [(6, "ab")]


def test_inverted_index_single_space_tokens(lines):
    got = dict(as_list(tx.inverted_index(lines)))
    assert got == {"the": "a.txt,b.txt", "": "a.txt", "The": "a.txt", "cat,": "a.txt", "hat.": "a.txt",
                   "cat's": "b.txt", "(hat)": "b.txt"}


def test_inverted_index_sorted_distinct_names(spark):
    df = text_table(spark, [("z b.txt", "w"), ("a.txt", "w"), ("z b.txt", "w"), ("a.txt", " w")])
    assert dict(as_list(tx.inverted_index(df))) == {"w": "a.txt,z b.txt", "": "a.txt"}


def test_search_ignores_ascii_case_only(spark):
    df = text_table(spark, [("f", "A License"), ("f", "licence"), ("g", "LICENSE"), ("g", "lİcense"), ("g", "none")])
    got = Counter(as_list(tx.search_lines(df, "licen[sc]e")))
    assert got == Counter([("f", "A License"), ("f", "licence"), ("g", "LICENSE")])
    assert as_set(tx.search_hits_per_file(df, "licen[sc]e")) == {("f", 2), ("g", 1)}


def test_top_words_and_words_per_file(lines):
    assert as_list(tx.top_words(lines, 2)) == [("the", 2), ("(hat)", 1)]
    got = as_set(tx.words_per_file(lines))
    assert ("a.txt", "the", 1) in got and ("b.txt", "the", 1) in got and len(got) == 7


def test_repeated_lines_count_each_time(spark):
    df = text_table(spark, [("f", "x y"), ("f", "x y"), ("g", "x")])
    assert counts(tx.word_count(df)) == {"x": 3, "y": 2}


def test_word_length_histogram(spark, lines):
    assert as_set(tx.word_length_histogram(lines)) == {(3, 3), (4, 2), (5, 2)}
    emoji = text_table(spark, [("e", "a\U0001F600 bb b")])
    assert as_set(tx.word_length_histogram(emoji)) == {(3, 1), (2, 1), (1, 1)}
