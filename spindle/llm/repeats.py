"""Remove passages that an earlier document already holds, found by recompression.

Recompression names neighbouring symbols of a sequence by new symbols, in a way that depends only on
the symbols themselves: a symbol's fingerprint says whether it is a left or a right partner, and
a left one followed by a right one become one symbol. Equal passages therefore get equal symbols
everywhere but at their edges, in whatever documents and tasks they lie.

1. Each task names the words of its documents, joins them to pairs, and names groups of three
   neighbouring symbols. Of every four successive groups it keeps the one with the smallest name
   (``marks``). A passage of 13 words always holds at least one mark that depends on it alone.
2. Spark brings equal marks together and returns to each document those that another one has.
3. Only the 13-word windows around shared marks are then compared, by their own names, to find
   the windows that a document with a smaller id has too.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.llm.shared import once_udf, stage
from spindle.llm.words import each_text, fingerprints, long_lists, spread, window_names

GROUP = 3
CHOICE = 4
# The shortest window for which step 1 guarantees a mark: the outermost words may join a word
# outside, and the rest must give GROUP + CHOICE - 1 symbols of at most two words.
SHORTEST = 13
PIECE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def pair_up(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join left and right partners; returns the new symbols and where each begins."""
    left = (symbols >> np.uint64(63)).astype(bool)
    joined = left[:-1] & ~left[1:]
    names = symbols.copy()
    names[:-1][joined] = window_names(symbols, 2)[joined]
    keep = np.ones(len(symbols), bool)
    keep[1:] = ~joined
    starts = np.flatnonzero(keep)
    return names[starts], starts


def marks(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the chosen symbol groups, and the first word and the word after each."""
    symbols, starts = pair_up(words)
    groups = window_names(symbols, GROUP)
    n = len(groups) - CHOICE + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = np.minimum.reduce([groups[i : i + n] for i in range(CHOICE)])
    chosen = np.zeros(len(groups), bool)
    for i in range(CHOICE):
        chosen[i : i + n] |= groups[i : i + n] == least
    at = np.flatnonzero(chosen)
    ends = np.append(starts, len(words))[at + GROUP]
    return groups[at], starts[at], ends


def _marks_of(texts):
    return long_lists(np.unique(marks(words)[0]) if len(words) >= SHORTEST else np.empty(0, np.uint64) for words in each_text(texts))


def _list(values, i: int) -> np.ndarray:
    """Row ``i`` of an Arrow list array; nothing for null."""
    return values[i].values.to_numpy(zero_copy_only=False).view(np.uint64) if values[i].is_valid else np.empty(0, np.uint64)


def _among(names: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``names`` are in ``known``, which isn't empty."""
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, names), len(known) - 1)] == names


def _windows_near(width: int):
    @once_udf("array<bigint>")
    def near(texts, shared):
        def one(i: int, words: np.ndarray) -> np.ndarray:
            names, starts, ends = marks(words)
            known = _list(shared, i)
            hit = _among(names, known)
            # The windows that hold a whole shared mark.
            first, last = np.maximum(ends[hit] - width, 0), np.minimum(starts[hit], len(words) - width)
            ok = first <= last
            edge = np.bincount(first[ok], minlength=len(words) + 2) - np.bincount(last[ok] + 1, minlength=len(words) + 2)
            windows = window_names(words, width)[np.cumsum(edge)[: len(words) - width + 1] > 0]
            # A window can only recur within the text if one of its marks does.
            return np.unique(windows) if hit.sum() > len(known) else windows

        return long_lists(one(i, words) for i, words in enumerate(each_text(texts)))

    return near


def _without(width: int, layout: str):
    @once_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def cut(texts, repeated):
        import pyarrow as pa

        kept, counts, gone = [], [], []
        for i, text in enumerate(texts.to_pylist()):
            text = text or b""
            words, names = text.split(), _list(repeated, i)
            counts.append(len(words))
            if len(names) == 0:
                gone.append(0)
                kept.append(text if layout == "original" else b" ".join(words))
                continue
            starts = np.flatnonzero(_among(window_names(fingerprints(text), width), names))
            drop = spread(starts, width, len(words)).tolist()
            gone.append(sum(drop))
            pieces = PIECE.findall(text) if layout == "original" else words
            kept.append((b"" if layout == "original" else b" ").join(p for p, d in zip(pieces, drop, strict=True) if not d))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_words", "n_removed"])

    return cut


def _elsewhere(rows: DataFrame, kept: Column) -> DataFrame:
    """From (id, list of names): for each id the names for which ``kept`` holds.

    ``kept`` may use ``before`` and ``after``: the next smaller and larger id with the name.
    """
    by = Window.partitionBy("name").orderBy("id")
    each = rows.select("id", F.explode("names").alias("name"))
    found = each.select("id", "name", F.lag("id").over(by).alias("before"), F.lead("id").over(by).alias("after"))
    return found.filter(kept).groupBy("id").agg(F.collect_list("name").alias("names"))


def remove_repeats(docs: DataFrame, width: int = SHORTEST, layout: str = "original") -> DataFrame:
    """``docs`` with ``text`` cut, and ``n_words`` and ``n_removed`` added.

    A word goes if a window of ``width`` words that covers it also starts in a document with a
    smaller ``doc_id``. Windows are judged on the texts as given. ``layout`` "original" keeps the white
    space after each kept word; "words" joins the kept words of every text by one space.

    A null text has no words and comes back empty. Texts shorter than ``width`` stay whole.
    Rows without a ``doc_id`` stay whole and repeat nothing; rows that share one are taken as copies
    of one document, so they don't empty each other. Other columns pass through; ``n_words`` and
    ``n_removed`` replace columns of that name. An empty table gives an empty table.
    """
    if width < SHORTEST:
        raise ValueError(f"repeats shorter than {SHORTEST} words aren't found; got {width}")
    source = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("body")).filter("id IS NOT NULL")
    shared = stage(_elsewhere(source.select("id", once_udf("array<bigint>")(_marks_of)("body").alias("names")), F.expr("before <> id OR after <> id")), "shared-marks")
    near = source.join(shared, "id").select("id", _windows_near(width)("body", "names").alias("names"))
    # The smallest id with a window is the one that keeps it.
    repeated = stage(_elsewhere(near, F.expr("before < id")), "repeated-windows")
    joined = docs.join(repeated.select(F.col("id").alias("__id"), F.col("names").alias("__names")), F.col("doc_id").cast("long") == F.col("__id"), "left")
    result = joined.withColumn("__cut", _without(width, layout)(F.col("text").cast("binary"), "__names"))
    return result.withColumns({"text": F.col("__cut.text"), "n_words": F.col("__cut.n_words"), "n_removed": F.col("__cut.n_removed")}).drop("__id", "__names", "__cut")
