"""Quality rules for documents, and removal of lines that recur across the documents of a host."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.shared import stage
from spindle.llm.words import SPACE, each_text, spread, window_names

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
# Bytes that begin a character of a word: neither white space nor the rest of a longer character.
COUNTED = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)
DIGITS = re.compile(rb"[0-9]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(text: bytes, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated five-word runs.

    ``words`` are the fingerprints of the words of ``text``.
    """
    seen: set[bytes] = set()
    repeated = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += bool(line.strip())
        seen.add(line)
    names = window_names(words, WINDOW)
    ordered = np.sort(names)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = int(spread(np.flatnonzero(np.isin(names, twice)), WINDOW, len(words)).sum()) if len(twice) else 0
    characters = np.count_nonzero(COUNTED[np.frombuffer(text, np.uint8)])
    return len(words), characters, len(text) - len(text.translate(None, SYMBOLS)), repeated, covered


def line_names(text: bytes) -> list[int | None]:
    """A name for each normalised line, in order; none for lines without words.

    Lines that differ only in letter case (ASCII), white space or numbers have the same name.
    """
    split = (line.split() for line in text.lower().split(b"\n"))
    return [xxhash.xxh3_64_intdigest(DIGITS.sub(b"0", b" ".join(words))) - 2**63 if words else None for words in split]


def _described(texts):
    import pyarrow as pa

    counts, names = [], []
    for text, known in zip(texts.to_pylist(), each_text(texts), strict=True):
        counts.append(measures(text or b"", known))
        names.append(list({name for name in line_names(text or b"") if name is not None}))
    columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)] or [pa.array([], pa.int64())] * len(COUNTS)
    return pa.StructArray.from_arrays([*columns, pa.array(names, pa.list_(pa.int64()))], [*COUNTS, "lines"])


def _without(texts, frequent):
    """Each text without the lines whose names are listed for it, and the number of words in these."""
    import pyarrow as pa

    kept, gone = [], []
    for text, names in zip(texts.to_pylist(), frequent.to_pylist(), strict=True):
        text, removed = text or b"", 0
        if names:
            drop, left = set(names), []
            for line, name in zip(text.split(b"\n"), line_names(text), strict=True):
                if name in drop:
                    removed += len(line.split())
                else:
                    left.append(line)
            text = b"\n".join(left)
        kept.append(text)
        gone.append(removed)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(gone, pa.int64())], ["text", "n_removed"])


def line_frequency(docs: DataFrame, host: str = "source", most_docs: int = 20, most_share: float = 0.02, least_words: int = 10, least_left: float = 0.3) -> DataFrame:
    """One row per document: doc_id, text, the five measures, n_boilerplate, base_failed, kept.

    A normalised line is boilerplate on a host when more than ``most_docs`` documents there, and
    more than ``most_share`` of them, hold it; exact copies of a text count as one document, so a
    text isn't taken for boilerplate because it was copied. ``text`` comes back without such lines, the
    others as they were; ``n_boilerplate`` counts the words removed with them. The five measures are those of the text as given.
    ``base_failed`` marks documents of fewer than ``least_words`` words, or with over 20% of
    their words in five-word runs that occur twice. ``kept`` asks for more: without its boilerplate the
    document must still have ``least_words`` words and ``least_left`` of its words.

    Null and empty texts have no words, come back empty and fail. Documents without a host form one
    host. Rows without a doc_id don't count for what is boilerplate, but lose it too; ids are expected to be unique. An empty table
    gives an empty table; other columns are ignored.
    """
    body = F.col("text").cast("binary")
    read = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.md5(body).alias("copy"), F.arrow_udf(_described, "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,lines:array<bigint>>")(body).alias("d"))
    known = stage(read.select("doc_id", "text", "host", "copy", "d.*"), "described")
    firsts = known.groupBy("host", "copy").agg(F.min("doc_id").alias("doc_id"))
    sizes = firsts.groupBy("host").agg(F.count("*").alias("docs"))
    counted = known.join(firsts, ["host", "copy", "doc_id"], "left_semi").select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    common = counted.filter(F.col("n") > most_docs).join(sizes, "host").filter(F.col("n") > most_share * F.col("docs"))
    # One row per host, with 1 / most_share times the lines of a mean document there at most.
    listed = stage(common.groupBy("host").agg(F.collect_list("line").alias("common")), "common-lines")
    cut = known.join(listed, "host", "left").withColumn("cut", F.arrow_udf(_without, "struct<text:binary,n_removed:bigint>")(body, F.array_intersect("lines", "common")))
    result = cut.withColumns({"text": F.col("cut.text").cast("string"), "n_boilerplate": F.col("cut.n_removed")})
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate")
    return result.select("doc_id", "text", *COUNTS, "n_boilerplate", failed.alias("base_failed"), (~failed & (left >= least_words) & (left >= least_left * F.col("n_words"))).alias("kept"))
