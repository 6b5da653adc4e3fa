"""Draw the documents that look most like a target collection, by importance weights with random noise.

Runs of words are hashed into buckets. A bucket's gain says how much more frequent it is in the
target than in the documents; a document's weight is the mean gain of its runs. Adding noise of
the Gumbel distribution and taking the highest scores draws documents without replacement in
proportion to the exponentials of their weights. The cutoff is found without sorting all scores: a sketch
of their quantiles gives a narrow bracket, exact counts outside of it confirm or widen it, and only
the rows within are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.shared import stage
from spindle.operators.numbering import number_within

# What stays of each byte: ASCII letters in lower case, digits and all bytes beyond ASCII; others separate words.
KEPT = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
# Bytes of a text that are split at a time.
PIECE = 1 << 20
REMEMBERED = 250_000
# First width of the bracket on either side of the wanted share, and the precision of the sketch.
MARGIN = 0.002
ACCURACY = 10_000


class _Buckets(dict):
    """Buckets of word runs, each computed once while it is remembered."""

    def __init__(self, count: int):
        self.count = count

    def __missing__(self, run: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[run] = crc32(run) % self.count
        return bucket


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a piece of about ``PIECE`` bytes at a time."""
    start = 0
    while start < len(text):
        end = start + PIECE
        # A piece ends where a word does.
        while end < len(text) and KEPT[text[end]] != 32:
            end += 1
        yield text[start:end].translate(KEPT).split()
        start = end


def runs_of(text: bytes | None, longest: int, buckets: _Buckets) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every run of 1 to ``longest`` of them."""
    count, found, before = 0, [], []
    for words in _pieces(text or b""):
        count += len(words)
        found.append(np.fromiter(map(buckets.__getitem__, words), np.int64, len(words)))
        if longest > 1:
            joined = before + words
            for n in range(2, longest + 1):
                # Runs that end within this piece.
                first = max(0, len(before) - n + 1)
                runs = [b" ".join(joined[i : i + n]) for i in range(first, len(joined) - n + 1)]
                found.append(np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs)))
            before = joined[1 - longest :]
    return count, np.concatenate(found) if found else np.empty(0, np.int64)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket; one number a bucket reaches the driver."""

    def count(batches):
        import pyarrow as pa

        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(runs_of(text.as_py(), longest, known)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counted = np.zeros(buckets, np.int64)
    rows = texts.select(F.col("text").cast("string").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():
        counted[bucket] = n
    return counted


def gains(given: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in ``wanted`` than in ``given``."""
    size, s, t = len(given), float(given.sum()), float(wanted.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + size) / ((a + 1) * (t + size)))) for a, b in zip(given.tolist(), wanted.tolist(), strict=True)], np.int64)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``number`` from the highest score down, ties by doc_id; no task sorts more than one score."""
    return number_within(rows.withColumn("all", F.lit(0)), "all", "doc_id", chunk=-F.col("score")).drop("all")


def cutoff(scored: DataFrame, percent: int) -> tuple[int, tuple | None]:
    """How many rows ``percent`` of them are, rounded down, and (score, doc_id) of the last one drawn."""
    share = 1 - percent / 100
    sketch = F.percentile_approx("score", F.array(F.lit(max(0.0, share - MARGIN)), F.lit(min(1.0, share + MARGIN))), F.lit(ACCURACY))
    count, ends = scored.agg(F.count("*"), sketch).first()
    wanted = percent * count // 100
    if not wanted:
        return 0, None
    low, high = ends
    step = max(1, high - low)
    while True:
        above, reached = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < wanted <= reached:
            break
        low, high, step = low - step * (reached < wanted), high + step * (above >= wanted), 2 * step
    last = _numbered(scored.filter(F.col("score").between(low, high))).filter(F.col("number") == wanted - above).first()
    return wanted, (last.score, last.doc_id)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, buckets: int = 10_000, longest: int = 1, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank.

    Both tables have a ``text``. Words are runs of ASCII letters and digits, in lower case, and of characters
    beyond ASCII. ``n_features`` counts the runs of 1 to ``longest`` words, ``weight`` is their mean gain
    in thousandths, rounded down (0 without any), and ``score`` adds noise that depends on ``seed`` and doc_id
    alone. Of the documents with ``least_words`` words or more, ``percent`` percent are drawn: those with the
    highest scores, ties by smaller doc_id. ``rank`` numbers them from 1 and is null for all others.

    A null text counts as empty, and a null doc_id takes the noise of an empty one. Repeated rows are drawn
    one by one. Other columns are ignored. An empty target weighs all buckets against nothing, and an
    empty table gives an empty table.
    """
    import pyarrow as pa

    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    @F.arrow_udf("struct<words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts):
        known, rows = _Buckets(buckets), []
        for text in texts:
            words, runs = runs_of(text.as_py(), longest, known)
            rows.append((words, len(runs), int(gain[runs].sum()) // len(runs) if len(runs) else 0))
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    luck = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    read = docs.select("doc_id", weigh(F.col("text").cast("string").cast("binary")).alias("t"), luck.alias("luck"))
    score = F.col("t.weight") + F.floor(-1000 * F.log(-F.log("luck")))
    scored = stage(read.select("doc_id", "t.*", score.cast("long").alias("score")), "importance")
    eligible = F.col("words") >= least_words
    wanted, last = cutoff(scored.filter(eligible), percent)
    if not wanted:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    reaches = (F.col("score") > last[0]) | ((F.col("score") == last[0]) & (F.col("doc_id").isNull() | (F.col("doc_id") <= F.lit(last[1])) if last[1] is not None else F.col("doc_id").isNull()))
    drawn = eligible & F.coalesce(reaches, F.lit(False))
    ranked = _numbered(scored.filter(drawn)).withColumn("rank", F.when(F.col("number") <= wanted, F.col("number")))
    columns = ["doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank")]
    return ranked.select(columns).unionByName(scored.filter(~drawn).withColumn("rank", F.lit(None)).select(columns))
