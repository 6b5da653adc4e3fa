"""Near-duplicate texts by weighted MinHash over multisets of word shingles.

A text is the multiset of its runs of five words; two texts are near duplicates when the sum of the
smaller counts over the sum of the larger ones is 0.8 or more.

The signature is a BagMinHash. Every shingle owns one Poisson process per range of weights: the
ranges double in width (0-1, 1-2, 2-4, 4-8, ...), a process is as fast as its range is wide, and
each of its points falls on one weight in the range. A text meets the points below its own counts,
and each register keeps the earliest point dealt to it. Two texts then agree in a register with a
probability equal to their weighted similarity, and a text draws only the few points that can be
earliest, however many shingles or repeats it has.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.shared import components, each_cell, in_cells, smallest_reachable, stage
from spindle.llm.words import BASE, each_text, fingerprints, long_lists, mix, window_names

# Texts of similarity 0.8 share a band of five registers with probability 0.33, so none of 32 with
# probability 0.000003.
BANDS = 32
ROWS = 5
# Registers in which two texts agree estimate their similarity. A pair right at the threshold
# falls this many spreads below it, and goes uncompared, with probability 0.0001.
SPREADS = 4.0
# Rows of a band that one task compares with as many others.
BLOCK = 2000
# Bytes of texts that one task compares with as many others.
TEXT_BLOCK = 8 << 20
TEXTS_AT_ONCE = 64
# Rounds of comparisons with one member of each band.
ROUNDS = 3


def shingles(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and counts of the runs of ``width`` words; a shorter text is one run."""
    return np.unique(window_names(words, min(width, len(words))) if len(words) else words, return_counts=True)


def signatures(names: np.ndarray, counts: np.ndarray, owner: np.ndarray, texts: int, size: int, reach: float = 4.0) -> np.ndarray:
    """For each text the earliest point of each of ``size`` registers, as 64-bit names of the points.

    ``names``, ``counts`` and ``owner`` hold the shingles of all texts; every text has at least one.
    """
    parts = [(mix(names), owner, np.zeros(len(names)), np.ones(len(names)), counts)]
    start = 1
    while (more := counts > start).any():
        n = np.full(int(more.sum()), float(start))
        parts.append((mix(names[more] + np.uint64(start)), owner[more], n, n, counts[more]))
        start *= 2
    key, text, low, width, most = (np.concatenate(x) for x in zip(*parts, strict=True))
    # So many points fill all registers of a text nearly always; otherwise look further below.
    horizon = (size * (math.log(size) + reach) / np.bincount(owner, counts, texts))[text]
    time, step, found = np.zeros(len(key)), 0, []
    while len(key):
        step += 1
        draw = mix(key + np.uint64(step * int(BASE) % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width
        live = time < horizon
        key, text, low, width, most, horizon, time, draw = (x[live] for x in (key, text, low, width, most, horizon, time, draw))
        place = mix(draw)
        met = low + np.floor((place >> np.uint64(32)).astype(float) * 2.0**-32 * width) < most
        register = text * size + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        found.append((time[met], register[met], draw[met]))
    time, register, draw = (np.concatenate(x) for x in zip(*found, strict=True))
    earliest = np.full(texts * size, np.inf)
    np.minimum.at(earliest, register, time)
    best = time == earliest[register]
    result = np.zeros(texts * size, np.uint64)
    result[register[best]] = draw[best]
    result = result.reshape(texts, size)
    open_ = np.flatnonzero(np.isinf(earliest).reshape(texts, size).any(1))
    if len(open_):
        some = np.isin(owner, open_)
        result[open_] = signatures(names[some], counts[some], np.searchsorted(open_, owner[some]), len(open_), size, 2 * reach + math.log(size))
    return result


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets given as sorted names and counts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    total = int(a[1].sum() + b[1].sum()) - shared
    return shared / total if total else 0.0


def _bands(width: int):
    @F.arrow_udf("struct<bands:array<bigint>,registers:binary>")
    def bands(texts):
        import pyarrow as pa

        result, registers = [np.empty(0, np.uint64)] * len(texts), [b""] * len(texts)
        held: list[tuple[int, np.ndarray, np.ndarray]] = []

        def flush() -> None:
            sizes = [len(names) for _, names, _ in held]
            owner = np.repeat(np.arange(len(held)), sizes)
            made = signatures(np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]), owner, len(held), BANDS * ROWS)
            short = made.astype(np.uint16)
            rows = short.reshape(len(held), BANDS, ROWS).astype(np.uint64)
            keys = np.arange(BANDS, dtype=np.uint64)[None]
            for r in range(ROWS):
                keys = mix(keys * BASE + rows[:, :, r])
            for (i, _, _), bands_of, own in zip(held, keys, short, strict=True):
                result[i], registers[i] = bands_of, own.tobytes()
            held.clear()

        for i, words in enumerate(each_text(texts)):
            if len(words):
                held.append((i, *shingles(words, width)))
                if len(held) >= TEXTS_AT_ONCE:
                    flush()
        if held:
            flush()
        return pa.StructArray.from_arrays([long_lists(result), pa.array(registers, pa.binary())], ["bands", "registers"])

    return bands


def needed(least: float) -> float:
    """In how many registers texts of similarity ``least`` agree at the least."""
    return BANDS * ROWS * least - SPREADS * math.sqrt(BANDS * ROWS * least * (1 - least))


def unpacked(registers: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(registers), np.uint16).reshape(-1, BANDS * ROWS)


class Multisets:
    """Shingles of some texts, laid out so that one text is compared with many at once."""

    def __init__(self, texts: list[bytes], width: int):
        made = [shingles(fingerprints(text), width) for text in texts]
        names, self.codes = np.unique(np.concatenate([names for names, _ in made]), return_inverse=True)
        self.counts = np.concatenate([counts for _, counts in made])
        self.ends = np.cumsum([len(names) for names, _ in made])
        self.starts = self.ends - [len(names) for names, _ in made]
        self.totals = np.array([counts.sum() for _, counts in made])
        self.own = np.zeros(len(names), np.int64)

    def similarities(self, a: int, others: np.ndarray) -> np.ndarray:
        """Weighted Jaccard similarity of text ``a`` to each of ``others``."""
        codes = self.codes[self.starts[a] : self.ends[a]]
        self.own[codes] = self.counts[self.starts[a] : self.ends[a]]
        sizes = self.ends[others] - self.starts[others]
        firsts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[others] - firsts, sizes)
        shared = np.add.reduceat(np.minimum(self.own[self.codes[at]], self.counts[at]), firsts)
        self.own[codes] = 0
        return shared / (self.totals[a] + self.totals[others] - shared)


def _alike(least: float, width: int | None = None):
    """Links between the texts of a cell that are in different groups: each text and the smallest id it reaches.

    Texts are linked when their registers don't rule out a similarity of ``least``; with ``width``,
    only when their shingles have it.
    """

    def compare(batches):
        import pyarrow as pa

        for rows in each_cell(batches):
            ids, groups, part = (rows.column(c).to_numpy() for c in ("id", "g", "part"))
            registers = unpacked(rows.column("registers").to_pylist())
            x, y = (rows.column(c)[0].as_py() for c in "xy")
            texts = Multisets(rows.column("body").to_pylist(), width) if width else None
            right, links = np.flatnonzero(part == y), []
            for a in np.flatnonzero(part == x):
                others = right[groups[right] != groups[a]]
                others = others[np.count_nonzero(registers[others] == registers[a], 1) >= needed(least)]
                if texts and len(others):
                    others = others[texts.similarities(a, others) >= least]
                links.append((np.full(len(others), a), others))
            i, j = (np.concatenate(side) for side in zip(*links, strict=True)) if links else (np.empty(0, np.int64),) * 2
            some = np.unique(np.concatenate([i, j]))
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(smallest_reachable(ids, i, j)[some])], ["a", "b"])

    return compare


def _linked(width: int, least: float):
    @F.arrow_udf("boolean")
    def linked(left, right, left_registers, right_registers):
        import pyarrow as pa

        # Members of a large group are compared with many others.
        seen = lru_cache(512)(lambda text: shingles(fingerprints(text), width))
        near = np.count_nonzero(unpacked(left_registers.to_pylist()) == unpacked(right_registers.to_pylist()), 1) >= needed(least)
        for i in np.flatnonzero(near):
            near[i] = similarity(seen(left[i].as_py()), seen(right[i].as_py())) >= least
        return pa.array(near)

    return linked


def near_duplicates(docs: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """One row per document: doc_id, component_id (smallest doc_id of its group), kept.

    A group joins texts that are linked directly or through others. Exact copies are folded
    into one text first. Texts that share a band are then compared with one member of the band,
    chosen at random anew in each of three rounds, so a large group costs a few comparisons per text, not
    one per pair. At last, the registers of all texts of different groups that still share a band are
    compared, in blocks, and then those texts that are alike by their registers, directly or through
    others. No band has a size limit.

    Null texts and texts without words stand alone. Rows without a doc_id are left out; rows that
    share one give one row. An empty table gives an empty table; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("body")).filter("id IS NOT NULL")
    signed = stage(texts.select("id", F.md5("body").alias("copy"), _bands(width)("body").alias("made")).select("id", "copy", "made.*"), "signatures")
    some = signed.filter(F.size("bands") > 0)
    firsts = some.groupBy("copy").agg(F.min("id").alias("first"))
    rows = some.join(firsts, F.col("id") == F.col("first"), "left_semi").select("id", F.explode("bands").alias("band"))
    full = rows.groupBy("band").agg(F.min("id").alias("x"), F.max("id").alias("y")).filter("x < y").select("band")
    members = stage(rows.join(full, "band"), "shared-bands")
    registers = signed.select("id", "registers").dropDuplicates(["id"])
    bodies = stage(texts.join(members.select("id").distinct(), "id").dropDuplicates(["id"]).join(registers, "id"), "candidate-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        other = bodies.select(F.col("id").alias("other"), F.col("body").alias("body2"), F.col("registers").alias("registers2"))
        both = pairs.join(bodies, "id").join(other, "other").filter(_linked(width, least)("body", "body2", "registers", "registers2"))
        return stage(both.select(F.col("id").alias("a"), F.col("other").alias("b")), "near-links")

    def grouped() -> DataFrame:
        return members.join(groups, F.col("id") == F.col("node"), "left").select("id", "band", F.coalesce("component", "id").alias("g"))

    # Made by Spark alone: rows from the driver, even none, would start further Python workers on each executor.
    groups = texts.sparkSession.range(0).select(F.col("id").alias("node"), F.col("id").alias("component"))
    links = None
    for again in range(ROUNDS):
        own = grouped()
        chosen = own.groupBy("band").agg(F.min(F.struct(F.xxhash64("id", F.lit(again)).alias("h"), "id", "g")).alias("c"), F.min("g").alias("x"), F.max("g").alias("y")).filter("x < y")
        new = linked(own.join(chosen, "band").filter("g <> c.g").select("id", F.col("c.id").alias("other")).distinct())
        links = new if links is None else links.unionByName(new)
        groups = components(links)
    own = grouped()
    apart = own.join(own.groupBy("band").agg(F.min("g").alias("x"), F.max("g").alias("y")).filter("x < y").select("band"), "band")
    alike = stage(in_cells(apart.join(registers, "id"), ["band"], BLOCK).drop("band").mapInArrow(_alike(least), "a bigint, b bigint"), "alike")
    near = components(alike).withColumnRenamed("component", "near")
    near = near.unionByName(near.select(F.col("near").alias("node"), "near").distinct())
    left = near.join(bodies, F.col("node") == F.col("id")).join(groups, "node", "left").select("id", "near", F.coalesce("component", "id").alias("g"), "registers", "body")
    last = stage(in_cells(left, ["near"], TEXT_BLOCK, "length(body)").mapInArrow(_alike(least, width), "a bigint, b bigint"), "near-links")
    groups = components(links.unionByName(last))
    group = firsts.join(groups, F.col("first") == F.col("node"), "left").select("copy", F.coalesce("component", "first").alias("component"))
    result = signed.select("id", F.when(F.size("bands") > 0, F.col("copy")).alias("copy")).dropDuplicates(["id"]).join(group, "copy", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias("doc_id"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
