"""Hard negatives for contrastive training: vectors of other labels that score almost as high as a true match.

Scores are exact integer inner products, found by table lookups after the method of the Four
Russians. Every vector is quantised and stored as bit planes, each packed into one byte for eight
dimensions. For an anchor, the sums of all subsets of its components are tabulated for every
eight dimensions; a plane's byte then picks the sum of those components whose bit it holds, and
adding and doubling from the highest plane down gives the whole inner product.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.llm.shared import stage

# Anchors that are scored together; their tables and sums stay in the processor's cache.
TOGETHER = 64
# Rows that are scored before the next ones are read.
SLICE = 2048


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """(row, plane, byte) of whole numbers in two's complement; a byte holds eight dimensions."""
    return np.stack([np.packbits((values >> p & 1).astype(np.uint8), axis=1, bitorder="little") for p in range(planes)], axis=1)


def from_planes(bits: np.ndarray) -> np.ndarray:
    """The whole numbers behind :func:`bit_planes`, padded with zeros to full bytes."""
    weights = 1 << np.arange(bits.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("npd,p->nd", np.unpackbits(bits, axis=2, bitorder="little"), weights)


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """(byte, subset, anchor): for every eight components of each anchor, the sums of all their subsets."""
    parts = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(parts), 256, len(anchors)), kind)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + parts[:, i, None]
    return sums


def scores(sums: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor) of the rows behind ``bits`` with the anchors behind ``sums``."""
    made = np.zeros((len(bits), sums.shape[2]), sums.dtype)
    found = np.empty((min(SLICE, len(bits)), sums.shape[2]), sums.dtype)
    for start in range(0, len(bits), SLICE):
        total, rows = made[start : start + SLICE], bits[start : start + SLICE]
        for plane in reversed(range(bits.shape[1])):
            total *= 2
            for group, table in enumerate(sums):
                total += np.take(table, rows[:, plane, group], axis=0, out=found[: len(rows)], mode="clip")
            if plane == bits.shape[1] - 1:
                np.negative(total, out=total)
    return made


def _read(rows, planes: int):
    """ids, labels and bit planes of an Arrow table, in order of the ids."""
    rows = rows.sort_by("id")
    bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint8)
    return rows.column("id").to_numpy(), rows.column("label").to_numpy(), bits.reshape(rows.num_rows, planes, -1)


def _top(column: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` highest scores are, ties in order of ``ids``."""
    least = np.partition(column, -count)[-count] if len(column) > count else column.min(initial=0)
    at = np.flatnonzero(column >= least)
    return at[np.lexsort((ids[at], -column[at]))][:count]


def _numbered(keys: list[str], order: list, count: int, rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: str = "vec_id % 100 = 0", scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80, block: int = 16384
) -> DataFrame:
    """One row per anchor, positive and negative: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Components become whole numbers, ``floor(scale * x)``, and a score is the inner product of two
    such vectors. Anchors are the rows that meet the SQL condition ``anchors``. The positives of an
    anchor are its ``positives`` highest-scoring other rows of the same label. Its negatives for a
    positive are the ``negatives`` highest-scoring rows of another label that score at most as high as
    the positive and at least ``least_percent`` percent of that. Ties go to the smaller vec_id.

    Every anchor is scored against every row, in cells of at most about ``block`` anchors and as many
    rows, so memory doesn't depend on the table or on the sizes of labels. Larger blocks
    move less data on very large tables.

    Rows without a vec_id or label, and those whose vector is null or holds a null or non-finite
    component, take no part. Shorter vectors count as padded with zeros. Rows with one vec_id count as
    one row, that with the smallest label. Other columns are ignored, and an empty table gives an
    empty table. Vectors so large that scores might not fit 64 bits are an error.
    """
    import pyarrow as pa

    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("v"), F.expr(anchors).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & finite)
    size, low, high = rows.agg(F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    width = 8 * max(1, math.ceil((size or 0) / 8))
    low, high = math.floor(scale * (low or 0)), math.floor(scale * (high or 0))
    planes = max(high.bit_length(), (~low).bit_length() if low < 0 else 0) + 1
    bound = width * max(-low, high, 1) ** 2
    if 100 * bound >= 1 << 63:
        raise ValueError("inner products of these vectors may not fit 64-bit integers; use a smaller scale")
    kind = np.int32 if bound < 1 << 30 else np.int64

    @F.arrow_udf("binary")
    def pack(lists):
        sizes = np.diff(lists.offsets.to_numpy())
        values = np.zeros((len(lists), width))
        values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
        return pa.array([row.tobytes() for row in bit_planes(np.floor(values * scale).astype(np.int64), planes)], pa.binary())

    one = F.min(F.struct("label", "bits", "asks")).alias("row")
    index = stage(rows.select("id", "label", "asks", pack("v").alias("bits")).groupBy("id").agg(one).select("id", "row.*"), "bit-planes")
    asking = index.filter("asks").drop("asks")
    across, down = (max(1, math.ceil(n / block)) for n in index.agg(F.count_if("asks"), F.count("*")).first())

    def in_cells(asked: DataFrame, compare, schema: str) -> DataFrame:
        """``compare`` run on each block of anchors with each block of rows."""
        left = asked.withColumn("x", F.pmod(F.xxhash64("id"), F.lit(across))).withColumn("y", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
        right = index.drop("asks").withColumn("y", F.pmod(F.xxhash64("id"), F.lit(down))).withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
        tasks = min(4 * across * down, 100_000)
        left, right = (side.withColumns({k: F.col(k).cast("long") for k in "xy"}).repartition(tasks, "x", "y").groupBy("x", "y") for side in (left, right))
        return left.cogroup(right).applyInArrow(compare, schema)

    def closest(asked: pa.Table, given: pa.Table) -> pa.Table:
        made = [(np.empty(0, np.int64),) * 3]
        if asked.num_rows and given.num_rows:
            (anchor, own, codes), (ids, labels, bits) = _read(asked, planes), _read(given, planes)
            parts = from_planes(codes)
            for label in np.unique(own):
                mine, same = np.flatnonzero(own == label), np.flatnonzero(labels == label)
                for start in range(0, len(mine), TOGETHER):
                    some = mine[start : start + TOGETHER]
                    for a, column in zip(anchor[some], scores(subset_sums(parts[some], kind), bits[same]).T, strict=True):
                        others = ids[same] != a
                        column, names = column[others], ids[same][others]
                        top = _top(column, names, positives)
                        made.append((np.full(len(top), a), names[top], column[top].astype(np.int64)))
        return pa.table(dict(zip(["anchor", "id", "score"], map(np.concatenate, zip(*made, strict=True)), strict=True)))

    def nearly(asked: pa.Table, given: pa.Table) -> pa.Table:
        made = [(np.empty(0, np.int64),) * 5]
        if asked.num_rows and given.num_rows:
            asked = asked.sort_by("id")
            (anchor, own, codes), (ids, labels, bits) = _read(asked, planes), _read(given, planes)
            parts, matches = from_planes(codes), asked.column("matches").to_pylist()
            for start in range(0, len(anchor), TOGETHER):
                some = range(start, min(start + TOGETHER, len(anchor)))
                for a, column in zip(some, scores(subset_sums(parts[some], kind), bits).T, strict=True):
                    limits = [(m["id"], m["score"], -(-least_percent * m["score"] // 100)) for m in matches[a]]
                    at = np.flatnonzero((column >= min(x[2] for x in limits)) & (column <= max(x[1] for x in limits)) & (labels != own[a]))
                    at = at[np.lexsort((ids[at], -column[at]))]
                    ordered = column[at].astype(np.int64)
                    for match, score, least in limits:
                        first = np.searchsorted(-ordered, -score)
                        top = slice(first, max(first, min(first + negatives, int(np.searchsorted(-ordered, -least, "right")))))
                        n = top.stop - top.start
                        made.append((np.full(n, anchor[a]), np.full(n, match), ids[at[top]], np.full(n, score), ordered[top]))
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table(dict(zip(names, map(np.concatenate, zip(*made, strict=True)), strict=True)))

    best = _numbered(["anchor"], [F.desc("score"), "id"], positives, in_cells(asking, closest, "anchor long, id long, score long"))
    matches = best.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("matches"))
    matched = stage(asking.join(matches, F.col("id") == F.col("anchor")).drop("anchor"), "anchors")
    found = in_cells(matched, nearly, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    ranked = _numbered(["anchor_id", "positive_id"], [F.desc("negative_score"), "negative_id"], negatives, found)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
