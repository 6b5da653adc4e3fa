"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

Each unit vector is turned by random rotations. The signs of its turned coordinates are its code;
the inner product of the vector with its own code is stored beside it as a correction factor, and
so are its coordinates in the first rotation, in a byte each.

1. Vectors that agree in all bits of at least one of several short parts of their codes meet. For
   them, the code of one and the coordinates of the other, divided by the correction factor,
   estimate their inner product without bias and with a known spread.
2. Only vectors with a pair whose upper confidence bound reaches the threshold are read again
   and compared in double precision, where such pairs met.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.shared import components, in_cells, smallest_reachable, stage

# Chance that a pair right at the threshold shares no key.
MISSED = 1e-5
# Width of the confidence bound: an estimate is this many spreads too low in fewer than one of a million pairs.
SPREADS = 5.0
# Most rows of a key that one task compares with as many others.
BLOCK = 2000
# Rows that are compared at once: small cells together, large ones slice by slice.
SLICE = 256


def rotations(size: int, count: int, seed: int = 7) -> np.ndarray:
    """``count`` random orthogonal matrices side by side, the same in every task."""
    rng = np.random.default_rng(seed)
    return np.hstack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(count)])


def key_plan(rows: int, least: float) -> tuple[int, int]:
    """Bits of a key and number of keys: buckets stay small as the table grows, recall stays put."""
    bits = max(6, math.ceil(math.log2(max(rows, 2))) - 4)
    agree = (1 - math.acos(min(1.0, least)) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-agree))


def sketch(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """A unit vector's code, its coordinates in the first rotation in steps, the size of a step, and the correction factor."""
    turned = unit @ turn
    first = turned[: len(unit)]
    step = np.abs(first).max() / 127
    return np.packbits(turned > 0), np.rint(first / step).astype(np.int8), step, np.abs(first).sum() / math.sqrt(len(unit))


def keys_of(codes: np.ndarray, bits: int, count: int) -> np.ndarray:
    """``count`` keys per row, from successive bits of its code."""
    signs = np.unpackbits(codes, axis=1, count=bits * count).reshape(len(codes), count, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def upper_bounds(codes: np.ndarray, factors: np.ndarray, coordinates: np.ndarray, steps: np.ndarray, least: float) -> np.ndarray:
    """For each code (row) and vector (column) an upper bound of their inner product, if that is ``least`` or more.

    The estimate's spread shrinks as the vectors near each other, so the one at ``least`` serves for all above.
    """
    size = coordinates.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = (signs / (math.sqrt(size) * factors[:, None])).astype(np.float32) @ (coordinates * steps[:, None]).astype(np.float32).T
    beside = np.sqrt(np.maximum(1 - factors**2, 0) / max(size - 1, 1) * (1 - max(least, 0) ** 2))
    return estimate + (SPREADS * (beside + steps.max() / math.sqrt(12)) / factors + 1e-5)[:, None].astype(np.float32)


def _whole_cells(batches: Iterable) -> Iterator:
    """Rows in order of ``cell`` as Arrow tables of about SLICE rows, or more where a cell has more."""
    import pyarrow as pa

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        cells, start = rows.column("cell").to_numpy(), 0
        for cut in (np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist():
            if cut - start >= SLICE:
                yield rows.slice(start, cut - start)
                start = cut
        held = rows.slice(start)
    if held is not None:
        yield held


def _by_size(rows) -> Iterator:
    """``rows`` by the number of components of their vectors, as each cell holds only vectors of one."""
    import pyarrow.compute as pc

    for size in pc.unique(rows.column("size")).to_pylist():
        yield size, rows.filter(pc.equal(rows.column("size"), size)).combine_chunks()


def _matrix(column, kind: type) -> np.ndarray:
    """A binary column whose values have equal lengths."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _comparable(rows, some: slice) -> np.ndarray:
    """Which of the rows in ``some`` (rows) and of all rows (columns) are to be compared in their cell, each pair once."""
    cells, part, at = rows.column("cell").to_numpy(), rows.column("part").to_numpy(), np.arange(len(rows))
    within = (rows.column("x").to_numpy() == rows.column("y").to_numpy())[some, None]
    return (cells[some, None] == cells) & (at[some, None] < at) & (within | (part[some, None] != part))


def _unit(vectors: list) -> np.ndarray:
    x = np.array(vectors, np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _usable(value) -> bool:
    return value is not None and len(value) > 0 and None not in value and bool(np.isfinite(value).all()) and any(value)


def near_vectors(table: DataFrame, least: float = 0.98, block: int = BLOCK) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors with equal labels are linked when their cosine is at least ``least``. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest vec_id reachable
    over links, and ``kept`` marks the row that bears it. Equal vectors are compared once and
    counted as often as they occur. A key that many vectors share is split into blocks that are
    compared pair by pair in separate tasks, so no task holds more than two blocks.

    Vectors that are null, empty, zero or hold null or non-finite components, and rows without
    a label, link with nothing, nor do vectors of different lengths. Rows without a vec_id are
    left out; ids are expected to be unique. An empty table gives an empty table.
    """
    import pyarrow as pa

    def digest(values):
        import xxhash

        return pa.array([xxhash.xxh3_128_digest((np.array(v, np.float64) + 0.0).tobytes()) if _usable(v) else None for v in values.to_pylist()], pa.binary())

    rows = table.filter("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").cast("array<double>").alias("v"))
    known = stage(rows.withColumn("same", F.when(F.col("label").isNotNull(), F.arrow_udf(digest, "binary")("v"))), "vectors")
    usable = known.filter("same IS NOT NULL")
    firsts = usable.groupBy("label", "same").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = stage(usable.join(firsts, (F.col("id") == F.col("first")), "left_semi").join(firsts.select("first", "copies"), F.col("id") == F.col("first")).drop("first", "same"), "distinct-vectors")
    bits, count = key_plan(distinct.count(), least)

    def sketches(values):
        codes, coordinates, steps, factors, keys, made = [], [], [], [], [], {}
        for v in values.to_pylist():
            if len(v) not in made:
                made[len(v)] = rotations(len(v), math.ceil(bits * count / len(v)))
            code, coordinate, step, factor = sketch(_unit([v])[0], made[len(v)])
            codes.append(code.tobytes())
            coordinates.append(coordinate.tobytes())
            steps.append(step)
            factors.append(factor)
            keys.append(keys_of(code[None], bits, count)[0].tolist())
        columns = [pa.array(codes, pa.binary()), pa.array(coordinates, pa.binary()), pa.array(steps, pa.float64()), pa.array(factors, pa.float64()), pa.array(keys, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["code", "coordinates", "step", "factor", "keys"])

    def meet_first(codes: np.ndarray, turns: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Which pairs share no earlier key: a pair that shares several counts under the first of them."""
        keys = keys_of(codes, bits, count)
        parts = [(keys[i[k : k + 100_000]] == keys[j[k : k + 100_000]]).argmax(1) for k in range(0, len(i), 100_000)]
        return np.concatenate(parts or [np.empty(0, int)]) == turns[i]

    def undecided(batches):
        for _, rows in (sized for table in _whole_cells(batches) for sized in _by_size(table)):
            codes, coordinates = _matrix(rows.column("code"), np.uint8), _matrix(rows.column("coordinates"), np.int8)
            steps, factors, turns = (rows.column(name).to_numpy() for name in ("step", "factor", "turn"))
            near = np.zeros(len(rows), bool)
            for start in range(0, len(rows), SLICE):
                some = slice(start, start + SLICE)
                i, j = np.nonzero(_comparable(rows, some) & (upper_bounds(codes[some], factors[some], coordinates, steps, least) >= least))
                i += start
                new = meet_first(codes, turns, i, j) if len(i) else np.empty(0, bool)
                near[i[new]] = near[j[new]] = True
            yield from rows.filter(pa.array(near)).select(["id", "cell", "turn", "part", "x", "y"]).to_batches()

    def compare(batches):
        for _, rows in (sized for table in _whole_cells(batches) for sized in _by_size(table)):
            ids, copies, turns = (rows.column(name).to_numpy() for name in ("id", "copies", "turn"))
            units, codes = _unit(rows.column("v").to_pylist()), _matrix(rows.column("code"), np.uint8)
            links, ends = np.zeros(len(ids), np.int64), [np.empty((2, 0), int)]
            for start in range(0, len(rows), SLICE):
                some = slice(start, start + SLICE)
                i, j = np.nonzero(_comparable(rows, some) & (units[some] @ units.T >= least))
                i += start
                new = meet_first(codes, turns, i, j) if len(i) else np.empty(0, bool)
                i, j = i[new], j[new]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                # As many links as rows say who reaches whom.
                reached = smallest_reachable(np.arange(len(ids)), i, j)
                joined = np.flatnonzero(reached != np.arange(len(ids)))
                ends.append(np.stack([joined, reached[joined]]))
            some = links > 0
            reached = smallest_reachable(ids, *np.hstack(ends))
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(reached[some])], ["id", "links", "least"])

    kind = "struct<code:binary,coordinates:binary,step:double,factor:double,keys:array<bigint>>"
    sketched = stage(distinct.select("id", "label", F.size("v").alias("size"), F.arrow_udf(sketches, kind)("v").alias("s")).select("id", "label", "size", "s.*"), "vector-codes")
    keyed = sketched.select("id", "label", "size", "code", "coordinates", "step", "factor", F.posexplode("keys").alias("turn", "key"))
    placed = in_cells(keyed, ["label", "size", "turn", "key"], block).drop("label", "key")
    left_open = placed.mapInArrow(undecided, "id bigint, cell bigint, turn int, part int, x int, y int")
    again = left_open.join(distinct.select("id", "copies", "v"), "id").join(sketched.select("id", "size", "code"), "id")
    found = stage(again.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "id bigint, links bigint, least bigint"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    per_first = firsts.join(counts, F.col("first") == F.col("id"), "left").join(groups, F.col("first") == F.col("node"), "left")
    per_first = per_first.select("label", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    result = known.select("id", "label", "same").join(per_first, ["label", "same"], "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
