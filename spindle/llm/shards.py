"""Write token sequences in their training order, as shards that a trainer reads from front to back.

Documents are joined end to end and cut into sequences of equal length. A keyed permutation of
0..n-1 gives each sequence its slot in the training order without sorting or storing a shuffle: a
Feistel network permutes a power of four, and a slot beyond the table is sent through it again until
it falls inside (cycle-walking). Each shard is one range of slots. All records have the same
number of bytes, so the record of slot s begins at byte (s mod per_shard) * stride of shard
s div per_shard, and a stopped run resumes from the slot alone.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.shared import brief_shuffles, stage
from spindle.llm.tokenizer import encoded
from spindle.llm.words import mix

ROUNDS = 4
# Shards are written in so many parts, so that only this fraction of all sequences is being shuffled at a time.
PARTS = 4


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of ``index`` under the permutation of 0..``count``-1 that ``key`` picks."""
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**64))
    slots = index.astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        slots[outside] = left << half | right
        outside = slots >= count
    return slots.astype(np.int64)


def sequences(docs: DataFrame, ranks: str, size: int, end: int) -> DataFrame:
    """Fixed-length sequences: task, number within the task, ids as little-endian 16-bit integers."""

    def cut(batches):
        import pyarrow as pa

        width = 2 * size
        task, number, rest = TaskContext.get().partitionId(), 0, b""

        def rows(records: list[bytes]) -> pa.RecordBatch:
            nonlocal number
            number += len(records)
            return pa.RecordBatch.from_arrays([pa.array([task] * len(records), pa.int32()), pa.array(range(number - len(records), number), pa.int64()), pa.array(records, pa.binary())], ["task", "number", "ids"])

        for batch in batches:
            ids, bounds = encoded(batch.column(0), ranks)
            ids = np.insert(ids, bounds[1:], end)
            if ids.max(initial=0) > 0xFFFF:
                raise ValueError(f"token id {ids.max()} doesn't fit the 16 bits of a stored id; use a smaller vocabulary")
            rest += ids.astype("<u2").tobytes()
            whole = len(rest) - len(rest) % width
            yield rows([rest[i : i + width] for i in range(0, whole, width)])
            rest = rest[whole:]
        if rest:
            yield rows([rest + end.to_bytes(2, "little") * ((width - len(rest)) // 2)])

    return docs.select(F.col("text").cast("string")).mapInArrow(cut, "task int, number bigint, ids binary")


def training_order(docs: DataFrame, ranks: str, size: int = 1024, per_shard: int = 8192, key: int = 1, end: int = 0) -> DataFrame:
    """One row per sequence: slot, shard, ids; every slot from 0 to the number of sequences - 1.

    ``ids`` are ``size`` little-endian unsigned 16-bit token ids. Each document is followed by the
    id ``end``, which also fills up the last sequence of a task. Null and empty texts give the end
    id alone; repeated rows are written as often as they occur, other columns are ignored,
    and an empty table gives no sequence. An id above 65,535 fails the job.
    """
    made = stage(sequences(docs, ranks, size, end), "sequences")
    # One row per task of the step before: small however large the table is.
    tasks = [(r.task, r.n) for r in made.groupBy("task").agg(F.count("*").alias("n")).orderBy("task").collect()]
    firsts = np.cumsum([0, *(n for _, n in tasks)])
    count, first_of = int(firsts[-1]), dict(zip((t for t, _ in tasks), firsts.tolist(), strict=False))

    @F.arrow_udf("bigint")
    def slot(task, number):
        import pyarrow as pa

        index = np.fromiter(map(first_of.__getitem__, task.to_pylist()), np.int64, len(task)) + number.to_numpy()
        return pa.array(permuted(index, count, key))

    return made.select(slot("task", "number").alias("slot"), "ids").select("slot", F.floor(F.col("slot") / per_shard).alias("shard"), "ids")


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write ``ordered`` to ``path``: a folder ``shard=<n>`` per shard with one file of records.

    A record is the ids of one sequence and a line feed, so its stride is 2 * size + 1 bytes. The
    files are written through Spark, to any storage it reaches; a lost task is simply run again.
    """
    for part in range(PARTS):
        by_shard = ordered.filter(F.col("shard") % PARTS == part).repartition("shard").sortWithinPartitions("shard", "slot")
        rows = by_shard.select("shard", F.col("ids").cast("string").alias("value"))
        with brief_shuffles(ordered.sparkSession):
            rows.write.mode("append" if part else "error").partitionBy("shard").option("lineSep", "\n").text(path)
