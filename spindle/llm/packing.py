"""Pack documents into training sequences of a fixed length by harmonic classes.

A piece whose length lies in (size/(k+1), size/k] belongs to class k, and a sequence of that class
takes exactly k pieces, so a task fills its sequences without looking at any other task or at
lengths it has already placed. Long documents first give whole sequences. The rest of a document is
placed as it is when k pieces of its length fill a sequence well; otherwise a piece that fits one
class exactly is cut off first.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.tokenizer import encoded

SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
# Share of a sequence that k pieces of one length must fill to be placed uncut.
FILL = 0.98
# Sequences one task may number before its ids would meet those of the next task.
PER_TASK = 1 << 36


@lru_cache(1 << 16)
def cuts(length: int, size: int, fill: float = FILL) -> tuple[tuple[int, int], ...]:
    """(class, length) of the pieces into which ``length`` <= ``size`` tokens are cut."""
    pieces = []
    while length:
        k = size // length
        part = length if k * length >= fill * size else size // (k + 1)
        pieces.append((size // part, part))
        length -= part
    return tuple(pieces)


def powers(length: int) -> list[int]:
    """``length`` as a sum of distinct powers of two, largest first."""
    return [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]


def pack(docs: DataFrame, ranks: str, size: int = 1024, end: int = 0) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    Each document is its token ids followed by the id ``end``; ``ids`` holds those of the piece as
    little-endian unsigned 32-bit integers, ``start`` their position in the document and
    ``offset`` in the sequence. Pieces of a sequence follow each other without a gap from offset 0;
    what is left up to ``size`` is padding. When a task ends, the pieces of its unfinished sequences
    are laid end to end and cut again into full ones; the last tokens become sequences whose
    lengths are powers of two and need no padding.

    Sequence ids are unique but not successive, and depend on how the table is split: write the
    result once before using it twice. Null and empty texts give the end id alone. Repeated
    rows are packed as often as they occur, rows without a doc_id with a null one, and other
    columns are ignored. An empty table gives an empty table.
    """

    def fill_sequences(batches):
        import pyarrow as pa

        stop = end.to_bytes(4, "little")
        number = TaskContext.get().partitionId() * PER_TASK
        open_bins: dict[int, list[tuple]] = {}
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal number
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids) // 4, ids, total, number, offset))
                offset += len(ids) // 4
            number += 1

        def batch() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            made = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
            rows.clear()
            return made

        for given in batches:
            made, bounds = encoded(given.column(1), ranks)
            for doc, first, last in zip(given.column(0).to_pylist(), bounds, bounds[1:], strict=False):
                ids = made[first:last].astype("<u4").tobytes() + stop
                total = len(ids) // 4
                whole = total - total % size
                for start in range(0, whole, size):
                    close([(doc, start, ids[4 * start : 4 * (start + size)], total)])
                start = whole
                for k, length in cuts(total - whole, size):
                    pieces = open_bins.setdefault(k, [])
                    pieces.append((doc, start, ids[4 * start : 4 * (start + length)], total))
                    start += length
                    if len(pieces) == k:
                        close(open_bins.pop(k))
            yield batch()
        left = [piece for k in sorted(open_bins) for piece in open_bins[k]]
        tokens = sum(len(piece[2]) // 4 for piece in left)
        for room in [size] * (tokens // size) + powers(tokens % size):
            taken = []
            while room:
                doc, start, ids, total = left.pop()
                part = min(room, len(ids) // 4)
                taken.append((doc, start, ids[: 4 * part], total))
                if 4 * part < len(ids):
                    left.append((doc, start + part, ids[4 * part :], total))
                room -= part
            close(taken)
        yield batch()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(fill_sequences, SCHEMA)
