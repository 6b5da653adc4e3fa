"""Broadcast a join side only after measuring it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side, in bytes of column data, that is shipped whole to every task.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def data_bytes(df: DataFrame) -> int:
    """Bytes of column data in ``df``: string and binary lengths plus 8 per other value.

    Runs one aggregation over ``df``; meant for the small side of a join.
    """
    widths = []
    for fld in df.schema.fields:
        if isinstance(fld.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(fld.name)), F.lit(0)))
        else:
            widths.append(F.lit(8))
    per_row = widths[0] if widths else F.lit(0)
    for w in widths[1:]:
        per_row = per_row + w
    total = df.agg(F.sum(per_row.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``df`` written once to a fresh table below the checkpoint folder, broadcast when its
    measured size is within ``limit``.

    The join then reads the written rows instead of computing them a second time, and a
    later call writes and measures again, so changed inputs are never served from an old copy.
    Beyond the limit the written table joins through a shuffle join that Spark plans (and
    adaptive execution may still convert at run time). Writing and measuring run when this is
    called.
    """
    from spindle.session import work_dir

    path = work_dir(df.sparkSession, "measured")
    df.write.mode("error").parquet(path)
    written = df.sparkSession.read.parquet(path)
    if data_bytes(written) <= limit:
        return F.broadcast(written)
    return written
