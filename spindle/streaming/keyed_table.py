"""A keyed result table kept current by streaming micro-batches, on plain Parquet files.

Layout under the table folder:

* ``spindle_batch=<id>/``: the rows a micro-batch changed, one folder per batch;
* ``_snapshots/<id>-<attempt>/``: the whole current table as of batch ``id``, complete once its
  ``_SUCCESS`` marker exists;
* ``_schema.json``: the table's schema, so a table whose batches all came out empty still
  reads as an empty table.

The current table takes the newest complete snapshot and, for each key, the row of the largest
batch written after it; older batch folders are pruned by the reader. A batch replayed after a
restart appends the same rows again and may write another snapshot attempt, neither of which
changes what readers see, so the table is exactly-once without deleting or rewriting a file.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.sources.fs import filesystem

BATCH = "spindle_batch"
SNAPSHOTS = "_snapshots"
SCHEMA_FILE = "_schema.json"


def append_batch(path: str, keys=None, compact_every: int | None = None):
    """A ``foreachBatch`` function that appends each batch's changed rows under ``path``.

    With ``keys`` and ``compact_every``, every ``compact_every``-th batch also writes a
    snapshot of the current table, so readers never scan more than that many batch folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        tagged.write.mode("append").partitionBy(BATCH).parquet(path)
        if compact_every and keys and (batch_id + 1) % compact_every == 0:
            write_snapshot(batch.sparkSession, path, keys, batch_id)

    return write


def latest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """``(batch id, folder)`` of the newest complete snapshot, or None."""
    jvm, fs, root = filesystem(spark, f"{path.rstrip('/')}/{SNAPSHOTS}")
    if not fs.exists(root):
        return None
    best = None
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        head = name.split("-", 1)[0]
        if st.isDirectory() and head.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            if best is None or int(head) > best[0]:
                best = (int(head), st.getPath().toString())
    return best


def declare(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Record the row schema of the table at ``path`` (once; later calls keep the first)."""
    jvm, fs, target = filesystem(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    if fs.exists(target):
        return
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType(), True)])
    out = fs.create(target, False)
    try:
        out.write(bytearray(full.json().encode("utf-8")))
    finally:
        out.close()


def declared_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema recorded by :func:`declare`, or None."""
    jvm, fs, target = filesystem(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return T.StructType.fromJson(json.loads(text))


def read_current(spark: SparkSession, path: str, keys, schema=None) -> DataFrame:
    """The current rows: for each key, the row written by the latest batch."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    schema = schema if schema is not None else declared_schema(spark, path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(path)
    snap = latest_snapshot(spark, path)
    if snap is not None:
        since, folder = snap
        log = log.filter(F.col(BATCH) > since).unionByName(spark.read.parquet(folder).select(*log.columns))
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*values), F.col(BATCH))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def write_snapshot(spark: SparkSession, path: str, keys, batch_id: int) -> str:
    """Write the current rows as of ``batch_id`` to a fresh snapshot attempt folder."""
    current = read_current(spark, path, keys)
    folder = f"{path.rstrip('/')}/{SNAPSHOTS}/{batch_id}-{uuid.uuid4().hex}"
    current.withColumn(BATCH, F.lit(int(batch_id)).cast("long")).write.mode("error").parquet(folder)
    return folder


def compact(spark: SparkSession, path: str, keys, dest: str) -> None:
    """Write the current rows of the table at ``path`` as a new table at ``dest``."""
    current = read_current(spark, path, keys)
    current.withColumn(BATCH, F.lit(0).cast("long")).write.mode("error").partitionBy(BATCH).parquet(dest)
    declare(spark, dest, current.schema)
