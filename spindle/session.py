"""Session helpers: a sensibly configured local session and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (word counts, per-film weights, seen word/file pairs) can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(master: str | None = None, app_name: str = "spindle", conf: dict | None = None) -> SparkSession:
    """Return the active session, or build one with adaptive execution, UTC time and a
    RocksDB state store for streaming jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming state, staged tables and saved filters live below it, so they survive the loss
    of any executor. The folder is read from the session (``setCheckpointDir`` or
    ``spark.checkpoint.dir``). Only when neither is set, a ``_checkpoints`` folder below the
    session's table storage (``spark.sql.warehouse.dir``) is registered as the checkpoint
    folder and used.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
    return jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of the job ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/spindle/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder below the checkpoint root, and read from there."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


MAX_SHUFFLE_PARTITIONS = 100_000


def sizing_conf(input_bytes: int, cores: int, partition_bytes: int = 128 * 1024 * 1024) -> dict:
    """Settings that keep shuffle and scan partitions near ``partition_bytes`` for an input of
    ``input_bytes`` on ``cores`` executor cores.

    The shuffle partition count is the input size over ``partition_bytes``, at least three
    waves of tasks and at most 100,000 (beyond that every map task writes too many tiny
    segments); adaptive execution then coalesces small partitions and splits skewed ones toward
    the same advisory size, so partitions fit in executor memory and spill little.
    """
    shuffle = min(max(int(input_bytes // partition_bytes) + 1, 3 * cores), MAX_SHUFFLE_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
