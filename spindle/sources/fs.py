"""The Hadoop file system behind a path, for listing, renaming and small metadata files."""

from __future__ import annotations

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """``(jvm, file system, Path)`` for ``path``, on whatever storage it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    _, fs, p = filesystem(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def complete_loads(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``load=<name>`` folders below ``folder`` whose files are all written."""
    jvm, fs, root = filesystem(spark, folder)
    found = [st.getPath() for st in fs.listStatus(root)] if fs.exists(root) else []
    return [p.getName().removeprefix("load=") for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
