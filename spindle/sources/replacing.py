"""Replace a job's output as a whole, only after the new one is complete."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from spindle.sources.fs import filesystem


def _places(spark: SparkSession, path: str) -> list[str]:
    """The full addresses of what ``path``, which may hold wildcards, names."""
    _, fs, p = filesystem(spark, path)
    found = [st.getPath() for st in fs.globStatus(p) or []] or [p]
    return [fs.makeQualified(x).toString().rstrip("/") for x in found]


@contextmanager
def replacing(spark: SparkSession, dst: str, *inputs: str) -> Iterator[str]:
    """The path of a new folder beside ``dst`` that takes its place when the block ends.

    If the block fails, ``dst`` stays as it was and the new folder is removed. An earlier output isn't
    deleted: it moves to a hidden folder ``.<name>-replaced-<id>`` beside ``dst``, which Spark's
    readers skip, and can be removed or moved back. A ``dst`` that is one of the ``inputs`` or holds one is
    an error. On object stores, where a rename copies, the swap takes as long as a copy.
    """
    jvm, fs, target = filesystem(spark, dst)
    at = fs.makeQualified(target).toString().rstrip("/")
    for path in inputs:
        if any(place == at or place.startswith(at + "/") for place in _places(spark, path)):
            raise ValueError(f"the output {dst} is or holds the input {path}; choose another folder")
    mark = uuid.uuid4().hex[:12]
    new = jvm.org.apache.hadoop.fs.Path(target.getParent() or ".", f".{target.getName()}-new-{mark}")
    old = jvm.org.apache.hadoop.fs.Path(target.getParent() or ".", f".{target.getName()}-replaced-{mark}")
    try:
        yield new.toString()
    except BaseException:
        fs.delete(new, True)
        raise
    there = fs.exists(target)
    if there and not fs.rename(target, old):
        raise OSError(f"could not move the earlier output {dst} aside; the new one is in {new}")
    if not fs.rename(new, target):
        if there:
            fs.rename(old, target)
        raise OSError(f"could not move the new output from {new} to {dst}")
