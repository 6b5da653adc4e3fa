"""Hadoop SequenceFiles of typed key/value pairs.

Spark SQL has no SequenceFile source. Its RDD API has one for Python, which takes and gives pickled pairs in
batches. So rows are pickled and unpickled here a batch of Arrow columns at a time, as binary values of a
DataFrame, and every other step stays in DataFrames. Numbers are pickled by the type of their column, since
Python's own pickles don't tell 32-bit from 64-bit ones.
"""

from __future__ import annotations

import pickle
import struct
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.sources.fs import filesystem

OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"

WRITABLES = {
    "int": ("org.apache.hadoop.io.IntWritable", T.IntegerType()),
    "long": ("org.apache.hadoop.io.LongWritable", T.LongType()),
    "text": ("org.apache.hadoop.io.Text", T.StringType()),
    "bytes": ("org.apache.hadoop.io.BytesWritable", T.BinaryType()),
}
_BY_CLASS = {cls: dtype for cls, dtype in WRITABLES.values()}


def _sized(code: bytes, value: bytes) -> bytes:
    return code + struct.pack("<I", len(value)) + value


# Pickled forms (protocol 3): 32-bit and 64-bit integers, UTF-8 text and bytes.
_PICKLED = {
    "int": lambda v: b"J" + struct.pack("<i", v),
    "long": lambda v: b"\x8a\x08" + struct.pack("<q", v),
    "text": lambda v: _sized(b"X", v.encode()),
    "bytes": lambda v: _sized(b"B", v),
}
# Most rows that are pickled as one list of pairs.
BATCH = 1000


def _data_files(spark: SparkSession, path: str) -> list:
    jvm, fs, p = filesystem(spark, path)
    status = fs.getFileStatus(p)
    if not status.isDirectory():
        return [p]
    files = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            files.append(st.getPath())
    return files


def header_types(spark: SparkSession, path: str) -> tuple[str, str]:
    """Key and value class names from the header of the first SequenceFile under ``path``."""
    jvm, _, _ = filesystem(spark, path)
    files = _data_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no SequenceFile under {path}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    reader_cls = jvm.org.apache.hadoop.io.SequenceFile.Reader
    gateway = spark.sparkContext._gateway
    opts = gateway.new_array(jvm.org.apache.hadoop.io.SequenceFile.Reader.Option, 1)
    opts[0] = reader_cls.file(files[0])
    reader = reader_cls(conf, opts)
    try:
        return reader.getKeyClassName(), reader.getValueClassName()
    finally:
        reader.close()


def _unpickled(batches: Iterable, schema: T.StructType) -> Iterator:
    """The rows of each pickled list of pairs as a batch of their own.

    A given batch can hold the lists of a whole file, whose pairs take many times its size as Python objects.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    for batch in batches:
        for value in batch.column(0):
            pairs = pickle.loads(value.as_py())
            columns = zip(*pairs, strict=True) if pairs else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)


def read_sequence(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    """Scan SequenceFiles into ``(key, value)`` typed from the Writable classes in the header.

    ``limit`` keeps at most that many rows (a preview).
    """
    key_cls, value_cls = header_types(spark, path)
    try:
        schema = T.StructType([
            T.StructField("key", _BY_CLASS[key_cls], True),
            T.StructField("value", _BY_CLASS[value_cls], True),
        ])
    except KeyError as err:
        raise ValueError(f"unsupported Writable class {err.args[0]}") from None
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext._jsc
    pickles = jvm.org.apache.spark.api.python.PythonRDD.sequenceFile(sc, path, key_cls, value_cls, None, None, 0, BATCH)
    binary = jvm.org.apache.spark.sql.Encoders.BINARY()
    batches = DataFrame(spark._jsparkSession.createDataset(pickles.rdd(), binary).toDF(), spark)

    df = batches.mapInArrow(lambda given: _unpickled(given, schema), schema)
    return df.limit(limit) if limit is not None else df


def write_sequence(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    key_type: str,
    value_type: str,
    compression_type: str | None = None,
    codec: str | None = None,
) -> None:
    """Write columns ``key`` and ``value`` of ``df`` as a SequenceFile per partition.

    ``key_type`` and ``value_type`` name the Writables: 'int', 'long', 'text' or 'bytes', and must match the
    types of the columns. A null fails the job, since these files have no place for it.
    ``compression_type`` is 'RECORD' or 'BLOCK'. An existing ``path`` is an error.
    """
    for column, kind in ((key, key_type), (value, value_type)):
        given = df.schema[column].dataType
        if given != WRITABLES[kind][1]:
            raise ValueError(f"column {column} is {given.simpleString()} and can't be written as {kind}")
    jvm = df.sparkSession.sparkContext._jvm
    conf = jvm.java.util.HashMap()
    if compression_type:
        conf["mapreduce.output.fileoutputformat.compress"] = "true"
        conf["mapreduce.output.fileoutputformat.compress.type"] = compression_type
        conf["mapreduce.output.fileoutputformat.compress.codec"] = codec or "org.apache.hadoop.io.compress.DefaultCodec"

    def pickled(batches):
        import pyarrow as pa

        first, second = _PICKLED[key_type], _PICKLED[value_type]
        for batch in batches:
            if any(column.null_count for column in batch.columns):
                raise ValueError("SequenceFiles can't hold nulls")
            for start in range(0, batch.num_rows, BATCH):
                keys, values = (column.slice(start, BATCH).to_pylist() for column in batch.columns)
                pairs = b"".join([first(k) + second(v) + b"\x86" for k, v in zip(keys, values, strict=True)])
                yield pa.RecordBatch.from_arrays([pa.array([b"\x80\x03](" + pairs + b"e."], pa.binary())], ["value"])

    rows = df.select(F.col(key).alias("key"), F.col(value).alias("value")).mapInArrow(pickled, "value binary")
    pairs = getattr(rows._jdf, "as")(jvm.org.apache.spark.sql.Encoders.BINARY()).toJavaRDD()
    classes = WRITABLES[key_type][0], WRITABLES[value_type][0]
    jvm.org.apache.spark.api.python.PythonRDD.saveAsNewAPIHadoopFile(pairs, True, path, OUTPUT_FORMAT, *classes, None, None, conf)


def writable_type(df: DataFrame, column: str) -> str:
    """The name under which :func:`write_sequence` takes the type of ``column``."""
    given = df.schema[column].dataType
    for name, (_, dtype) in WRITABLES.items():
        if dtype == given:
            return name
    raise ValueError(f"column {column} is {given.simpleString()}, which SequenceFiles can't hold here")


def rename_parts(spark: SparkSession, path: str, names: list[str]) -> list[str]:
    """Rename the part files ``part-r-00000``, ``part-r-00001``, ... that a write just made
    under ``path`` to ``names`` in that order (with their checksum files)."""
    jvm, fs, root = filesystem(spark, path)
    done = []
    for i, name in enumerate(names):
        part = jvm.org.apache.hadoop.fs.Path(root, f"part-r-{i:05d}")
        if not fs.exists(part):
            continue
        if not fs.rename(part, jvm.org.apache.hadoop.fs.Path(root, name)):
            raise OSError(f"could not rename {part} to {name}")
        crc = jvm.org.apache.hadoop.fs.Path(root, f".part-r-{i:05d}.crc")
        if fs.exists(crc):
            fs.rename(crc, jvm.org.apache.hadoop.fs.Path(root, f".{name}.crc"))
        done.append(name)
    return done
