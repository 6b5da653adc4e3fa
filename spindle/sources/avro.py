"""Avro files through Spark's built-in Avro file format.

The format is addressed by its class name, which works whether or not the short name ``avro``
is registered.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {
    T.StringType: "string",
    T.IntegerType: "int",
    T.LongType: "long",
    T.FloatType: "float",
    T.DoubleType: "double",
    T.BinaryType: "bytes",
    T.BooleanType: "boolean",
}


def record_schema(name: str, fields: list[tuple[str, T.DataType]], nullable: bool = False, namespace: str | None = None) -> str:
    """JSON Avro schema of a flat record; with ``nullable`` every field is a union with null."""
    out = []
    for fname, dtype in fields:
        atype = _AVRO_TYPES[type(dtype)]
        out.append({"name": fname, "type": ["null", atype] if nullable else atype})
    schema = {"type": "record", "name": name, "fields": out}
    if namespace:
        schema["namespace"] = namespace
    return json.dumps(schema)


def read_avro(spark: SparkSession, path: str, with_position: bool = False, limit: int | None = None) -> DataFrame:
    """Read Avro files with the schema embedded in them.

    With ``with_position`` a ``position`` struct orders records by file and offset, standing
    in for the input order of the records. ``limit`` keeps at most that many records (a
    preview).
    """
    df = spark.read.format(AVRO).load(path)
    if limit is not None:
        df = df.limit(limit)
    if with_position:
        df = df.select(
            "*",
            F.struct(
                F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("position"),
        )
    return df


def write_avro(
    df: DataFrame,
    path: str,
    record_name: str,
    schema: str | None = None,
    codec: str | None = "deflate",
    deflate_level: int | None = None,
    mode: str = "error",
) -> None:
    """Write ``df`` as Avro records named ``record_name``.

    ``schema`` (JSON) fixes field types and nullability; ``deflate_level`` applies to the
    deflate codec and is restored afterwards.
    """
    spark = df.sparkSession
    writer = df.write.format(AVRO).mode(mode).option("recordName", record_name)
    if schema:
        writer = writer.option("avroSchema", schema)
    if codec:
        writer = writer.option("compression", codec)
    key = "spark.sql.avro.deflate.level"
    previous = spark.conf.get(key, None)
    if deflate_level is not None:
        spark.conf.set(key, str(deflate_level))
    try:
        writer.save(path)
    finally:
        if deflate_level is not None:
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)
