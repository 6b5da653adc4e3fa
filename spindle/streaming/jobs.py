"""Streaming jobs over arriving files.

Sources are folders: a folder of line tables stored as Parquet (``stream_table``) or a folder
of raw text files (``stream_lines``). Every job takes an explicit ``checkpoint`` folder for
progress and state and an ``output`` folder, so a restart with the same folders neither
loses nor repeats rows. ``run_to_end`` processes everything available and stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindle.functions import fixed_width as fw
from spindle.functions.tokens import single_space_tokens
from spindle.operators import records as rec
from spindle.operators import text as tx
from spindle.operators import weights as wt
from spindle.sources import delimited as dl
from spindle.sources.fs import complete_loads, is_directory
from spindle.sources.lines import base_name
from spindle.streaming import keyed_table as kt


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet line table ``name`` below ``folder``: a ``<name>.parquet`` file or
    folder of part files. New files are picked up as they arrive."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A single file cannot be a stream source: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_parquet_folder(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that arrives in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``(file, line)`` from text files arriving in ``folder``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(base_name(F.col("_metadata.file_name")).alias("file"), F.col("value").alias("line"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query started with ``trigger(availableNow=True)`` has processed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _append_files(rows: DataFrame, checkpoint: str, output: str, available_now: bool) -> StreamingQuery:
    """Append ``rows`` to Parquet files at ``output`` through the file sink, whose commit log
    next to the data makes every row visible exactly once across restarts."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output).outputMode("append")
    return _start(writer, available_now)


# Counts kept current ------------------------------------------------------------------------

def credits_per_year_updates(lines: DataFrame) -> DataFrame:
    """Running credit rows per year; lines that are invalid or carry a bad year are left out
    and never stop the stream."""
    return dl.credits_usable(lines, carry=()).groupBy("year").agg(F.count(F.lit(1)).alias("count"))


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Running white-space word counts."""
    return tx.word_count(lines, "whitespace")


def max_temperature_updates(records: DataFrame) -> DataFrame:
    """Running yearly maxima with no lateness cut-off: state is kept per year for good, so a
    record arriving years late still updates its own year. Short records and records whose
    temperature does not parse are left out."""
    line = F.col("line")
    readings = records.filter(fw.long_enough(line)).select(fw.year(line).alias("year"), fw.temperature(line).alias("t"), fw.quality(line).alias("q"))
    return readings.filter(fw.valid_reading(F.col("t"), F.col("q"))).groupBy("year").agg(F.max("t").alias("max_temperature"))


def latest_weight_updates(lines: DataFrame) -> DataFrame:
    """Running current weight per film: the usable line with the largest ``line_no`` wins,
    whatever the arrival order."""
    usable = dl.weights_usable(lines, carry=("line_no",))
    return wt.latest_weight_per_film(usable).select("title", "year", "weight", "line_no")


def start_keyed(
    updates: DataFrame,
    checkpoint: str,
    output: str,
    available_now: bool = True,
    keys=None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start a query that merges each batch of ``updates`` into the keyed table at ``output``.

    With ``keys`` (the grouping columns of ``updates``) a snapshot is written every
    ``compact_every`` batches, which bounds what readers of a long-running table scan.
    """
    kt.declare(updates.sparkSession, output, updates.schema)
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(kt.append_batch(output, keys, compact_every if keys else None))
    return _start(writer, available_now)


# Appended rows ------------------------------------------------------------------------------

def start_search(lines: DataFrame, regex: str, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Append lines matching ``regex`` (ASCII case ignored) to Parquet files at ``output``,
    each match exactly once across restarts."""
    return _append_files(tx.search_lines(lines, regex), checkpoint, output, available_now)


def credit_rejects(lines: DataFrame) -> DataFrame:
    """Credit lines the counting stream sets aside, with ``reason`` 'field_count' or 'bad_year'."""
    classified = rec.classify_credit_lines(lines)
    return classified.filter(F.col("reason").isNotNull()).select(*lines.columns, "reason")


def weight_rejects(lines: DataFrame) -> DataFrame:
    """Weight lines that can't be used, with ``reason`` 'field_count', 'bad_year' or 'bad_weight'."""
    return rec.classify_weight_lines(lines).filter(F.col("reason").isNotNull()).select(*lines.columns, "reason")


def weather_rejects(records: DataFrame) -> DataFrame:
    """Weather records the maximum stream cannot read: too short ('short_record') or with a
    temperature field that is not a signed number ('bad_temperature')."""
    line = F.col("line")
    reason = F.when(~fw.long_enough(line), F.lit("short_record")).when(fw.temperature(line).isNull(), F.lit("bad_temperature"))
    return records.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def start_rejects(rejects: DataFrame, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Append set-aside rows to Parquet files at ``output``, exactly once across restarts."""
    return _append_files(rejects, checkpoint, output, available_now)


PAIRS = "word string, file string, load string"


def _write_pairs(pairs: DataFrame, output: str, name: str) -> None:
    ordered = pairs.select("word", "file").distinct().repartitionByRange("word", "file").sortWithinPartitions("word", "file")
    ordered.write.parquet(f"{output}/load={name}-{uuid.uuid4().hex}")


def start_word_files(lines: DataFrame, checkpoint: str, output: str, available_now: bool = True, merge_every: int = 50) -> StreamingQuery:
    """Keep the word-to-files index at ``output`` current, as segments that are never changed.

    Each batch writes one segment: its distinct ``(word, file)`` pairs of single-space tokens in
    order of the word. Every ``merge_every`` batches all segments so far are merged into a new
    one, which readers take in their place. Pairs may recur in several segments, so Spark holds no state, and
    a batch that is run again after a stop changes nothing.
    """

    def add(batch: DataFrame, number: int) -> None:
        _write_pairs(batch.select("file", F.explode(single_space_tokens(F.col("line"))).alias("word")), output, str(number))
        if (number + 1) % merge_every == 0:
            _write_pairs(read_pairs(batch.sparkSession, output), output, f"upto{number}")

    return _start(lines.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(add), available_now)


def current_segments(spark: SparkSession, output: str) -> list[str]:
    """The segments that make up the index: the newest merged one and those of later batches."""
    names = complete_loads(spark, output)
    merged = {name: int(name.split("-")[0][4:]) for name in names if name.startswith("upto")}
    newest = max(merged, key=merged.get, default=None)
    later = [name for name in names if name not in merged and int(name.split("-")[0]) > merged.get(newest, -1)]
    return later + [newest] * (newest is not None)


def read_pairs(spark: SparkSession, output: str) -> DataFrame:
    """The distinct pairs (word, file) of the index; a filter on the word reads a small part of each segment."""
    segments = current_segments(spark, output)
    rows = spark.read.schema(PAIRS).parquet(output).filter(F.col("load").isin(segments)) if segments else spark.createDataFrame([], PAIRS)
    return rows.select("word", "file").distinct()


def read_index(spark: SparkSession, output: str) -> DataFrame:
    """The inverted index ``(word, files)`` from the pairs written by :func:`start_word_files`."""
    return tx.files_by_word(read_pairs(spark, output))
