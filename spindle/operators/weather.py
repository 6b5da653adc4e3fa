"""Summaries of fixed-width weather observation records held in a ``line`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions import fixed_width as fw


def readings(records: DataFrame, strict: bool = True) -> DataFrame:
    """Parse records into ``(station, year, temperature, quality)`` plus carried columns.

    With ``strict`` a record shorter than 93 characters fails the job; otherwise such records
    are skipped.
    """
    line = F.col("line")
    guard = fw.require_long_enough(line) if strict else fw.long_enough(line)
    return records.filter(guard).select(
        *[c for c in records.columns if c != "line"],
        fw.station(line).alias("station"),
        fw.year(line).alias("year"),
        fw.temperature(line).alias("temperature"),
        fw.quality(line).alias("quality"),
    )


def valid_readings(records: DataFrame, strict: bool = True) -> DataFrame:
    """``(year, temperature, quality)`` of records with a present temperature and usable quality."""
    r = readings(records, strict)
    return r.filter(fw.valid_reading(F.col("temperature"), F.col("quality"))).select("year", "temperature", "quality")


def max_temperature(records: DataFrame, strict: bool = True) -> DataFrame:
    """``(year, max_temperature)`` over valid readings; the year comes from the record."""
    return valid_readings(records, strict).groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def temperature_range(records: DataFrame) -> DataFrame:
    """``(year, min_temperature, max_temperature, mean_temperature, readings)`` over valid
    readings, in tenths of a degree; sums and counts are combined per task."""
    return valid_readings(records).groupBy("year").agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.count(F.lit(1)).alias("readings"),
    )


def max_temperature_per_station_year(records: DataFrame) -> DataFrame:
    """``(station, year, max_temperature)`` over valid readings."""
    r = readings(records)
    return (
        r.filter(fw.valid_reading(F.col("temperature"), F.col("quality")))
        .groupBy("station", "year")
        .agg(F.max("temperature").alias("max_temperature"))
    )


def quality_report(records: DataFrame) -> DataFrame:
    """``(year, quality, records, missing, usable)`` per year and quality code."""
    r = readings(records)
    return r.groupBy("year", "quality").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("temperature") == fw.MISSING_TEMPERATURE).alias("missing"),
    ).withColumn("usable", fw.usable_quality(F.col("quality")))


def station_quality(records: DataFrame) -> DataFrame:
    """``(station, year, records, valid, missing, suspect)`` per station and observation year:
    all records, valid readings, records with temperature +9999, and records whose quality
    code marks the value suspect or wrong."""
    r = readings(records)
    t, q = F.col("temperature"), F.col("quality")
    return r.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(fw.valid_reading(t, q)).alias("valid"),
        F.count_if(t == fw.MISSING_TEMPERATURE).alias("missing"),
        F.count_if(~fw.usable_quality(q)).alias("suspect"),
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """``(line, copies, file)``: each distinct record text once, with its number of copies and
    the smallest file name holding it."""
    return records.groupBy("line").agg(F.count(F.lit(1)).alias("copies"), F.min("file").alias("file"))


def monthly_anomalies(records: DataFrame, base_from: int = 1961, base_to: int = 1990) -> DataFrame:
    """``(station, year, month, mean_temperature, normal, anomaly)`` in tenths of a degree.

    ``normal`` is the mean of all valid readings of the station and calendar month in the years
    ``base_from`` to ``base_to``, null if there are none. Repeated records count once. The normals
    come from the monthly sums, so the readings themselves are grouped once.
    """
    line = F.col("line")
    valid = fw.valid_reading(fw.temperature(line), fw.quality(line))
    once = records.select("line").filter(fw.require_long_enough(line)).filter(valid).distinct()
    months = once.groupBy(fw.station(line).alias("station"), fw.year(line).alias("year"), fw.field(line, fw.MONTH).alias("month")).agg(
        F.sum(fw.temperature(line)).alias("total"), F.count("*").alias("n")
    )
    base = F.col("year").try_cast("int").between(base_from, base_to)
    by = Window.partitionBy("station", "month")
    normal = F.sum(F.when(base, F.col("total"))).over(by) / F.sum(F.when(base, F.col("n"))).over(by)
    means = months.select("station", "year", "month", (F.col("total") / F.col("n")).alias("mean_temperature"), normal.alias("normal"))
    return means.withColumn("anomaly", F.col("mean_temperature") - F.col("normal"))


def archive_records(records: DataFrame) -> DataFrame:
    """Every record of ``(file, line)`` typed for the archive, with ``reason`` null when it is usable.

    Adds ``station, observed, temperature`` (null when missing), ``quality, year`` and ``record``, a
    fingerprint of the whole line. Reasons are 'short', 'bad_time' and 'bad_temperature'.
    """
    line = F.col("line")
    at = F.concat(fw.field(line, fw.DATE), fw.field(line, fw.TIME))
    parts = [F.substring(at, start, size).try_cast("int") for start, size in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2))]
    observed = F.when(at.rlike("^[0-9]{12}$"), F.try_make_timestamp(*parts, F.lit(0), F.lit("UTC")))
    number = fw.field(line, fw.TEMPERATURE).rlike("^[+-]?[0-9]+$")
    reason = (
        F.when(~F.coalesce(fw.long_enough(line), F.lit(False)), F.lit("short"))
        .when(observed.isNull(), F.lit("bad_time"))
        .when(~number, F.lit("bad_temperature"))
    )
    return records.select(
        "file",
        "line",
        fw.station(line).alias("station"),
        observed.alias("observed"),
        F.nullif(fw.temperature(line), F.lit(fw.MISSING_TEMPERATURE)).alias("temperature"),
        fw.quality(line).alias("quality"),
        parts[0].alias("year"),
        F.sha2(line, 256).alias("record"),
        reason.alias("reason"),
    )


def late_records(records: DataFrame) -> DataFrame:
    """Records filed under a later year than their own observation date.

    The file year is the text after the last '-' of the file name. Returns
    ``(file, station, observed, loaded_at, lag_years)``.
    """
    line = F.col("line")
    file_year = F.substring_index(F.col("file"), "-", -1).try_cast("int")
    obs_year = fw.year(line).try_cast("int")
    late = records.filter(obs_year < file_year)
    return late.select(
        "file",
        fw.station(line).alias("station"),
        F.try_to_date(fw.field(line, fw.DATE), "yyyyMMdd").alias("observed"),
        "loaded_at",
        (file_year - obs_year).alias("lag_years"),
    )
