"""Reports over fixed-width weather records (``weather_lines``: ``file``, ``line``, ``loaded_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.operators import weather as wx
from spindle.plans import jobs
from spindle.session import work_dir
from spindle.sources.lines import read_table

WEATHER = "weather_lines"


def weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER)


def max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest valid temperature per year."""
    return wx.max_temperature(weather_lines(spark, data_dir).select("line"))


def valid_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid temperature readings: year, temperature, quality."""
    return wx.valid_readings(weather_lines(spark, data_dir).select("line"))


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and missing temperatures per year and quality code."""
    return wx.quality_report(weather_lines(spark, data_dir).select("line"))


def dedupe_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record once, with its copies and smallest file name."""
    return wx.dedupe_records(weather_lines(spark, data_dir).select("file", "line"))


def late_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records filed under a later year than their observation date."""
    return wx.late_records(weather_lines(spark, data_dir))


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str, base_from: int = 1961, base_to: int = 1990) -> DataFrame:
    """How much warmer or colder each month was than the station's normal for that month."""
    return wx.monthly_anomalies(weather_lines(spark, data_dir), base_from, base_to)


def load_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readable records in a new archive kept by observation year, each once."""
    archive = work_dir(spark, "weather_archive")
    jobs.load_weather_archive(spark, weather_lines(spark, data_dir), archive)
    return jobs.read_weather_archive(spark, archive)


def max_temperature_per_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest valid temperature per station and year."""
    return wx.max_temperature_per_station_year(weather_lines(spark, data_dir).select("line"))


def temperature_range_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and mean valid temperature and the number of valid readings per year."""
    return wx.temperature_range(weather_lines(spark, data_dir).select("line"))


def weather_readings_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: records, valid readings, missing temperatures, suspect codes."""
    return wx.station_quality(weather_lines(spark, data_dir).select("line"))


# Reference SQL (DuckDB dialect) over ``weather_lines``; tests compare each report with it.

_READINGS_SQL = """
SELECT file, line, loaded_at, substring(line, 5, 6) AS station, substring(line, 16, 4) AS year,
       TRY_CAST(substring(line, 88, 5) AS INTEGER) AS temperature, substring(line, 93, 1) AS quality
FROM weather_lines"""
_VALID_SQL = f"SELECT * FROM ({_READINGS_SQL}) WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')"
MAX_TEMPERATURE_SQL = f"SELECT year, max(temperature) AS max_temperature FROM ({_VALID_SQL}) GROUP BY year"
VALID_WEATHER_READINGS_SQL = f"SELECT year, temperature, quality FROM ({_VALID_SQL})"
WEATHER_QUALITY_REPORT_SQL = f"""
SELECT year, quality, count(*) AS records, count(*) FILTER (WHERE temperature = 9999) AS missing,
       quality IN ('0', '1', '4', '5', '9') AS usable
FROM ({_READINGS_SQL}) GROUP BY year, quality"""
DEDUPE_WEATHER_RECORDS_SQL = "SELECT line, count(*) AS copies, min(file) AS file FROM weather_lines GROUP BY line"
LATE_WEATHER_RECORDS_SQL = """
SELECT file, substring(line, 5, 6) AS station, try_strptime(substring(line, 16, 8), '%Y%m%d')::DATE AS observed,
       loaded_at, CAST(regexp_extract(file, '[^-]*$') AS INTEGER) - CAST(substring(line, 16, 4) AS INTEGER) AS lag_years
FROM weather_lines
WHERE CAST(substring(line, 16, 4) AS INTEGER) < CAST(regexp_extract(file, '[^-]*$') AS INTEGER)"""
MAX_TEMPERATURE_PER_STATION_YEAR_SQL = f"""
SELECT station, year, max(temperature) AS max_temperature FROM ({_VALID_SQL}) GROUP BY station, year"""
TEMPERATURE_RANGE_PER_YEAR_SQL = f"""
SELECT year, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature, count(*) AS readings
FROM ({_VALID_SQL}) GROUP BY year"""
WEATHER_READINGS_PER_STATION_SQL = f"""
SELECT station, year, count(*) AS records,
       count(*) FILTER (WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')) AS valid,
       count(*) FILTER (WHERE temperature = 9999) AS missing,
       count(*) FILTER (WHERE quality NOT IN ('0', '1', '4', '5', '9')) AS suspect
FROM ({_READINGS_SQL}) GROUP BY station, year"""
MONTHLY_TEMPERATURE_ANOMALIES_SQL = """
WITH readings AS (
  SELECT substr(line, 5, 6) AS station, substr(line, 16, 4) AS year, substr(line, 20, 2) AS month, CAST(substr(line, 88, 5) AS INTEGER) AS t
  FROM (SELECT DISTINCT line FROM weather_lines)
  WHERE substr(line, 88, 5) <> '+9999' AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9')),
normals AS (SELECT station, month, avg(t) AS normal FROM readings WHERE CAST(year AS INTEGER) BETWEEN 1961 AND 1990 GROUP BY station, month)
SELECT station, year, month, avg(t) AS mean_temperature, any_value(normal) AS normal, avg(t) - any_value(normal) AS anomaly
FROM readings LEFT JOIN normals USING (station, month) GROUP BY station, year, month"""
LOAD_WEATHER_ARCHIVE_SQL = """
SELECT substr(line, 5, 6) AS station, try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') AS observed,
       nullif(CAST(substr(line, 88, 5) AS INTEGER), 9999) AS temperature, substr(line, 93, 1) AS quality, CAST(substr(line, 16, 4) AS INTEGER) AS year
FROM (SELECT DISTINCT line FROM weather_lines WHERE length(line) >= 93)
WHERE observed IS NOT NULL AND TRY_CAST(substr(line, 88, 5) AS INTEGER) IS NOT NULL"""
