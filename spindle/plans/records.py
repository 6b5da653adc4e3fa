"""Sorting of binary key/value records (``byte_records``: ``key``, ``value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.operators import ordering
from spindle.sources.lines import read_table

RECORDS = "byte_records"


def byte_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDS)


def sort_records(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Records hash-partitioned by key into ``partitions`` partitions, each sorted by key."""
    return ordering.sort_records(byte_records(spark, data_dir), partitions)


def total_order_sort(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Records in ``partitions`` range partitions whose concatenation is sorted by key."""
    return ordering.total_order_sort(byte_records(spark, data_dir), partitions)


# Reference SQL (DuckDB dialect): both sorts return every record once, so as a multiset the
# result is the input table.
ALL_RECORDS_SQL = "SELECT key, value FROM byte_records"
