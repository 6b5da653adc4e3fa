"""Small DataFrames built from literal lines for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_table(spark: SparkSession, lines: list[str], file: str = "part-0") -> DataFrame:
    """``(line_no, file, line)`` with line numbers from 1 in list order."""
    rows = [(i + 1, file, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no long, file string, line string")


def text_table(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(file, line)`` rows."""
    return spark.createDataFrame(pairs, "file string, line string")


def as_set(df: DataFrame) -> set:
    return {tuple(r) for r in df.collect()}


def as_list(df: DataFrame) -> list:
    return [tuple(r) for r in df.collect()]
