"""Typed records from tab-separated lines: film credits ``actor, title, year`` and film
weights ``title, year, weight``.

Input is any DataFrame with a ``line`` column; other columns such as ``line_no`` and ``file``
are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions import fields as fl
from spindle.sources.lines import read_lines

CARRIED = ("line_no", "file", "position")


def _carried(df: DataFrame, carry) -> list[str]:
    wanted = CARRIED if carry is None else carry
    return [c for c in wanted if c in df.columns]


CREDIT_FIELDS = (("actor", "string"), ("title", "string"), ("year", "int"))
WEIGHT_FIELDS = (("title", "string"), ("year", "int"), ("weight", "double"))
MODES = ("strict", "lenient", "usable")


def field_count(lines: DataFrame) -> DataFrame:
    """Adds ``n_fields``: the number of TAB-separated fields after dropping trailing empty ones."""
    return lines.withColumn("n_fields", F.size(fl.strict_fields(F.col("line"))))


def parse_delimited(lines: DataFrame, schema, mode: str = "strict", carry=None) -> DataFrame:
    """Typed columns from TAB-separated ``line`` values for any flat ``schema``.

    ``schema`` is a list of ``(name, type)`` with types 'string', 'int' or 'double'.

    * ``strict`` keeps lines with exactly ``len(schema)`` fields once trailing empty fields are
      dropped, keeps strings byte for byte and fails the job on a malformed number (only when
      that column is used);
    * ``usable`` splits the same way but skips lines whose numbers do not parse;
    * ``lenient`` keeps every line, takes fields by position, and turns empty, missing or
      unparseable fields into null.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    keep = _carried(lines, carry)
    if mode == "lenient":
        src = fl.with_fields(lines, keep, fl.raw_fields(F.col("line")))
    else:
        src = fl.with_fields(lines, keep, fl.strict_fields(F.col("line"))).filter(F.size("_f") == len(schema))
    cols, numbers = [], []
    for i, (name, dtype) in enumerate(schema):
        raw = fl.empty_to_null(F.get(F.col("_f"), i)) if mode == "lenient" else F.col("_f").getItem(i)
        if dtype == "string":
            value = raw
        elif dtype in ("int", "double"):
            lenient = fl.lenient_int if dtype == "int" else fl.lenient_double
            strict = fl.strict_int if dtype == "int" else fl.strict_double
            value = strict(raw, name) if mode == "strict" else lenient(raw)
            numbers.append(name)
        else:
            raise ValueError(f"unsupported type {dtype!r} for {name}")
        cols.append(value.alias(name))
    typed = src.select(*keep, *cols)
    if mode == "usable":
        for name in numbers:
            typed = typed.filter(F.col(name).isNotNull())
    return typed


def credits(lines: DataFrame, carry=None) -> DataFrame:
    """Valid credit lines as ``(actor, title, year int)`` plus carried columns.

    A line is valid with exactly three fields once trailing empty fields are dropped; strings
    are kept byte for byte. A malformed year in a valid line fails the job when ``year`` is
    used; jobs that never read the year never fail on it.
    """
    return parse_delimited(lines, CREDIT_FIELDS, "strict", carry)


def credits_lenient(lines: DataFrame, carry=None) -> DataFrame:
    """Every line as ``(actor, title, year)``: fields by position, extras ignored.

    An empty, missing or unparseable field is null; no line is dropped.
    """
    return parse_delimited(lines, CREDIT_FIELDS, "lenient", carry)


def credits_usable(lines: DataFrame, carry=None) -> DataFrame:
    """Valid credit lines whose year parses; other lines are skipped, not fatal."""
    return parse_delimited(lines, CREDIT_FIELDS, "usable", carry)


def weights(lines: DataFrame, carry=None) -> DataFrame:
    """Valid weight lines as ``(title, year int, weight double)`` plus carried columns.

    Valid means exactly three fields after dropping trailing empty ones. A malformed year or
    weight in a valid line fails the job when that column is used.
    """
    return parse_delimited(lines, WEIGHT_FIELDS, "strict", carry)


def weights_lenient(lines: DataFrame, carry=None) -> DataFrame:
    """Every line as ``(title, year, weight)``; bad or missing fields are null."""
    return parse_delimited(lines, WEIGHT_FIELDS, "lenient", carry)


def weights_usable(lines: DataFrame, carry=None) -> DataFrame:
    """Valid weight lines whose year and weight both parse; other lines are skipped, not fatal."""
    return parse_delimited(lines, WEIGHT_FIELDS, "usable", carry)


def read_delimited(spark: SparkSession, path: str, schema, mode: str = "strict") -> DataFrame:
    """Read a folder of TAB-separated files into typed columns; see :func:`parse_delimited`."""
    return parse_delimited(read_lines(spark, path), schema, mode)


def read_credits(spark: SparkSession, path: str, mode: str = "strict") -> DataFrame:
    """Credits from a folder of tab-separated files; ``mode`` is 'strict' or 'lenient'."""
    lines = read_lines(spark, path)
    return credits(lines) if mode == "strict" else credits_lenient(lines)


def read_weights(spark: SparkSession, path: str, mode: str = "strict") -> DataFrame:
    """Weights from a folder of tab-separated files; ``mode`` is 'strict' or 'lenient'."""
    lines = read_lines(spark, path)
    return weights(lines) if mode == "strict" else weights_lenient(lines)
