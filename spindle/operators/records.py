"""Record-set operators: merging inputs of different schemas, and quarantining bad lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.functions import fields as fl


def union_merged(*frames: DataFrame) -> DataFrame:
    """UNION ALL of inputs with different schemas: fields align by name, absent ones are null,
    and columns appear in order of first appearance."""
    if not frames:
        raise ValueError("union_merged needs at least one input")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def classify_credit_lines(lines: DataFrame) -> DataFrame:
    """Every credit line with ``reason``: null for a good line, 'field_count' when the field
    count is not three, 'bad_year' when the year is not an int. Typed ``actor, title, year``
    are filled for good lines."""
    with_f = fl.with_fields(lines, lines.columns, fl.strict_fields(F.col("line")))
    three = F.size("_f") == 3
    year = F.when(three, fl.lenient_int(F.col("_f").getItem(2)))
    return with_f.select(
        *lines.columns,
        F.when(three, F.col("_f").getItem(0)).alias("actor"),
        F.when(three, F.col("_f").getItem(1)).alias("title"),
        year.alias("year"),
        F.when(~three, F.lit("field_count")).when(year.isNull(), F.lit("bad_year")).alias("reason"),
    )


def classify_weight_lines(lines: DataFrame) -> DataFrame:
    """Every weight line with ``reason``: null for a good line, else 'field_count', 'bad_year' or
    'bad_weight'. Typed ``title, year, weight`` are filled for good lines."""
    with_f = fl.with_fields(lines, lines.columns, fl.strict_fields(F.col("line")))
    three = F.size("_f") == 3
    year = F.when(three, fl.lenient_int(F.col("_f").getItem(1)))
    weight = F.when(three, fl.lenient_double(F.col("_f").getItem(2)))
    reason = F.when(~three, F.lit("field_count")).when(year.isNull(), F.lit("bad_year")).when(weight.isNull(), F.lit("bad_weight"))
    return with_f.select(*lines.columns, F.when(three, F.col("_f").getItem(0)).alias("title"), year.alias("year"), weight.alias("weight"), reason.alias("reason"))
