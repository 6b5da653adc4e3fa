"""Tab-separated text output: unquoted fields, null written as empty, arrays as bags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(name: str, dtype: T.DataType) -> Column:
    col = F.col(name)
    if isinstance(dtype, T.ArrayType):
        # A bag of one-field tuples: {(a),(b)}
        inner = F.array_join(F.transform(col, lambda x: F.concat(F.lit("("), F.coalesce(x.cast("string"), F.lit("")), F.lit(")"))), ",")
        return F.coalesce(F.concat(F.lit("{"), inner, F.lit("}")), F.lit(""))
    return F.coalesce(col.cast("string"), F.lit(""))


def to_tsv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row: the columns as text joined by TAB."""
    parts = [_as_text(f.name, f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws("\t", *parts).alias("value"))


def write_tsv(df: DataFrame, path: str, mode: str = "error", order_by=None) -> None:
    """Write ``df`` as tab-separated lines under ``path``.

    With ``order_by`` the rows are globally sorted and the part files, read in name order, hold
    the sorted sequence. ``mode`` is Spark's save mode; the default refuses an existing folder.
    """
    if order_by:
        df = df.orderBy(*([order_by] if isinstance(order_by, (str, Column)) else order_by))
    to_tsv_lines(df).write.mode(mode).text(path)
