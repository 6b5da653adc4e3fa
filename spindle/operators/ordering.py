"""Sorting: secondary sorts of films and partitioned sorts of key/value records.

Binary keys compare as unsigned bytes, a proper prefix before the longer key, which is how
Spark orders ``binary`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_movies(films: DataFrame, by: str = "year") -> DataFrame:
    """``(year, title)`` of every row, ordered by year then title, or by title then year."""
    rows = films.select("year", "title")
    if by == "year":
        return rows.orderBy("year", "title")
    if by == "title":
        return rows.orderBy("title", "year")
    raise ValueError("by must be 'year' or 'title'")


def sort_by_year_title(films: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct ``(year, title)`` in year then title order.

    Without ``partitions`` the order is global (range partitioning). With ``partitions`` the
    rows are hash-partitioned by year into that many partitions, so each year lies wholly in
    one, and each partition is sorted; the de-duplication reuses that partitioning.
    """
    rows = films.select("year", "title")
    if partitions is None:
        return rows.distinct().orderBy("year", "title")
    return rows.repartition(partitions, "year").distinct().sortWithinPartitions("year", "title")


def sort_records(records: DataFrame, partitions: int | None = None, keys=("key",)) -> DataFrame:
    """Hash-partition records by key into ``partitions`` partitions, each sorted by key.

    Records of one key share a partition; there is no order across partitions.
    """
    keys = list(keys)
    placed = records.repartition(*keys) if partitions is None else records.repartition(partitions, *keys)
    return placed.sortWithinPartitions(*keys)


def total_order_sort(records: DataFrame, partitions: int | None = None, keys=("key",), tie_breakers=("value",)) -> DataFrame:
    """Range-partition records into ``partitions`` sorted partitions; read in partition order,
    keys are non-decreasing.

    The range bounds are sampled on the key and the ``tie_breakers``, so a hot key with many
    values is spread over several partitions instead of landing in one.
    """
    cols = list(keys) + [c for c in tie_breakers if c in records.columns]
    placed = records.repartitionByRange(*cols) if partitions is None else records.repartitionByRange(partitions, *cols)
    return placed.sortWithinPartitions(*cols)
