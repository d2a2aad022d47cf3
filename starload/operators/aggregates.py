"""Grouped counts, distinct members, top-k and key maxima.

Group-bys aggregate partially on the map side, so a hot group reaches the
shuffle as one partial row per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_group(df: DataFrame, by: str | Column, column: str, alias: str) -> DataFrame:
    """Non-NULL values of ``column`` per group (NULL group keys form a group)."""
    return df.groupBy(by).agg(F.count(column).alias(alias))


def count_distinct_by_group(df: DataFrame, by: str | Column, column: str,
                            alias: str) -> DataFrame:
    """Exact number of distinct non-NULL values of ``column`` per group."""
    return df.groupBy(by).agg(F.count_distinct(column).alias(alias))


def distinct_members(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct over the key and all attributes together."""
    return df.select(*columns).distinct()


def max_surrogate_key(dim: DataFrame, surrogate_key: str) -> Column:
    """The largest key issued so far, 0 for an empty dimension, as a scalar
    subquery column (evaluated once, not per row)."""
    return dim.select(F.coalesce(F.max(surrogate_key), F.lit(0)).cast("bigint")).scalar()


def top_k(df: DataFrame, by: str, k: int, tiebreak: str) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties by ``tiebreak`` ascending
    (NULL last); planned as a per-task top-k plus a final merge."""
    return df.orderBy(F.desc(by), F.asc_nulls_last(tiebreak)).limit(k)


def sort_by_aggregate(df: DataFrame, by: str, tiebreak: str) -> DataFrame:
    """All rows by ``by`` descending, ties by ``tiebreak`` ascending (NULL last)."""
    return df.orderBy(F.desc(by), F.asc_nulls_last(tiebreak))
