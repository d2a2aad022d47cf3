"""Joins: size-checked broadcast, key lookups against dimensions, and the
star join that swaps business keys for surrogate keys.

A side is broadcast only after its size (row count times row width) is checked
against ``spark.starload.broadcastMaxBytes`` (default 16 MiB); beyond it the join
stays a shuffle join, where adaptive execution splits skewed partitions. The driver
holds several copies of a broadcast table, and loads broadcast several at a time, so
the default leaves all but small tables to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_BYTES_CONF = "spark.starload.broadcastMaxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 16 * 1024 * 1024
# Bytes allowed for a text value: the longest names have about 110 characters.
TEXT_BYTES = 128
VALUE_BYTES = 8
# What the hash table of a broadcast adds to each row.
ROW_BYTES = 48


def fits_broadcast(df: DataFrame, rows: int) -> bool:
    """Whether ``rows`` rows of ``df``'s columns stay within the broadcast limit."""
    limit = int(df.sparkSession.conf.get(BROADCAST_MAX_BYTES_CONF, str(DEFAULT_BROADCAST_MAX_BYTES)))
    width = ROW_BYTES + sum(TEXT_BYTES if kind == "string" else VALUE_BYTES for _, kind in df.dtypes)
    return rows * width <= limit


def size_checked_broadcast(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it is small enough, judged by the row count of
    ``bounded_by`` (default ``df`` itself, usually the stored table ``df``
    derives from); otherwise ``df`` unchanged, so the join plans as a shuffle
    join."""
    source = bounded_by if bounded_by is not None else df
    return F.broadcast(df) if fits_broadcast(df, source.count()) else df


def key_lookup(dim: DataFrame, stored_key: str, surrogate_key: str) -> DataFrame:
    """business key -> surrogate key; several members holding one business
    key resolve to the smallest key, and NULL business keys never match."""
    return (dim.where(F.col(stored_key).isNotNull())
            .groupBy(stored_key).agg(F.min(surrogate_key).alias(surrogate_key)))


def existing_members(src: DataFrame, dim: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Incoming rows whose business key the dimension already holds, with the key."""
    return src.join(key_lookup(dim, key, surrogate_key), key, "inner")


def new_members(src: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose business key the dimension does not hold yet."""
    return src.where(F.col(key).isNotNull()).join(
        dim.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def star_key_join(rows: DataFrame, lookups: list[tuple[str, str, DataFrame, DataFrame]]) -> DataFrame:
    """Attach one surrogate key per dimension to ``rows``.

    ``lookups`` holds (row column, surrogate key, business key -> key lookup,
    stored dimension) tuples. A NULL or unmatched value keeps the row with a
    NULL key. Each lookup is broadcast when its dimension is small enough,
    so a hot business key (a team holding a large share of the rows) causes
    no skewed shuffle; a large dimension joins by shuffle, after the others, when
    the rows hold short keys in place of texts."""
    out = rows
    sized = [(fits_broadcast(lookup, stored.count()), column, lookup) for column, _, lookup, stored in lookups]
    for small, column, lookup in sorted(sized, key=lambda each: not each[0]):
        key_name = lookup.columns[0]
        side = F.broadcast(lookup) if small else lookup
        if key_name != column:
            side = side.withColumnRenamed(key_name, column)
        out = out.join(side, column, "left")
    return out
