"""A fifth dimension, the games with season and city, for a star already in use.

A competition day belongs to one games, so the new key of a stored fact row
follows from its day. The fact gets one more column in place: its rows, their
other keys and its partitions stay as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import key_lookup, size_checked_broadcast
from starload.plans.dimensions import dimension_table, load_dimension
from starload.plans.model import DATE, GAMES_FACT, DimensionSpec
from starload.plans.quality import key_to_business_key
from starload.sources.storage import PartitionedTable, Warehouse

GAMES = DimensionSpec(
    name="games", table="dim_games", business_key="games", stored_key="games",
    attributes=(("season", "season"), ("city", "city")), surrogate_key="dim_games_key")


def fact_with_games(warehouse: Warehouse) -> PartitionedTable:
    """The stored fact with its games key, NULL in days written before they had one."""
    return PartitionedTable(warehouse.spark, f"{warehouse.root}/gold/{GAMES_FACT.table}", GAMES_FACT.partition_column,
                            f"{GAMES_FACT.ddl}, {GAMES.surrogate_key} bigint", (*GAMES_FACT.stored_columns, GAMES.surrogate_key))


def games_of_days(dates: DataFrame, games: DataFrame, entries: DataFrame) -> DataFrame:
    """(date key, games key) of each day that has source rows; the smallest games if a
    day has several. At most one row per member of the date dimension."""
    days = entries.groupBy("Date_ID").agg(F.min("games").alias("games"))
    return (key_to_business_key(dates, DATE).join(days, "Date_ID")
            .join(key_lookup(games, "games", GAMES.surrogate_key), "games")
            .select(DATE.surrogate_key, GAMES.surrogate_key))


def add_games_dimension(warehouse: Warehouse, entries: DataFrame) -> int:
    """Upsert the games dimension from the source and give every stored fact row its key.

    Only days whose rows hold another key are rewritten, so a second call changes
    nothing, and a call after an incremental load costs what that load's days cost.
    Rows without a day, or of a day without source rows, keep a NULL key. Returns
    the number of days written."""
    entries = entries.where(F.col("Date_ID").isNotNull() & F.col("games").isNotNull())
    load_dimension(warehouse, entries, GAMES)
    dates = dimension_table(warehouse, DATE).read_or_empty()
    keys = games_of_days(dates, dimension_table(warehouse, GAMES).read_or_empty(), entries).checkpoint(eager=True)

    def keyed(fact: DataFrame) -> DataFrame:
        found = keys.withColumnRenamed(GAMES.surrogate_key, "_found")
        return fact.join(size_checked_broadcast(found), DATE.surrogate_key, "left")

    table = fact_with_games(warehouse)
    outdated = keyed(table.read()).where(~F.col(GAMES.surrogate_key).eqNullSafe(F.col("_found")))
    days = [row[0] for row in outdated.select(DATE.surrogate_key).distinct().collect()]  # bounded by the calendar
    if days:
        rows = keyed(table.read_partitions(days)).withColumn(GAMES.surrogate_key, F.col("_found"))
        table.write_partitions(rows)
        # Registered anew, since the catalog's table lacks the column.
        warehouse.register_partitioned(warehouse.gold_schema, GAMES_FACT.table, table)
    return len(days)


def fact_by_games(warehouse: Warehouse) -> DataFrame:
    """Every stored fact row with its games, season and city."""
    games = dimension_table(warehouse, GAMES).read_or_empty()
    return (fact_with_games(warehouse).read().join(size_checked_broadcast(games), GAMES.surrogate_key, "left")
            .select(*GAMES_FACT.stored_columns, GAMES.surrogate_key, "games", "season", "city"))


GAMES_OF_FACT_SQL = """
WITH source AS (SELECT * FROM entry_rows WHERE Date_ID IS NOT NULL AND games IS NOT NULL),
ranked AS (
  SELECT games, season, city, row_number() OVER (
    PARTITION BY games ORDER BY Date_ID DESC, season DESC NULLS LAST, city DESC NULLS LAST) AS place
  FROM source),
members AS (SELECT row_number() OVER (ORDER BY games) AS dim_games_key, games, season, city FROM ranked WHERE place = 1),
days AS (SELECT dim_date_key, min(Date_ID) AS Date_ID FROM gold_dates GROUP BY dim_date_key),
day_games AS (SELECT Date_ID, min(games) AS games FROM source GROUP BY Date_ID)
SELECT f.medal, f.dim_athlete_key, f.dim_date_key, f.dim_event_key, f.dim_country_key,
       m.dim_games_key, m.games, m.season, m.city
FROM gold_results f LEFT JOIN days USING (dim_date_key) LEFT JOIN day_games USING (Date_ID)
LEFT JOIN members m ON m.games = day_games.games
"""
