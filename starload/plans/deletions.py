"""Deletions in the source, carried to every stored layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.dimensions import dimension_table, register_dimension
from starload.plans.facts import fact_table
from starload.plans.model import ATHLETE, GAMES_FACT
from starload.plans.pipeline import landed_rows, silver_table, write_silver
from starload.sources.storage import Warehouse

KEY, SURROGATE = ATHLETE.stored_key, ATHLETE.surrogate_key


def gone_athletes(members: DataFrame, source: DataFrame) -> DataFrame:
    """The ids of stored members that no source row has any more."""
    return members.where(F.col(KEY).isNotNull()).select(KEY).distinct().join(source.select(ATHLETE.business_key), KEY, "left_anti")


def without_gone_entries(fact: DataFrame, members: DataFrame, gone: DataFrame) -> DataFrame:
    """``fact`` without the rows whose athlete key only gone members hold."""
    lost = (members.join(gone, KEY, "left_semi").select(SURROGATE)
            .join(members.join(gone, KEY, "left_anti").select(SURROGATE), SURROGATE, "left_anti"))
    return fact.join(lost, SURROGATE, "left_anti").select(*fact.columns)


def _clean_bronze(warehouse: Warehouse, gone: DataFrame) -> None:
    """Land the source rows of all batches anew without those of gone athletes; the
    new batch stands for all earlier ones."""
    rows = landed_rows(warehouse)
    if rows is None or rows.join(gone, KEY, "left_semi").isEmpty():
        return
    lowers, uppers, _ = zip(*warehouse.landed_batches())

    def widest(bounds: tuple, choose) -> str | None:
        return None if None in bounds else reduce(choose, bounds)

    warehouse.land_batch(rows.join(gone, KEY, "left_anti").select(*rows.columns), widest(lowers, min), widest(uppers, max))


def remove_gone_athletes(warehouse: Warehouse, source: DataFrame) -> None:
    """Remove athletes that the source no longer holds from bronze, silver, the fact and
    their dimension, without changing any other row.

    The dimension comes last: until then it tells who is gone, so a stopped removal
    can run again. Earlier versions stay on storage until they are cleared away."""
    table = dimension_table(warehouse, ATHLETE)
    members = table.read_or_empty()
    gone = gone_athletes(members, source).checkpoint(eager=True)
    if gone.isEmpty():
        return
    _clean_bronze(warehouse, gone)
    if silver_table(warehouse).exists():
        silver = silver_table(warehouse).read()
        if not silver.join(gone, KEY, "left_semi").isEmpty():
            write_silver(warehouse, silver.join(gone, KEY, "left_anti").select(*silver.columns).drop("BMI").withColumnRenamed("country", "team"))
    fact = fact_table(warehouse)
    fact.write_partitions(without_gone_entries(fact.read(), members, gone), replace_all=True)
    warehouse.register_partitioned(warehouse.gold_schema, GAMES_FACT.table, fact)
    register_dimension(warehouse, ATHLETE, table.write(members.join(gone, KEY, "left_anti")))


REMAINING_FACT_SQL = """
WITH gone AS (SELECT id FROM gold_athletes WHERE id IS NOT NULL
              EXCEPT SELECT id FROM entry_rows WHERE id IS NOT NULL),
lost AS (SELECT dim_athlete_key AS k FROM gold_athletes WHERE id IN (SELECT id FROM gone) AND dim_athlete_key IS NOT NULL
         EXCEPT SELECT dim_athlete_key FROM gold_athletes WHERE id IS NULL OR id NOT IN (SELECT id FROM gone))
SELECT * FROM gold_results WHERE dim_athlete_key IS NULL OR dim_athlete_key NOT IN (SELECT k FROM lost)
"""
