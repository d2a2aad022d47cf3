"""The star as one wide table for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import size_checked_broadcast
from starload.plans.model import GAMES_FACT, DimensionSpec
from starload.sources.storage import Warehouse


def _members(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One member per surrogate key: the first by its stored columns, NULLs last."""
    shown = [c for c in spec.stored_columns if c != spec.surrogate_key]
    ordered = F.struct(*(part for c in shown for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    return (dim.where(F.col(spec.surrogate_key).isNotNull()).groupBy(spec.surrogate_key).agg(F.min(ordered).alias("m"))
            .select(spec.surrogate_key, *(F.col(f"m.{c}") for c in shown)))


def wide_entries(warehouse: Warehouse) -> DataFrame:
    """One row per fact row: its medal and the attributes of its four members.

    Reads the tables by their names in the gold schema. Keys that are NULL or
    that no member holds leave the columns of their dimension NULL."""
    spark, schema = warehouse.spark, warehouse.gold_schema
    rows = spark.table(f"`{schema}`.`{GAMES_FACT.table}`")
    for spec in GAMES_FACT.dimensions:
        dim = spark.table(f"`{schema}`.`{spec.table}`")
        rows = rows.join(size_checked_broadcast(_members(dim, spec), bounded_by=dim), spec.surrogate_key, "left")
    return rows.drop(*GAMES_FACT.key_columns)


def _first_member_sql(table: str, surrogate: str, columns: str) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns.split(", "))
    return (f"(SELECT {surrogate}, {columns} FROM {table} WHERE {surrogate} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {surrogate} ORDER BY {order}) = 1)")


WIDE_ENTRIES_SQL = f"""
SELECT medal, id, name, sex, age, height, weight, BMI, Date_ID, Day, Month, year, event, sport, country, noc
FROM gold_results
LEFT JOIN {_first_member_sql("gold_athletes", "dim_athlete_key", "id, name, sex, age, height, weight, BMI")} USING (dim_athlete_key)
LEFT JOIN {_first_member_sql("gold_dates", "dim_date_key", "Date_ID, Day, Month, year")} USING (dim_date_key)
LEFT JOIN {_first_member_sql("gold_events", "dim_event_key", "event, sport")} USING (dim_event_key)
LEFT JOIN {_first_member_sql("gold_teams", "dim_country_key", "country, noc")} USING (dim_country_key)
"""
