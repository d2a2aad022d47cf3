"""Repair of a star in which earlier loads issued one member several keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import key_lookup, size_checked_broadcast
from starload.operators.merge import fact_grains
from starload.plans.dimensions import dimension_table, register_dimension
from starload.plans.facts import fact_table
from starload.plans.model import DIMENSIONS, GAMES_FACT, DimensionSpec
from starload.plans.pipeline import current_dimensions, current_fact
from starload.plans.quality import key_to_business_key
from starload.sources.storage import Warehouse


def one_member_per_key(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The member with the smallest surrogate key of each business key; members
    without a business key go."""
    others = [c for c in spec.stored_columns if c not in (spec.stored_key, spec.surrogate_key)]
    return (dim.where(F.col(spec.stored_key).isNotNull() & F.col(spec.surrogate_key).isNotNull())
            .groupBy(spec.stored_key).agg(F.min(F.struct(spec.surrogate_key, *others)).alias("m"))
            .select(spec.stored_key, "m.*").select(*spec.stored_columns))


def repointed(fact: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``fact`` with each key of one dimension replaced by the smallest key of
    the same business key: NULL if only members without one hold it, and
    unchanged if no member does."""
    smallest = key_lookup(dim, spec.stored_key, spec.surrogate_key).withColumnRenamed(spec.surrogate_key, "new_key")
    moved = (key_to_business_key(dim, spec).join(smallest, spec.stored_key, "left")
             .select(spec.surrogate_key, "new_key", F.lit(True).alias("held")))
    joined = fact.join(size_checked_broadcast(moved, bounded_by=dim), spec.surrogate_key, "left")
    return joined.withColumn(spec.surrogate_key, F.when(F.col("held"), F.col("new_key")).otherwise(F.col(spec.surrogate_key))
                             ).select(*fact.columns)


def merge_duplicate_members(warehouse: Warehouse) -> None:
    """Keep one member per business key, and one fact row per grain with its best medal.

    The fact is replaced first: its new keys are also in the old dimensions, so
    readers find every member at any moment, and a stopped repair can run again."""
    dims = current_dimensions(warehouse)
    fact = current_fact(warehouse)
    for spec in GAMES_FACT.dimensions:
        fact = repointed(fact, dims[spec.name], spec)
    stored = fact_table(warehouse)
    stored.write_partitions(fact_grains(fact, GAMES_FACT), replace_all=True)
    warehouse.register_partitioned(warehouse.gold_schema, GAMES_FACT.table, stored)
    for spec in DIMENSIONS:
        register_dimension(warehouse, spec, dimension_table(warehouse, spec).write(one_member_per_key(dims[spec.name], spec)))


def _member_ctes(name: str, table: str, key: str, surrogate: str) -> str:
    return (f"{name}_held AS (SELECT {surrogate} AS k, min({key}) AS b FROM {table} GROUP BY 1),\n"
            f"{name}_least AS (SELECT {key} AS b, min({surrogate}) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY 1),\n"
            f"{name}_map AS (SELECT h.k, l.n FROM {name}_held h LEFT JOIN {name}_least l ON h.b = l.b WHERE h.k IS NOT NULL)")


MERGED_FACT_SQL = f"""
WITH {_member_ctes("a", "gold_athletes", "id", "dim_athlete_key")},
{_member_ctes("d", "gold_dates", "Date_ID", "dim_date_key")},
{_member_ctes("e", "gold_events", "event", "dim_event_key")},
{_member_ctes("c", "gold_teams", "country", "dim_country_key")},
moved AS (
  SELECT f.medal, CASE WHEN a.k IS NULL THEN f.dim_athlete_key ELSE a.n END AS dim_athlete_key,
         CASE WHEN d.k IS NULL THEN f.dim_date_key ELSE d.n END AS dim_date_key,
         CASE WHEN e.k IS NULL THEN f.dim_event_key ELSE e.n END AS dim_event_key,
         CASE WHEN c.k IS NULL THEN f.dim_country_key ELSE c.n END AS dim_country_key
  FROM gold_results f LEFT JOIN a_map a ON f.dim_athlete_key = a.k LEFT JOIN d_map d ON f.dim_date_key = d.k
  LEFT JOIN e_map e ON f.dim_event_key = e.k LEFT JOIN c_map c ON f.dim_country_key = c.k)
SELECT CASE WHEN bool_or(medal = 'Gold') THEN 'Gold' WHEN bool_or(medal = 'Silver') THEN 'Silver'
            WHEN bool_or(medal = 'Bronze') THEN 'Bronze' ELSE min(medal) END AS medal,
       dim_athlete_key, dim_date_key, dim_event_key, dim_country_key
FROM moved GROUP BY ALL
"""
