"""The fact: key resolution against the dimensions, grain selection, and a
partition-scoped upsert.

The fact is partitioned by time (that of the games by ``dim_date_key``). A batch
only carries grains of its own days, so an upsert reads and rewrites just those
partitions: its cost follows the batch, not the size of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import key_lookup, size_checked_broadcast, star_key_join
from starload.operators.merge import fact_grains, fact_upsert
from starload.plans.model import GAMES_FACT, FactSpec
from starload.plans.quality import key_to_business_key
from starload.sources.storage import PartitionedTable, Warehouse

BUSINESS_COLUMNS = ("id", "Date_ID", "event", "country", "medal")


def fact_table(warehouse: Warehouse, spec: FactSpec = GAMES_FACT) -> PartitionedTable:
    return PartitionedTable(warehouse.spark, f"{warehouse.root}/gold/{spec.table}",
                            spec.partition_column, spec.ddl, spec.stored_columns)


def resolve_fact_keys(silver: DataFrame, dims: dict[str, DataFrame],
                      spec: FactSpec = GAMES_FACT) -> DataFrame:
    """Each silver row with its four surrogate keys: the smallest key of the
    members whose business key equals the row's; NULL if none."""
    lookups = []
    for d in spec.dimensions:
        dim = dims[d.name]
        lookups.append((d.business_key, d.surrogate_key,
                        key_lookup(dim, d.stored_key, d.surrogate_key), dim))
    rows = silver.select(*spec.measure_columns, *[name for name, _ in spec.own_keys], *[d.business_key for d in spec.dimensions])
    return star_key_join(rows, lookups).select(*spec.stored_columns)


def batch_grains(silver: DataFrame, dims: dict[str, DataFrame],
                 spec: FactSpec = GAMES_FACT) -> DataFrame:
    return fact_grains(resolve_fact_keys(silver, dims, spec), spec)


def load_fact(warehouse: Warehouse, silver: DataFrame, dims: dict[str, DataFrame],
              spec: FactSpec = GAMES_FACT, combine: bool = False) -> None:
    """Upsert the batch's grains into the fact.

    Only the day partitions the batch touches are read; their merged
    content is written as a new committed version of exactly those days, so
    the untouched days are neither read nor rewritten, and nothing is
    overwritten: a stopped or crashed write leaves the previous copies
    current, and running the stage again gives the same result."""
    table = fact_table(warehouse, spec)
    grains = batch_grains(silver, dims, spec).checkpoint(eager=True)
    # Touched partitions: one per competition day of the batch, so the list
    # is bounded by the calendar, not by the data.
    touched = [r[0] for r in grains.select(spec.partition_column).distinct().collect()]
    stored = table.read_partitions(touched)
    merged = fact_upsert(stored, grains, spec, combine=combine)
    version = table.write_partitions(merged)
    warehouse.register_partitioned(warehouse.gold_schema, spec.table, table, version)


def adopt_fact(warehouse: Warehouse, existing: DataFrame, spec: FactSpec = GAMES_FACT) -> None:
    """Take over a fact loaded earlier (rows as they are, repeats kept)."""
    table = fact_table(warehouse, spec)
    typed = existing.select(*[F.col(name).cast(kind).alias(name) for name, kind in spec.stored_types.items()])
    table.write_partitions(typed)
    warehouse.register_partitioned(warehouse.gold_schema, spec.table, table)


def in_business_terms(fact: DataFrame, dims: dict[str, DataFrame],
                      spec: FactSpec = GAMES_FACT) -> DataFrame:
    """The fact with each surrogate key replaced by the business key of the
    member holding it (the smallest if several; NULL if none)."""
    out = fact
    for d in spec.dimensions:
        lookup = key_to_business_key(dims[d.name], d)
        out = out.join(size_checked_broadcast(lookup, bounded_by=dims[d.name]),
                       d.surrogate_key, "left")
    return out.select(*[F.col(d.stored_key) for d in spec.dimensions], *[name for name, _ in spec.own_keys],
                      *spec.measure_columns)
