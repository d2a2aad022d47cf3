"""Type 1 dimensions: storage, upsert from a silver batch, adoption of an
earlier load's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.aggregates import max_surrogate_key
from starload.operators.merge import VERSION, latest_candidates, scd1_upsert
from starload.plans.model import DimensionSpec
from starload.sources.buckets import BucketedTable
from starload.sources.storage import VersionedTable, Warehouse


def dimension_ddl(spec: DimensionSpec) -> str:
    """Stored schema: business key, attributes, BMI if any, surrogate key."""
    types = dict(spec.silver_schema)
    cols = [(spec.stored_key, types[spec.business_key])]
    cols += [(dst, types[src]) for src, dst in spec.attributes]
    if spec.with_bmi:
        cols.append(("BMI", "double"))
    cols.append((spec.surrogate_key, "bigint"))
    return ", ".join(f"`{name}` {kind}" for name, kind in cols)


def dimension_table(warehouse: Warehouse, spec: DimensionSpec) -> VersionedTable | BucketedTable:
    if spec.rows_per_bucket:
        return BucketedTable(warehouse.spark, f"{warehouse.root}/gold/{spec.table}", spec.stored_key,
                             dimension_ddl(spec), spec.stored_columns, spec.rows_per_bucket)
    return warehouse.table(f"gold/{spec.table}", dimension_ddl(spec))


def conform(df: DataFrame, spec: DimensionSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns of a dimension in stored order and stored types, plus ``keep``."""
    types = dict(part.strip("`").split("` ") for part in dimension_ddl(spec).split(", "))
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in spec.stored_columns],
                     *[F.col(c) for c in keep])


def reusable(candidates: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Candidates for an upsert, which reads them several times.

    The few of a small dimension are checkpointed, so that the batch is not scanned
    again. Those of one that grows with the data are not stored: all but
    one of the reads need their keys alone, which the batch gives for less."""
    return candidates if spec.rows_per_bucket else candidates.checkpoint(eager=True)


def upsert_dimension(current: DataFrame, silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension after upserting the batch's candidates (one row per business
    key of the batch) into ``current``."""
    candidates = reusable(latest_candidates(silver, spec), spec)
    return scd1_upsert(conform(current, spec), candidates, spec,
                       candidate_rows=candidates.count())


def register_dimension(warehouse: Warehouse, spec: DimensionSpec, version: int | str) -> None:
    """Point the dimension's catalog table to a stored version."""
    table = dimension_table(warehouse, spec)
    if isinstance(table, BucketedTable):
        warehouse.register_partitioned(warehouse.gold_schema, spec.table, table.stored(version)[0])
    else:
        warehouse.register(warehouse.gold_schema, spec.table, table.version_path(version))


def upsert_buckets(table: BucketedTable, candidates: DataFrame, spec: DimensionSpec, versioned: bool = False) -> str:
    """Upsert candidates into the buckets that hold or will hold them.

    New keys go on from the largest key of all buckets, of which only that
    column is read. ``versioned`` as in ``scd1_upsert``."""
    touched = table.buckets_of(candidates)
    if not touched:
        return table.current_version()
    stored = conform(table.read_buckets(touched), spec, keep=(VERSION,) if versioned else ())
    rows = candidates.count()
    upserted = scd1_upsert(stored, candidates, spec, candidate_rows=rows, versioned=versioned,
                           last_key=max_surrogate_key(table.read(), spec.surrogate_key))
    return table.write_buckets(upserted, touched, gained=rows)


def load_dimension(warehouse: Warehouse, silver: DataFrame, spec: DimensionSpec) -> int | str:
    """Upsert one dimension from a silver batch into its gold table, creating
    the table at its storage path if missing; returns the new version."""
    table = dimension_table(warehouse, spec)
    if isinstance(table, BucketedTable) and table.exists():
        version = upsert_buckets(table, reusable(latest_candidates(silver, spec), spec), spec)
    else:
        version = table.write(upsert_dimension(table.read_or_empty(), silver, spec))
    register_dimension(warehouse, spec, version)
    return version


def adopt_dimension(warehouse: Warehouse, existing: DataFrame, spec: DimensionSpec) -> int | str:
    """Take over a dimension loaded earlier, as the first stored version."""
    version = dimension_table(warehouse, spec).write(conform(existing, spec))
    register_dimension(warehouse, spec, version)
    return version
