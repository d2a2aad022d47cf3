"""Keep the star current from a stream of source rows.

Each micro-batch upserts the four dimensions, then the fact, as the batch
load does, with two differences that make the result independent of how
rows are split into micro-batches: a dimension member remembers the
ordering of the row it was set from (``_version``), so a late row never
overwrites a newer one; and a fact grain keeps the best medal of all rows
seen for it. Replaying a micro-batch changes nothing, so the foreachBatch
sink is exactly-once together with the checkpoint.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.merge import VERSION, latest_candidates, scd1_upsert
from starload.plans.dimensions import conform, dimension_ddl, reusable, upsert_buckets
from starload.plans.facts import in_business_terms, load_fact
from starload.plans.model import DIMENSIONS, SOURCE_DDL, SOURCE_SCHEMA, DimensionSpec
from starload.plans.pipeline import current_fact
from starload.plans.silver import silver_rows
from starload.sources.buckets import BucketedTable
from starload.sources.storage import VersionedTable, Warehouse
from starload.streaming.common import file_stream, run_available

_TYPES = dict(SOURCE_SCHEMA)


def version_ddl(spec: DimensionSpec) -> str:
    return f"struct<_order:{_TYPES[spec.order_by]}>"


def streaming_dimension(warehouse: Warehouse, spec: DimensionSpec) -> VersionedTable | BucketedTable:
    ddl = f"{dimension_ddl(spec)}, `{VERSION}` {version_ddl(spec)}"
    if spec.rows_per_bucket:
        return BucketedTable(warehouse.spark, f"{warehouse.root}/gold/{spec.table}", spec.stored_key, ddl,
                             (*spec.stored_columns, VERSION), spec.rows_per_bucket)
    return warehouse.table(f"gold/{spec.table}", ddl)


def upsert_micro_batch(warehouse: Warehouse, rows: DataFrame, batch_id: int) -> None:
    """Upsert one micro-batch of source rows into the star."""
    silver = silver_rows(rows).where(F.col("Date_ID").isNotNull()).checkpoint(eager=True)
    if silver.limit(1).count() == 0:
        return
    def upsert(spec: DimensionSpec) -> DataFrame:
        table = streaming_dimension(warehouse, spec)
        candidates = reusable(latest_candidates(silver, spec, keep_version=True), spec)
        if isinstance(table, BucketedTable) and table.exists():
            return table.read(upsert_buckets(table, candidates, spec, versioned=True)).drop(VERSION)
        target = conform(table.read_or_empty(), spec, keep=(VERSION,))
        version = table.write(scd1_upsert(target, candidates, spec,
                                          candidate_rows=candidates.count(), versioned=True))
        return table.read(version).drop(VERSION)

    # The four dimensions are independent: upsert them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        dims = dict(zip((spec.name for spec in DIMENSIONS), pool.map(upsert, DIMENSIONS)))
    load_fact(warehouse, silver, dims, combine=True)


def gold_upsert_stream(spark: SparkSession, landing: str, checkpoint: str,
                       warehouse: Warehouse, files_per_batch: int = 1) -> None:
    """Upsert every arrival file not yet processed, one micro-batch per
    ``files_per_batch`` files, then stop."""
    rows = file_stream(spark, landing, SOURCE_DDL, files_per_batch).parquet(landing)
    warehouse.ensure_namespaces()

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(warehouse, batch, batch_id)

    run_available(rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


def streamed_star_in_business_terms(warehouse: Warehouse) -> DataFrame:
    dims = {spec.name: streaming_dimension(warehouse, spec).read_or_empty().drop(VERSION)
            for spec in DIMENSIONS}
    return in_business_terms(current_fact(warehouse), dims)
