"""Running aggregates over arriving source rows, with state in the
checkpoint: medal entries per team, and athletes as first seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.plans.model import SOURCE_DDL
from starload.streaming.common import file_stream, read_batches, run_available, write_batch_once

MEDAL_COUNTS_DDL = "country string, total_medals bigint"
NEW_ATHLETES_DDL = "id bigint, first_date_id string, entry_count bigint"


def medal_counts_stream(spark: SparkSession, landing: str, checkpoint: str,
                        output_root: str, files_per_batch: int = 1) -> None:
    """Count non-null medal values per team as rows arrive. Every trigger
    stores the changed teams; the running state lives in the checkpoint."""
    rows = file_stream(spark, landing, SOURCE_DDL, files_per_batch).parquet(landing)
    counts = (rows.groupBy(F.col("team").alias("country"))
              .agg(F.count("medal").alias("total_medals")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, output_root, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(sink)
                  .option("checkpointLocation", checkpoint))


def new_athletes_stream(spark: SparkSession, landing: str, checkpoint: str,
                        output_root: str, files_per_batch: int = 1) -> None:
    """Announce each athlete when first seen; later rows update its first
    competition day (a late row can lower it) and its entry count."""
    rows = file_stream(spark, landing, SOURCE_DDL, files_per_batch).parquet(landing)
    seen = (rows.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min("Date_ID").alias("first_date_id"),
                 F.count(F.lit(1)).alias("entry_count")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, output_root, batch_id)

    run_available(seen.writeStream.outputMode("update").foreachBatch(sink)
                  .option("checkpointLocation", checkpoint))


def latest_per_key(spark: SparkSession, output_root: str, schema_ddl: str,
                   keys: list[str]) -> DataFrame:
    """The current value per key: the row from the latest batch that
    updated it (one row per key and batch, so the window is per key)."""
    updates = read_batches(spark, output_root, schema_ddl)
    order = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return (updates.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank", "batch"))


# DuckDB statements of the final state of the two running aggregates.
MEDAL_COUNTS_SQL = """
SELECT team AS country, count(medal) AS total_medals FROM entry_rows GROUP BY team
"""

NEW_ATHLETES_SQL = """
SELECT id, min(Date_ID) AS first_date_id, count(*) AS entry_count
FROM entry_rows WHERE id IS NOT NULL GROUP BY id
"""
