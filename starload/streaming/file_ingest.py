"""Continuous ingest of delivered files.

Deliveries land as line tables (Parquet files of file_name, line_no, line),
the form in which the loader keeps raw CSV lines. Each micro-batch is parsed
exactly as the batch ingest does and written to its own folder of the
source table and of the quarantine, so a restart from the checkpoint never
loses or repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.sources.csv_lines import quarantine_rows, split_fields, type_fields
from starload.streaming.common import file_stream, read_batches, run_available, write_batch_once

LINES_DDL = "file_name string, line_no bigint, line string"
INGESTED_DDL = ("file_name string, line_no bigint, Date_ID string, Day int, Month int, "
                "Year int, id bigint, name string, sex string, age int, height int, "
                "weight int, team string, noc string, games string, season string, "
                "city string, sport string, event string, medal string")


def ingest_stream(spark: SparkSession, landing: str, checkpoint: str, source_root: str,
                  quarantine_root: str, files_per_batch: int = 1) -> None:
    """Process every delivery now in ``landing`` that the checkpoint has not
    seen, then stop (call again when more files arrive)."""
    lines = file_stream(spark, landing, LINES_DDL, files_per_batch).parquet(landing)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fields = split_fields(batch).persist()
        write_batch_once(type_fields(fields), source_root, batch_id)
        write_batch_once(quarantine_rows(fields), quarantine_root, batch_id)
        fields.unpersist()

    run_available(lines.writeStream.foreachBatch(sink)
                  .option("checkpointLocation", checkpoint))


def ingested_rows(spark: SparkSession, source_root: str) -> DataFrame:
    return read_batches(spark, source_root, INGESTED_DDL).drop("batch")
