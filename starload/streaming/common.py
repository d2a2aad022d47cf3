"""Shared pieces: idempotent per-batch sinks and stream runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starload.sources import fs
from starload.sources.storage import SUCCESS


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:010d}"


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output under its own folder, as a new attempt
    committed by ``_SUCCESS``. A micro-batch run again after a failure finds
    its committed copy and writes nothing (a replayed batch reads the same
    files, so its output is the same); an uncommitted attempt is ignored by
    readers and never overwritten."""
    spark = df.sparkSession
    folder = batch_folder(root, batch_id)
    if fs.glob_paths(spark, f"{folder}/attempt=*/{SUCCESS}"):
        return
    df.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, root: str, schema_ddl: str, batches: range | None = None) -> DataFrame:
    """Every micro-batch stored so far (one committed attempt each), with its
    batch number; with ``batches`` only those, without listing the others."""
    chosen: dict[str, str] = {}
    folders = [f"{root}/batch=*"] if batches is None else [batch_folder(root, number) for number in batches]
    for marker in (path for folder in folders for path in fs.glob_paths(spark, f"{folder}/attempt=*/{SUCCESS}")):
        attempt = marker.rsplit("/", 1)[0]
        batch = attempt.rsplit("/", 2)[-2]
        chosen[batch] = min(chosen.get(batch, attempt), attempt)
    if not chosen:
        return spark.createDataFrame([], schema_ddl + ", batch bigint")
    return (spark.read.schema(schema_ddl + ", batch bigint, attempt string")
            .option("basePath", root).parquet(*sorted(chosen.values())).drop("attempt"))


def file_stream(spark: SparkSession, path: str, schema_ddl: str,
                files_per_batch: int = 1) -> DataStreamReader:
    """A stream over Parquet files arriving in ``path``, oldest first."""
    return (spark.readStream.schema(schema_ddl)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false"))


def run_available(query_builder) -> None:
    """Start a stream that processes everything available, then stops."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
