"""Saving intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.session import new_work_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared folder and read it back.

    This cuts the lineage, so later steps survive lost executors without
    recomputing it, and it gives the planner the table's true size."""
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
