"""Reading the source and previously loaded tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.plans.model import SOURCE_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` as a DataFrame (column pruning and filter
    pushdown reach the scan through Catalyst)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sql_on_files(spark: SparkSession, query: str) -> DataFrame:
    """Run SQL that reads Parquet paths directly (``parquet.`path` ``),
    without registering a table."""
    return spark.sql(query)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name (for example ``gold.dim_athlete``)."""
    return spark.table(name)


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The source table, with its 18 columns in source order."""
    return read_table(spark, folder, "entry_rows").select(*SOURCE_COLUMNS)


class SourceFolder:
    """Names of the tables one folder holds: the source, the delivered files,
    the bookmark and the gold tables of an earlier load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def entries(self) -> DataFrame:
        return read_entries(self.spark, self.folder)

    def files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "entry_files")

    def marks(self) -> DataFrame:
        return read_table(self.spark, self.folder, "load_marks")

    def gold(self, table: str) -> DataFrame:
        """One of gold_athletes, gold_teams, gold_events, gold_dates, gold_results."""
        return read_table(self.spark, self.folder, table)
