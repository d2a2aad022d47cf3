"""The bookmark and the incremental extract.

The bookmark is the largest ``Date_ID`` already extracted. A run fixes both
bounds before it copies anything: lower = the bookmark (none means open),
upper = the largest ``Date_ID`` in the source. Both are single aggregates;
the batch filter is pushed into the source scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.transform import range_filter
from starload.plans.model import BATCH_COLUMN, BOOKMARK_COLUMN
from starload.sources.storage import VersionedTable

BOOKMARK_DDL = f"{BOOKMARK_COLUMN} string"


def read_bookmark(marks: DataFrame) -> str | None:
    """The largest non-null ``last_load`` (None if there is none)."""
    return marks.select(F.max(BOOKMARK_COLUMN)).first()[0]


def high_watermark(source: DataFrame, column: str = BATCH_COLUMN,
                   above: str | None = None) -> str | None:
    """The largest value of ``column`` in the source, as ``max_date``.

    With ``above`` (the bookmark) only values above it are considered: the
    result is the same whenever any row lies above the bookmark (and None
    when none does, i.e. the batch is empty), but the filter reaches the
    Parquet scan, so row groups whose statistics lie at or below the
    bookmark are skipped instead of read."""
    rows = source if above is None else source.where(F.col(column) > F.lit(above))
    return rows.select(F.max(column).alias("max_date")).first()[0]


def batch_rows(source: DataFrame, lower: str | None, upper: str | None, column: str = BATCH_COLUMN) -> DataFrame:
    """Source rows with ``lower < column <= upper`` as strings."""
    return range_filter(source, column, lower, upper)


def bookmark_frame(spark: SparkSession, value: str | None) -> DataFrame:
    return spark.createDataFrame([(value,)], BOOKMARK_DDL)


def stored_bookmark(table: VersionedTable) -> str | None:
    return read_bookmark(table.read()) if table.exists() else None


def advance_bookmark(table: VersionedTable, value: str) -> None:
    """Store ``value`` as a new one-row version of the bookmark table."""
    table.write(bookmark_frame(table.spark, value).coalesce(1))


BATCH_SQL = """
SELECT * FROM entry_rows
WHERE Date_ID IS NOT NULL
  AND (Date_ID > (SELECT max(last_load) FROM load_marks)
       OR (SELECT max(last_load) FROM load_marks) IS NULL)
"""
