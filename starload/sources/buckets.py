"""A table whose rows lie in buckets by the hash of their key, so that an upsert of a
few keys reads and rewrites only their buckets.

The number of buckets follows the table's size. It is part of the folder name
(``of=4/version=7/bucket=2``); a table that outgrows its buckets is written anew
with more of them, and readers change over when that write is committed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources import fs
from starload.sources.storage import PartitionedTable

BUCKET = "bucket"


class BucketedTable:
    """``rows_per_bucket`` is the size at which buckets are laid out; they may grow to
    twice that. A version is the text ``<buckets>/<version of that layout>``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema_ddl: str, columns: tuple[str, ...],
                 rows_per_bucket: int):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema_ddl = schema_ddl
        self.columns = columns
        self.rows_per_bucket = rows_per_bucket

    def layout(self, buckets: int) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.path}/of={buckets}", BUCKET, f"{self.schema_ddl}, {BUCKET} int",
                                (*self.columns, BUCKET))

    def current_version(self) -> str | None:
        """The newest version of the layout with the most buckets."""
        names = fs.list_children(self.spark, self.path)
        for buckets in sorted((int(name[3:]) for name in names if name.startswith("of=")), reverse=True):
            version = self.layout(buckets).current_version()
            if version is not None:
                return f"{buckets}/{version}"
        return None

    def exists(self) -> bool:
        return self.current_version() is not None

    def stored(self, version: str) -> tuple[PartitionedTable, int]:
        """The layout of a version and its number there."""
        buckets, number = map(int, version.split("/"))
        return self.layout(buckets), number

    def read(self, version: str | None = None) -> DataFrame:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        table, number = self.stored(version)
        return table.read(number).drop(BUCKET)

    def read_or_empty(self) -> DataFrame:
        return self.read() if self.exists() else self.spark.createDataFrame([], self.schema_ddl).select(*self.columns)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def write(self, df: DataFrame, buckets: int = 1) -> str:
        """Replace the whole table, laid out anew for its number of rows but in no
        fewer than ``buckets``."""
        df = df.select(*self.columns)
        current = self.current_version()
        buckets = max(buckets, -(-df.count() // self.rows_per_bucket), int(current.split("/")[0]) if current else 1)
        return f"{buckets}/{self.layout(buckets).write_partitions(df.withColumn(BUCKET, self._bucket(buckets)), replace_all=True)}"

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets in which the rows of ``keys`` belong (at most as many as there are buckets)."""
        version = self.current_version()
        return [] if version is None else [row[0] for row in keys.select(
            self._bucket(int(version.split("/")[0])).alias(BUCKET)).distinct().collect()]

    def read_buckets(self, buckets: list[int]) -> DataFrame:
        table, _ = self.stored(self.current_version())
        return table.read_partitions(buckets).drop(BUCKET)

    def write_buckets(self, df: DataFrame, touched: list[int], gained: int) -> str:
        """Replace the buckets ``touched``, to which the rows of ``df`` belong; the others stay as they are.

        The table gains at most ``gained`` rows. If it could outgrow its buckets by them, this
        same write lays all of it out anew, so that no row is written twice."""
        table, _ = self.stored(self.current_version())
        buckets = int(table.path.rsplit("=", 1)[1])
        rows = table.read().count() + gained  # from the files' footers
        if rows <= 2 * self.rows_per_bucket * buckets:
            return f"{buckets}/{table.write_partitions(df.withColumn(BUCKET, self._bucket(buckets)))}"
        others = self.read_buckets([number for number in range(buckets) if number not in touched])
        more = -(-rows // self.rows_per_bucket)
        whole = df.select(*self.columns).unionByName(others).withColumn(BUCKET, self._bucket(more))
        return f"{more}/{self.layout(more).write_partitions(whole, replace_all=True)}"
