"""Versioned storage: commits, invisibility of unfinished writes, no overwrites."""

from starload.sources import fs
from starload.sources.storage import PartitionedTable, VersionedTable
from starload.streaming.common import read_batches, write_batch_once

DDL = "v string, day bigint"


def test_versioned_table_ignores_unfinished_versions(spark, work_dir):
    table = VersionedTable(spark, f"{work_dir}/t", DDL)
    assert not table.exists()
    assert table.read_or_empty().count() == 0
    assert table.write(spark.createDataFrame([("a", 1)], DDL)) == 1
    # An abandoned attempt: a version folder holding files but no commit marker.
    spark.createDataFrame([("zzz", 9)], DDL).write.parquet(f"{work_dir}/t/v00000002/partial")
    assert table.current_version() == 1
    assert [r.v for r in table.read().collect()] == ["a"]
    # The next write goes above every folder present and never reuses one.
    version = table.write(spark.createDataFrame([("b", 2)], DDL))
    assert version == 3 and [r.v for r in table.read().collect()] == ["b"]
    assert [r.v for r in table.read(1).collect()] == ["a"]


def test_partitioned_table_is_copy_on_write(spark, work_dir):
    table = PartitionedTable(spark, f"{work_dir}/f", "day", DDL, ("v", "day"))
    assert not table.exists() and table.read().count() == 0
    table.write_partitions(spark.createDataFrame([("a", 1), ("b", 2), ("n", None)], DDL))
    table.write_partitions(spark.createDataFrame([("b2", 2)], DDL))
    assert sorted((r.v, r.day) for r in table.read().collect()) == [
        ("a", 1), ("b2", 2), ("n", None)]
    assert [r.v for r in table.read_partitions([2]).collect()] == ["b2"]
    assert [r.v for r in table.read_partitions([None]).collect()] == ["n"]
    # An unfinished write of several days shows none of them.
    spark.createDataFrame([("a3",)], "v string").write.parquet(f"{work_dir}/f/version=3/_temporary/day=1")
    spark.createDataFrame([("a3",)], "v string").write.parquet(f"{work_dir}/f/version=3/day=1")
    assert sorted((r.v, r.day) for r in table.read().collect() if r.day is not None) == [
        ("a", 1), ("b2", 2)]
    # Earlier copies are still on storage, untouched.
    assert fs.exists(spark, f"{work_dir}/f/version=1/day=1")


def test_stream_batch_is_stored_once(spark, work_dir):
    root = f"{work_dir}/out"
    first = spark.createDataFrame([("a", 1)], DDL)
    write_batch_once(first, root, 0)
    # A retried batch finds its committed copy and writes nothing.
    write_batch_once(spark.createDataFrame([("other", 5)], DDL), root, 0)
    write_batch_once(spark.createDataFrame([("c", 3)], DDL), root, 1)
    rows = sorted((r.v, r.batch) for r in read_batches(spark, root, DDL).collect())
    assert rows == [("a", 0), ("c", 1)]
