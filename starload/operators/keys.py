"""Dense surrogate keys in business-key order, computed in parallel.

A global ``row_number()`` would pull every new member into one partition.
Instead the members are range-partitioned and sorted by business key and
checkpointed (range bounds are sampled, so the layout must be fixed before
positions are read); each partition's row count gives its starting offset,
and a row's key is start + offset of its partition + its position within
the partition. The result equals a global row number in key order, for any
partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import shared_root


def assign_dense_keys(members: DataFrame, order_by: list[str], key_name: str,
                      start: Column | int) -> DataFrame:
    """Add ``key_name`` = start + 1, start + 2, ... in ascending ``order_by``
    order. ``order_by`` must be unique over ``members``; ``start`` may be a
    scalar-subquery column (the current largest key)."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    spark = members.sparkSession
    shared_root(spark)  # makes sure a checkpoint folder exists
    laid_out = (members.repartitionByRange(*order_by)
                .sortWithinPartitions(*order_by)
                .checkpoint(eager=True))
    positioned = (laid_out
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()
                              - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    # One row per partition, so the running sum below orders partitions, not members.
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    keyed = positioned.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return keyed.withColumn(
        key_name, (start_col + F.col("_offset") + F.col("_pos") + 1).cast("bigint")
    ).drop("_part", "_pos", "_offset")
