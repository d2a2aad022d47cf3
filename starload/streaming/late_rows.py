"""Late rows in arriving deliveries, and the dimension members they did not change.

A dimension member keeps the attributes of its newest row, so a row that comes
after a newer one is ignored. This stream reports, per delivery day and member,
how many rows were ignored that way and how many of them said something else.

Each micro-batch stores only the members it changed, and now and then a snapshot of
all members; what a member was set from is its largest version in the last snapshot
and the micro-batches since, so a trigger costs no more after many earlier ones. A
micro-batch that runs again sees the same past and reports the same rows. It may bring several whole
delivery days (as after a longer stop): they count one after the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.plans.model import ATHLETE, COUNTRY, EVENT, SILVER_RENAMES, SOURCE_SCHEMA, DimensionSpec
from starload.sources.csv_lines import DELIVERY_DAY, parse_delivered_lines
from starload.streaming.common import file_stream, read_batches, run_available, write_batch_once
from starload.streaming.file_ingest import LINES_DDL

REPORT_DDL = ("delivery_day int, dimension string, member string, kept_date_id string, "
              "late_rows bigint, differing_rows bigint")
TRACKED = (ATHLETE, COUNTRY, EVENT)
_TYPES = dict(SOURCE_SCHEMA)


def version_ddl(spec: DimensionSpec) -> str:
    """The type of ``version`` in ``member_versions``."""
    fields = [f"_order:{_TYPES[spec.order_by]}", *(f"{dst}:{_TYPES[src]}" for src, dst in spec.attributes)]
    return f"struct<{','.join(fields)}>"


def delivered_rows(lines: DataFrame) -> DataFrame:
    """Typed rows with the day of their delivery; files without one and rows
    without a competition day are left out."""
    day = F.regexp_extract("file_name", DELIVERY_DAY, 1).try_cast("int")
    return (parse_delivered_lines(lines).withColumnsRenamed(SILVER_RENAMES).withColumn("delivery_day", day)
            .where("delivery_day IS NOT NULL AND Date_ID IS NOT NULL"))


def member_versions(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(member, delivery_day, version, n): equal rows of a member counted together."""
    version = F.struct(F.col(spec.order_by).alias("_order"), *(F.col(src).alias(dst) for src, dst in spec.attributes))
    return (rows.where(F.col(spec.business_key).isNotNull())
            .groupBy(F.col(spec.business_key).cast("string").alias("member"), "delivery_day", version.alias("version"))
            .agg(F.count(F.lit(1)).alias("n")))


def late_rows(versions: DataFrame, known: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The report for one dimension, given (member, known), the versions set before."""
    earlier_days = Window.partitionBy("member").orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, -1)
    days = versions.groupBy("member", "delivery_day").agg(F.max("version").alias("newest"))
    before = days.join(known, "member", "left").select(
        "member", "delivery_day", F.greatest("known", F.max("newest").over(earlier_days)).alias("kept"))
    differs = reduce(lambda left, right: left | right, (
        ~F.col(f"version.{name}").eqNullSafe(F.col(f"kept.{name}")) for _, name in spec.attributes))
    return (versions.join(before, ["member", "delivery_day"]).where("version._order < kept._order")
            .groupBy("delivery_day", F.lit(spec.name).alias("dimension"), "member")
            .agg(F.max("kept._order").alias("kept_date_id"), F.sum("n").alias("late_rows"),
                 F.sum(F.when(differs, F.col("n")).otherwise(0)).alias("differing_rows")))


def known_versions(spark: SparkSession, state: str, schema_ddl: str, batch_id: int, snapshot_every: int) -> DataFrame:
    """(member, known): what each member was set from before a micro-batch."""
    last = batch_id // snapshot_every * snapshot_every - 1
    past = read_batches(spark, f"{state}/changes", schema_ddl, range(last + 1, batch_id))
    if last >= 0:
        past = past.unionByName(read_batches(spark, f"{state}/snapshots", schema_ddl, range(last, last + 1)))
    return past.groupBy("member").agg(F.max("version").alias("known"))


def late_rows_stream(spark: SparkSession, landing: str, checkpoint: str, output_root: str,
                     files_per_batch: int = 1000, snapshot_every: int = 20) -> None:
    """Report on every delivery now in ``landing`` that the checkpoint has not
    seen, then stop. All files of a delivery day must land together. Keep
    ``snapshot_every`` (micro-batches from one snapshot to the next) as it is
    for the life of a checkpoint."""
    lines = file_stream(spark, landing, LINES_DDL, files_per_batch).parquet(landing)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = delivered_rows(batch).checkpoint(eager=True)
        reports = []
        for spec in TRACKED:
            state = f"{output_root}/{spec.name}"
            ddl = f"member string, version {version_ddl(spec)}"
            known = known_versions(spark, state, ddl, batch_id, snapshot_every)
            versions = member_versions(rows, spec).checkpoint(eager=True)
            reports.append(late_rows(versions, known, spec))
            newest = versions.groupBy("member").agg(F.max("version").alias("version"))
            write_batch_once(newest.join(known, "member", "left").where("known IS NULL OR version > known")
                             .select("member", "version"), f"{state}/changes", batch_id)
            if (batch_id + 1) % snapshot_every == 0:
                whole = newest.unionByName(known.withColumnRenamed("known", "version"))
                write_batch_once(whole.groupBy("member").agg(F.max("version").alias("version")), f"{state}/snapshots", batch_id)
        write_batch_once(reduce(DataFrame.unionByName, reports), f"{output_root}/report", batch_id)

    run_available(lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


def reported_late_rows(spark: SparkSession, output_root: str) -> DataFrame:
    return read_batches(spark, f"{output_root}/report", REPORT_DDL).drop("batch")
