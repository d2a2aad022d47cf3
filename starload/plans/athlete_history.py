"""Athletes with their past (a Type 2 dimension): one version of an athlete per stretch
of competition days with equal attributes, so that a result shows the age and
weight of its day.

Three tables, all in buckets by athlete, so that a batch rewrites only its athletes'
buckets: what each athlete's attributes were on each day, the versions that follow
from that, and the results with the key of the version valid on their day. The
days are kept because a row that arrives late can split a version in two."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import bmi
from starload.operators.aggregates import max_surrogate_key
from starload.operators.keys import assign_dense_keys
from starload.plans.model import ATHLETE
from starload.sources.buckets import BucketedTable
from starload.sources.storage import Warehouse

ATTRIBUTES = ("name", "sex", "age", "height", "weight")
ATTRIBUTE_DDL = "name string, sex string, age int, height int, weight int"
VERSION_KEY = "athlete_version_key"
VERSION_COLUMNS = ("id", *ATTRIBUTES, "BMI", "valid_from", "valid_to", VERSION_KEY)
RESULT_COLUMNS = ("id", "Date_ID", "event", "team")


def _table(warehouse: Warehouse, name: str, ddl: str, columns: tuple[str, ...]) -> BucketedTable:
    return BucketedTable(warehouse.spark, f"{warehouse.root}/gold/{name}", "id", ddl, columns, ATHLETE.rows_per_bucket)


def days_table(warehouse: Warehouse) -> BucketedTable:
    return _table(warehouse, "athlete_days", f"id bigint, Date_ID string, {ATTRIBUTE_DDL}", ("id", "Date_ID", *ATTRIBUTES))


def versions_table(warehouse: Warehouse) -> BucketedTable:
    return _table(warehouse, "dim_athlete_history", f"id bigint, {ATTRIBUTE_DDL}, BMI double, valid_from string, "
                  f"valid_to string, {VERSION_KEY} bigint", VERSION_COLUMNS)


def results_table(warehouse: Warehouse) -> BucketedTable:
    return _table(warehouse, "athlete_results", f"id bigint, Date_ID string, event string, team string, {VERSION_KEY} bigint",
                  (*RESULT_COLUMNS, VERSION_KEY))


def attributes_by_day(rows: DataFrame) -> DataFrame:
    """One row per athlete and day, with the largest attributes in order, NULLs lowest."""
    return (rows.groupBy("id", "Date_ID").agg(F.max(F.struct(*ATTRIBUTES)).alias("_a"))
            .select("id", "Date_ID", *[F.col(f"_a.{name}").alias(name) for name in ATTRIBUTES]))


def days_with_versions(days: DataFrame) -> DataFrame:
    """Each athlete's days with the bounds of the version they fall in: ``valid_from``, its
    first day, and ``valid_to``, the first day of the next one. An athlete has at most one row per competition day here, so the window stays small."""
    by_day = Window.partitionBy("id").orderBy("Date_ID")
    attributes = F.struct(*ATTRIBUTES)
    begins = F.row_number().over(by_day).eqNullSafe(1) | ~attributes.eqNullSafe(F.lag(attributes).over(by_day))
    return (days.withColumn("_begins", begins)
            .withColumn("valid_from", F.max(F.when(F.col("_begins"), F.col("Date_ID"))).over(by_day))
            .withColumn("valid_to", F.min(F.when(F.col("_begins"), F.col("Date_ID"))).over(
                by_day.rowsBetween(1, Window.unboundedFollowing))))


def versions_of(days: DataFrame) -> DataFrame:
    """The versions that follow from ``days_with_versions``, without keys."""
    return (days.where("_begins").withColumn("BMI", bmi("weight", "height"))
            .select(*[c for c in VERSION_COLUMNS if c != VERSION_KEY]))


def _replace_athletes(table: BucketedTable, athletes: DataFrame, rows: DataFrame) -> None:
    """Put ``rows``, which are checkpointed, in the place of all that the table holds of ``athletes``."""
    if not table.exists():
        table.write(rows)
        return
    touched = table.buckets_of(athletes)
    others = table.read_buckets(touched).join(athletes, "id", "left_anti")
    table.write_buckets(others.select(*table.columns).unionByName(rows.select(*table.columns)), touched, gained=rows.count())


def _stored_of(table: BucketedTable, athletes: DataFrame) -> DataFrame:
    if not table.exists():
        return table.read_or_empty()
    return table.read_buckets(table.buckets_of(athletes)).join(athletes, "id", "left_semi")


def load_athlete_history(warehouse: Warehouse, batch: DataFrame) -> None:
    """Add a batch of source rows, in any order of days, to the history.

    The athletes of the batch get their versions anew from all their days. A version
    that begins on the same day as before keeps its key, others get new ones, and
    the athletes' results are pointed to the versions now valid on their days.
    Repeated rows change nothing, so a stopped load is finished by repeating it.
    Rows without an athlete or a day are left out."""
    batch = batch.where(F.col("id").isNotNull() & F.col("Date_ID").isNotNull())
    athletes = batch.select("id").distinct().checkpoint(eager=True)
    if athletes.isEmpty():
        return
    days, versions, results = days_table(warehouse), versions_table(warehouse), results_table(warehouse)

    seen = _stored_of(days, athletes).unionByName(batch.select(*days.columns))
    merged = attributes_by_day(seen).checkpoint(eager=True)
    _replace_athletes(days, athletes, merged)

    dated = days_with_versions(merged).checkpoint(eager=True)
    issued = _stored_of(versions, athletes).select("id", "valid_from", VERSION_KEY)
    current = versions_of(dated).join(issued, ["id", "valid_from"], "left").checkpoint(eager=True)
    last_key = max_surrogate_key(versions.read_or_empty(), VERSION_KEY)
    fresh = assign_dense_keys(current.where(F.col(VERSION_KEY).isNull()).drop(VERSION_KEY), ["id", "valid_from"],
                              VERSION_KEY, last_key)
    keyed = current.where(F.col(VERSION_KEY).isNotNull()).unionByName(fresh).checkpoint(eager=True)
    _replace_athletes(versions, athletes, keyed)

    # An athlete's few results of a day stay together, so that finding their key moves no row again.
    by_day = (_stored_of(results, athletes).select(*RESULT_COLUMNS).unionByName(batch.select(*RESULT_COLUMNS))
              .groupBy("id", "Date_ID").agg(F.collect_set(F.struct("event", "team")).alias("_results")))
    keys = dated.select("id", "Date_ID", "valid_from").join(keyed.select("id", "valid_from", VERSION_KEY), ["id", "valid_from"])
    pointed = by_day.join(keys.drop("valid_from"), ["id", "Date_ID"]).select("id", "Date_ID", F.inline("_results"), VERSION_KEY)
    _replace_athletes(results, athletes, pointed.checkpoint(eager=True))


def history_with_results(warehouse: Warehouse) -> DataFrame:
    """Every version with the number of results that point to it."""
    counts = results_table(warehouse).read_or_empty().groupBy(VERSION_KEY).agg(F.count(F.lit(1)).alias("results"))
    return (versions_table(warehouse).read_or_empty().join(counts, VERSION_KEY, "left")
            .select(*[c for c in VERSION_COLUMNS if c != VERSION_KEY], F.coalesce("results", F.lit(0)).alias("results")))


ATHLETE_HISTORY_SQL = """
WITH source AS (SELECT * FROM entry_rows WHERE id IS NOT NULL AND Date_ID IS NOT NULL),
ranked AS (
  SELECT id, Date_ID, name, sex, age, height, weight, row_number() OVER (
    PARTITION BY id, Date_ID ORDER BY name DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST,
                                      height DESC NULLS LAST, weight DESC NULLS LAST) AS place
  FROM source),
days AS (
  SELECT *, row(name, sex, age, height, weight) AS now,
         lag(row(name, sex, age, height, weight)) OVER (PARTITION BY id ORDER BY Date_ID) AS before,
         row_number() OVER (PARTITION BY id ORDER BY Date_ID) AS day_no
  FROM ranked WHERE place = 1),
versions AS (
  SELECT id, name, sex, age, height, weight, Date_ID AS valid_from,
         lead(Date_ID) OVER (PARTITION BY id ORDER BY Date_ID) AS valid_to
  FROM days WHERE day_no = 1 OR now IS DISTINCT FROM before),
results AS (SELECT DISTINCT id, Date_ID, event, team FROM source)
SELECT v.id, v.name, v.sex, v.age, v.height, v.weight,
       CASE WHEN v.height <> 0 THEN v.weight / ((v.height / 100.0::DOUBLE) * (v.height / 100.0::DOUBLE)) END AS BMI,
       v.valid_from, v.valid_to, count(*) AS results
FROM versions v JOIN results r ON r.id = v.id AND r.Date_ID >= v.valid_from AND (v.valid_to IS NULL OR r.Date_ID < v.valid_to)
GROUP BY ALL
"""
