"""Data-quality reports on the source entries and on the stored star schema.

Source profiles are single scans with partial aggregation. The gold audits
resolve each fact key against its dimension once: small dimensions are
broadcast after a size check, the athlete dimension (which grows with the
data) joins by shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import fold_text
from starload.operators.joins import size_checked_broadcast
from starload.plans.model import (ATHLETE, COUNTRY, DATE, EVENT, SOURCE_COLUMNS,
                                  SOURCE_SCHEMA, DimensionSpec)

_BLANK = r"^\s*$"


def source_null_profile(entries: DataFrame) -> DataFrame:
    """Per source column: rows, NULLs, 'NA' placeholders and blank strings.

    One scan computes all 18 x 3 counts as a single-row aggregate, which is
    then unpivoted to one row per column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, kind in SOURCE_SCHEMA:
        c = F.col(name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{name}__null"))
        if kind == "string":
            aggs.append(F.count(F.when(F.upper(F.trim(c)) == "NA", 1)).alias(f"{name}__na"))
            aggs.append(F.count(F.when(c.rlike(_BLANK), 1)).alias(f"{name}__blank"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{name}__na"))
            aggs.append(F.lit(0).cast("bigint").alias(f"{name}__blank"))
    wide = entries.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__null`, `{n}__na`, `{n}__blank`" for n in SOURCE_COLUMNS)
    return wide.selectExpr(
        f"stack({len(SOURCE_COLUMNS)}, {stack}) AS (column_name, null_count, na_text, blank_text)",
        "rows").select("column_name", "rows", "null_count", "na_text", "blank_text")


def _profile_sql() -> str:
    parts = []
    for name, kind in SOURCE_SCHEMA:
        if kind == "string":
            na = f"count(*) FILTER (WHERE upper(trim({name})) = 'NA')"
            blank = f"count(*) FILTER (WHERE regexp_full_match({name}, '[ \\t\\n\\r\\f\\v]*'))"
        else:
            na = blank = "0"
        parts.append(f"SELECT '{name}' AS column_name, count(*) AS rows, "
                     f"count(*) - count({name}) AS null_count, {na} AS na_text, "
                     f"{blank} AS blank_text FROM entry_rows")
    return "\nUNION ALL\n".join(parts)


SOURCE_NULL_PROFILE_SQL = _profile_sql()


def duplicate_source_rows(entries: DataFrame) -> DataFrame:
    """Rows stored more than once (all 18 columns equal, NULL equal to NULL)."""
    return (entries.groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


DUPLICATE_SOURCE_ROWS_SQL = f"""
SELECT {', '.join(SOURCE_COLUMNS)}, count(*) AS copies FROM entry_rows
GROUP BY ALL HAVING count(*) > 1
"""


def athlete_versions(entries: DataFrame) -> DataFrame:
    """Athletes whose (name, sex, age, height, weight) differ across rows."""
    attrs = F.struct(*[F.col(a) for a, _ in ATHLETE.attributes])
    per_id = (entries.where(F.col("id").isNotNull() & F.col("Date_ID").isNotNull())
              .groupBy("id")
              .agg(F.count_distinct(attrs).alias("versions"),
                   F.min("Date_ID").alias("first_date_id"),
                   F.max("Date_ID").alias("last_date_id")))
    return per_id.where(F.col("versions") > 1)


ATHLETE_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT id, name, sex, age, height, weight FROM entry_rows
           WHERE id IS NOT NULL AND Date_ID IS NOT NULL),
n AS (SELECT id, count(*) AS versions FROM v GROUP BY id HAVING count(*) > 1)
SELECT n.id, n.versions, min(e.Date_ID) AS first_date_id, max(e.Date_ID) AS last_date_id
FROM n JOIN entry_rows e ON e.id = n.id AND e.Date_ID IS NOT NULL GROUP BY n.id, n.versions
"""

LABEL_COLUMNS = ("name", "team", "event")


def label_variants(entries: DataFrame) -> DataFrame:
    """Names, team labels and events that differ only in case or white space."""
    stacked = entries.selectExpr(
        f"stack({len(LABEL_COLUMNS)}, "
        + ", ".join(f"'{c}', `{c}`" for c in LABEL_COLUMNS) + ") AS (column_name, raw)")
    raws = stacked.where(F.col("raw").isNotNull()).distinct()
    grouped = (raws.withColumn("folded", fold_text("raw"))
               .groupBy("column_name", "folded")
               .agg(F.array_sort(F.collect_list("raw")).alias("variants")))
    return grouped.where(F.size("variants") > 1)


def bmi_exceptions(entries: DataFrame) -> DataFrame:
    """Rows whose BMI cannot be computed, by the first reason that applies."""
    reason = (F.when(F.col("height").isNull(), "height_null")
              .when(F.col("weight").isNull(), "weight_null")
              .when(F.col("height") == 0, "height_zero"))
    return (entries.select(reason.alias("reason"), "id").where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"),
                                   F.count_distinct("id").alias("athletes")))


BMI_EXCEPTIONS_SQL = """
SELECT reason, count(*) AS row_count, count(DISTINCT id) AS athletes FROM (
  SELECT id, CASE WHEN height IS NULL THEN 'height_null' WHEN weight IS NULL THEN 'weight_null'
                  WHEN height = 0 THEN 'height_zero' END AS reason FROM entry_rows)
WHERE reason IS NOT NULL GROUP BY reason
"""

# Gold audits: the four fact key columns and the dimensions that hold them.
AUDIT_DIMENSIONS = (ATHLETE, DATE, EVENT, COUNTRY)


def unresolved_fact_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per fact key column: NULL keys, and non-null keys no member holds.

    One scan of the fact; each dimension's distinct keys join once."""
    resolved = fact.select(*[d.surrogate_key for d in AUDIT_DIMENSIONS])
    for spec in AUDIT_DIMENSIONS:
        keys = (dims[spec.name].select(spec.surrogate_key)
                .where(F.col(spec.surrogate_key).isNotNull()).distinct()
                .withColumn(f"_{spec.name}_held", F.lit(True)))
        resolved = resolved.join(size_checked_broadcast(keys), spec.surrogate_key, "left")
    aggs = []
    for spec in AUDIT_DIMENSIONS:
        k = F.col(spec.surrogate_key)
        aggs.append(F.count(F.when(k.isNull(), 1)).alias(f"{spec.name}__null"))
        aggs.append(F.count(F.when(k.isNotNull() & F.col(f"_{spec.name}_held").isNull(), 1))
                    .alias(f"{spec.name}__dangling"))
    stack = ", ".join(f"'{d.name}', `{d.name}__null`, `{d.name}__dangling`"
                      for d in AUDIT_DIMENSIONS)
    return resolved.agg(*aggs).selectExpr(
        f"stack({len(AUDIT_DIMENSIONS)}, {stack}) AS (dimension, null_keys, dangling_keys)")


UNRESOLVED_FACT_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d.name}' AS dimension, count(*) FILTER (WHERE f.{d.surrogate_key} IS NULL) AS null_keys, "
    f"count(*) FILTER (WHERE f.{d.surrogate_key} IS NOT NULL AND f.{d.surrogate_key} NOT IN "
    f"(SELECT {d.surrogate_key} FROM {t} WHERE {d.surrogate_key} IS NOT NULL)) AS dangling_keys "
    f"FROM gold_results f"
    for d, t in ((ATHLETE, "gold_athletes"), (DATE, "gold_dates"), (EVENT, "gold_events"),
                 (COUNTRY, "gold_teams")))


def dimension_orphans(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null member keys that no fact row refers to."""
    parts = []
    for spec in AUDIT_DIMENSIONS:
        k = spec.surrogate_key
        member_keys = dims[spec.name].select(F.col(k).alias("member_key")).where(
            F.col("member_key").isNotNull()).distinct()
        used = fact.select(F.col(k).alias("member_key")).where(
            F.col("member_key").isNotNull()).distinct()
        parts.append(member_keys.join(used, "member_key", "left_anti")
                     .select(F.lit(spec.name).alias("dimension"), "member_key"))
    return reduce(DataFrame.unionByName, parts)


DIMENSION_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{d.name}' AS dimension, {d.surrogate_key} AS member_key FROM {t} "
    f"WHERE {d.surrogate_key} IS NOT NULL AND {d.surrogate_key} NOT IN "
    f"(SELECT {d.surrogate_key} FROM gold_results WHERE {d.surrogate_key} IS NOT NULL)"
    for d, t in ((ATHLETE, "gold_athletes"), (DATE, "gold_dates"), (EVENT, "gold_events"),
                 (COUNTRY, "gold_teams")))


def key_to_business_key(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """surrogate key -> the smallest business key of the members holding it
    (NULL business keys last, so NULL only when every holder has NULL)."""
    return (dim.where(F.col(spec.surrogate_key).isNotNull())
            .groupBy(spec.surrogate_key)
            .agg(F.min(spec.stored_key).alias(spec.stored_key)))


def star_medals_by_team(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Medal rows of the fact per team label through the team dimension.

    The fact is first reduced to counts per country key, so the join and
    the final grouping see one row per key instead of one per fact row."""
    per_key = (fact.where(F.col("medal").isNotNull()).groupBy(COUNTRY.surrogate_key)
               .agg(F.count(F.lit(1)).alias("n")))
    labels = size_checked_broadcast(key_to_business_key(teams, COUNTRY))
    return (per_key.join(labels, COUNTRY.surrogate_key, "left")
            .groupBy("country").agg(F.sum("n").alias("total_medals")))


STAR_MEDALS_BY_TEAM_SQL = """
WITH l AS (SELECT dim_country_key, min(country) AS country FROM gold_teams
           WHERE dim_country_key IS NOT NULL GROUP BY dim_country_key)
SELECT l.country, count(*) AS total_medals
FROM gold_results f LEFT JOIN l ON f.dim_country_key = l.dim_country_key
WHERE f.medal IS NOT NULL GROUP BY l.country
"""


def fact_day_sizes(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per date key of the stored fact (its storage partition): the day it
    stands for, rows, distinct athlete keys and rows with a medal. This is
    what sizes the fact's day partitions and the salt that spreads a busy
    day over write tasks. Fact rows are reduced per key before the join."""
    per_key = fact.groupBy(DATE.surrogate_key).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct(ATHLETE.surrogate_key).alias("athletes"),
        F.count("medal").alias("medal_rows"))
    days = size_checked_broadcast(key_to_business_key(dates, DATE), bounded_by=dates)
    return per_key.join(days, DATE.surrogate_key, "left").select(
        DATE.surrogate_key, "Date_ID", "fact_rows", "athletes", "medal_rows")


FACT_DAY_SIZES_SQL = """
WITH d AS (SELECT dim_date_key, min(Date_ID) AS Date_ID FROM gold_dates
           WHERE dim_date_key IS NOT NULL GROUP BY dim_date_key)
SELECT f.dim_date_key, d.Date_ID, count(*) AS fact_rows,
       count(DISTINCT f.dim_athlete_key) AS athletes, count(f.medal) AS medal_rows
FROM gold_results f LEFT JOIN d ON f.dim_date_key = d.dim_date_key
GROUP BY f.dim_date_key, d.Date_ID
"""
