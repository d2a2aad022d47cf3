"""Checks around one incremental batch and the stored star: what a run
will load, which rows it cannot key, which old rows never reached the fact,
and how the issued keys and overwritten attributes look."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import key_lookup, size_checked_broadcast, star_key_join
from starload.operators.merge import latest_candidates, null_safe_keys
from starload.plans.dimensions import conform
from starload.plans.model import ATHLETE, COUNTRY, DATE, DIMENSIONS, EVENT, GAMES_FACT
from starload.plans.silver import silver_rows


def null_business_key_rows(batch: DataFrame) -> DataFrame:
    """Batch rows with a NULL id, team or event, per dimension."""
    counts = batch.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(n)
                         for n, c in (("athlete", "id"), ("country", "team"),
                                      ("event", "event"))])
    return counts.selectExpr(
        "stack(3, 'athlete', athlete, 'country', country, 'event', event) "
        "AS (dimension, null_rows)")


def new_business_keys(batch: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row: distinct non-null id, team, event and Date_ID values of the
    batch that no stored member holds."""
    silver = silver_rows(batch)
    counts = []
    for spec, label in ((ATHLETE, "new_athletes"), (COUNTRY, "new_teams"),
                        (EVENT, "new_events"), (DATE, "new_dates")):
        values = (silver.select(F.col(spec.business_key).alias(spec.stored_key))
                  .where(F.col(spec.stored_key).isNotNull()).distinct())
        held = dims[spec.name].select(spec.stored_key).where(
            F.col(spec.stored_key).isNotNull()).distinct()
        counts.append(values.join(held, spec.stored_key, "left_anti")
                      .select(F.count(F.lit(1)).alias(label)))
    return counts[0].select("new_athletes", *[c.scalar().alias(c.columns[0])
                                              for c in counts[1:]])


def grain_split(grains: DataFrame, stored_fact: DataFrame) -> DataFrame:
    """One row: batch grains with no stored row of equal keys, and the others."""
    keys = GAMES_FACT.key_columns
    g = grains.select(*keys).alias("g")
    s = stored_fact.select(*keys).distinct().alias("s")
    hits = g.join(s, null_safe_keys("g", "s", keys), "left_semi").select(
        F.count(F.lit(1)))
    total = grains.select(F.count(F.lit(1)).alias("grains"))
    replaced = hits.scalar()
    return total.select((F.col("grains") - replaced).alias("new_grains"),
                        replaced.alias("replaced_grains"))


def bookmark_skipped_rows(old_rows: DataFrame, dims: dict[str, DataFrame],
                          fact: DataFrame) -> DataFrame:
    """Entries at or below the bookmark whose resolved keys match no stored
    fact row, with their row counts. Rows are reduced to entries before the
    key lookups, so the joins see one row per entry."""
    entries = (silver_rows(old_rows).groupBy("id", "Date_ID", "event", "country")
               .agg(F.count(F.lit(1)).alias("row_count")))
    lookups = [(spec.business_key, spec.surrogate_key,
                key_lookup(dims[spec.name], spec.stored_key, spec.surrogate_key),
                dims[spec.name]) for spec in GAMES_FACT.dimensions]
    keyed = star_key_join(entries, lookups)
    keys = GAMES_FACT.key_columns
    stored = fact.select(*keys).distinct().alias("s")
    missing = keyed.alias("g").join(stored, null_safe_keys("g", "s", keys), "left_anti")
    return missing.select("id", "Date_ID", "event", "country", "row_count")


def source_gold_reconcile(entries: DataFrame, bookmark: str | None, dates: DataFrame,
                          fact: DataFrame) -> DataFrame:
    """Per loaded day: distinct source entries against stored fact rows."""
    loaded = entries.where(F.col("Date_ID").isNotNull())
    loaded = loaded.where(F.col("Date_ID") <= F.lit(bookmark)) if bookmark is not None \
        else loaded.where(F.lit(False))
    days = (loaded.select("Date_ID")
            .unionByName(dates.select("Date_ID")).where(F.col("Date_ID").isNotNull())
            .distinct())
    source = (entries.where(F.col("Date_ID").isNotNull())
              .groupBy("Date_ID")
              .agg(F.count_distinct(F.struct("id", "event", "team")).alias("source_grains")))
    per_key = fact.groupBy("dim_date_key").agg(F.count(F.lit(1)).alias("_rows"))
    pairs = dates.select("Date_ID", "dim_date_key").where(
        F.col("Date_ID").isNotNull() & F.col("dim_date_key").isNotNull()).distinct()
    gold = (pairs.join(per_key, "dim_date_key").groupBy("Date_ID")
            .agg(F.sum("_rows").alias("gold_rows")))
    return (days.join(source, "Date_ID", "left").join(gold, "Date_ID", "left")
            .select("Date_ID", F.coalesce("source_grains", F.lit(0)).alias("source_grains"),
                    F.coalesce("gold_rows", F.lit(0)).cast("bigint").alias("gold_rows")))


SOURCE_GOLD_RECONCILE_SQL = """
WITH b AS (SELECT max(last_load) AS bm FROM load_marks),
days AS (SELECT Date_ID FROM entry_rows, b WHERE Date_ID IS NOT NULL AND Date_ID <= b.bm
         UNION SELECT Date_ID FROM gold_dates WHERE Date_ID IS NOT NULL),
src AS (SELECT Date_ID, count(*) AS source_grains FROM
        (SELECT DISTINCT Date_ID, id, event, team FROM entry_rows WHERE Date_ID IS NOT NULL)
        GROUP BY Date_ID),
pairs AS (SELECT DISTINCT Date_ID, dim_date_key FROM gold_dates
          WHERE Date_ID IS NOT NULL AND dim_date_key IS NOT NULL),
g AS (SELECT p.Date_ID, count(*) AS gold_rows FROM pairs p
      JOIN gold_results f ON f.dim_date_key = p.dim_date_key GROUP BY p.Date_ID)
SELECT d.Date_ID, coalesce(src.source_grains, 0) AS source_grains,
       coalesce(g.gold_rows, 0) AS gold_rows
FROM days d LEFT JOIN src USING (Date_ID) LEFT JOIN g USING (Date_ID)
"""

CHANGE_COLUMNS = ("name", "sex", "age", "height", "weight")


def scd1_change_report(batch: DataFrame, athletes: DataFrame) -> DataFrame:
    """Stored athlete attributes the batch overwrites, old and new, as text."""
    candidates = latest_candidates(silver_rows(batch), ATHLETE)
    members = conform(athletes, ATHLETE)
    side = size_checked_broadcast(candidates)
    pairs = members.alias("m").join(side.alias("c"), F.col("m.id") == F.col("c.id"))
    changes = []
    for c in CHANGE_COLUMNS:
        old, new = F.col(f"m.{c}"), F.col(f"c.{c}")
        changes.append(F.when(~old.eqNullSafe(new), F.struct(
            F.lit(c).alias("column_name"), old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"))))
    exploded = pairs.select(F.col("m.id").alias("id"),
                            F.col("m.dim_athlete_key").alias("dim_athlete_key"),
                            F.explode(F.filter(F.array(*changes), lambda x: x.isNotNull()))
                            .alias("ch"))
    return exploded.select("id", "dim_athlete_key", "ch.column_name", "ch.old_value",
                           "ch.new_value")


def key_audit(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: members, new members, first/last new key, kept keys."""
    parts = []
    for spec in DIMENSIONS:
        sk, bk = spec.surrogate_key, spec.stored_key
        old, new = before[spec.name], after[spec.name]
        prev_max = F.coalesce(old.select(F.max(sk)).scalar(), F.lit(0))
        added = new.where(F.col(sk) > prev_max)
        o = old.select(bk, sk).alias("o")
        n = new.select(bk, sk).distinct().alias("n")
        kept = o.join(n, null_safe_keys("o", "n", (bk, sk)), "left_semi").select(
            F.count(F.lit(1)))
        members = new.select(F.count(F.lit(1)))
        parts.append(added.agg(
            F.lit(spec.name).alias("dimension"),
            members.scalar().alias("members"),
            F.count(F.lit(1)).alias("new_members"),
            F.min(sk).alias("first_new_key"), F.max(sk).alias("last_new_key"),
            kept.scalar().alias("kept_keys")))
    return reduce(DataFrame.unionByName, parts)

