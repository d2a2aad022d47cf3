"""Upserts computed as joins (Parquet has no MERGE).

Type 1 dimension: matched members take the candidate's attributes and keep
their keys, unmatched members stay, unmatched candidates become new members
with dense new keys. Fact: every stored row of a grain the batch carries is
replaced by the batch's one row for that grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import best_medal, bmi
from starload.operators.aggregates import max_surrogate_key
from starload.operators.joins import fits_broadcast
from starload.operators.keys import assign_dense_keys
from starload.plans.model import DimensionSpec, FactSpec


VERSION = "_version"


def latest_candidates(batch: DataFrame, spec: DimensionSpec,
                      keep_version: bool = False) -> DataFrame:
    """One candidate per non-null business key: the row with the largest
    ``order_by`` value, ties broken by the largest attributes in order, NULLs
    lowest. A struct maximum keeps this a partially aggregated group-by, so
    a hot key is reduced on the map side. ``keep_version`` keeps the winning
    ``order_by`` value in ``_version``, for upserts that must not let an older
    row overwrite a newer one."""
    winner = F.struct(F.col(spec.order_by).alias("_order"),
                      *[F.col(src).alias(dst) for src, dst in spec.attributes])
    picked = (batch.where(F.col(spec.business_key).isNotNull())
              .groupBy(F.col(spec.business_key).alias(spec.stored_key))
              .agg(F.max(winner).alias("_w")))
    out = picked.select(spec.stored_key, *[F.col(f"_w.{dst}").alias(dst)
                                           for _, dst in spec.attributes],
                        *([F.struct("_w._order").alias(VERSION)] if keep_version else []))
    if spec.with_bmi:
        out = out.withColumn("BMI", bmi("weight", "height"))
    return out


def scd1_upsert(target: DataFrame, candidates: DataFrame, spec: DimensionSpec,
                candidate_rows: int | None = None, versioned: bool = False,
                last_key: Column | None = None) -> DataFrame:
    """The dimension after a Type 1 upsert of ``candidates`` (one row per
    business key, stored column names) into ``target``.

    ``candidate_rows`` is the candidates' row count when known. Candidates
    within the broadcast bound are broadcast, and then the target (which may
    be large) is only scanned, never shuffled; larger ones join by shuffle.
    With ``versioned`` both sides carry ``_version`` and a member only takes
    a candidate that is newer than the row it was last set from: by the order in
    ``_version``, then by the attributes. New keys go on from ``last_key``, by
    default the largest in ``target``.

    Only business keys are compared and sorted to number the new members; the
    attributes are shuffled once."""
    key, sk = spec.stored_key, spec.surrogate_key
    values = [c for c in spec.stored_columns if c not in (key, sk)]
    if versioned:
        values.append(VERSION)
    if candidate_rows is None:
        candidate_rows = candidates.count()
    small = fits_broadcast(candidates, candidate_rows)

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    def set_from(alias: str) -> Column:
        return F.struct(F.col(f"{alias}.{VERSION}._order"), *[F.col(f"{alias}.{dst}") for _, dst in spec.attributes])

    t = target.alias("t")
    joined = t.join(side(candidates).alias("c"), F.col(f"t.{key}") == F.col(f"c.{key}"), "left")
    take = F.col(f"c.{key}").isNotNull()
    if versioned:
        take = take & (F.col(f"t.{VERSION}").isNull() | (set_from("c") > set_from("t")))
    existing = joined.select(
        F.col(f"t.{key}").alias(key),
        *[F.when(take, F.col(f"c.{v}")).otherwise(F.col(f"t.{v}")).alias(v)
          for v in values],
        F.col(f"t.{sk}").alias(sk))

    matched = (target.select(key).where(F.col(key).isNotNull())
               .join(side(candidates.select(key)), key, "left_semi")
               .distinct())
    fresh = candidates.select(key).join(side(matched), key, "left_anti")
    start = max_surrogate_key(target, sk) if last_key is None else last_key
    keyed = candidates.join(side(assign_dense_keys(fresh, [key], sk, start)), key)
    columns = [*spec.stored_columns, *([VERSION] if versioned else [])]
    return existing.select(*columns).unionByName(keyed.select(*columns))


def fact_grains(resolved: DataFrame, spec: FactSpec) -> DataFrame:
    """One row per grain (equal keys, NULL equal to NULL) with its chosen
    measures, in stored column order."""
    grouped = resolved.groupBy(*spec.key_columns)
    if spec.largest_measures:
        return grouped.agg(F.max(F.struct(*spec.measure_columns)).alias("_m")).select("_m.*", *spec.key_columns)
    medal, = spec.measure_columns
    return grouped.agg(best_medal(medal).alias(medal)).select(*spec.stored_columns)


def null_safe_keys(left_alias: str, right_alias: str, keys: tuple[str, ...]):
    """Join condition: every key equal, NULL equal to NULL."""
    cond = None
    for k in keys:
        part = F.col(f"{left_alias}.{k}").eqNullSafe(F.col(f"{right_alias}.{k}"))
        cond = part if cond is None else cond & part
    return cond


def fact_upsert(stored: DataFrame, grains: DataFrame, spec: FactSpec,
                combine: bool = False) -> DataFrame:
    """Stored rows of grains the batch does not carry (repeats kept), plus
    one row per batch grain: the batch's row, or with ``combine`` the best
    medal of the batch's row and the stored rows of that grain (so the
    result does not depend on how arriving rows are split into batches)."""
    g = grains.select(*spec.key_columns).alias("g")
    s = stored.alias("s")
    cond = null_safe_keys("s", "g", spec.key_columns)
    kept = s.join(g, cond, "left_anti")
    fresh = grains.select(*spec.stored_columns)
    if combine:
        touched = s.join(g, cond, "left_semi").select(*spec.stored_columns)
        fresh = fact_grains(touched.unionByName(fresh), spec)
    return kept.select(*spec.stored_columns).unionByName(fresh)
