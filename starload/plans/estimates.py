"""Approximate reports: HyperLogLog distinct counts and Greenwald-Khanna
quantiles, both mergeable per-task sketches of bounded size, so one group
holding a large share of rows is summarised on the map side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import bmi, medal_colour

# Registers (as a power of two) of the distinct-count sketches. Small groups
# are counted exactly, large ones within about 1%.
DISTINCT_LG_K = 14
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def _distinct_estimate(column: str | Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(DISTINCT_LG_K))).cast("double")


def approx_athletes_per_team(entries: DataFrame) -> DataFrame:
    return (entries.groupBy(F.col("team").alias("country"))
            .agg(_distinct_estimate("id").alias("athletes_estimate")))


def approx_events_per_sport(entries: DataFrame) -> DataFrame:
    return (entries.where(F.col("sport").isNotNull()).groupBy("sport")
            .agg(_distinct_estimate(F.concat(F.lit("."), "event")).alias("events_estimate")))  # sketches skip empty texts


def approx_daily_athletes(entries: DataFrame) -> DataFrame:
    return (entries.where(F.col("Date_ID").isNotNull()).groupBy("Date_ID")
            .agg(_distinct_estimate("id").alias("athletes_estimate")))


def approx_bmi_quantiles_by_sport(entries: DataFrame) -> DataFrame:
    values = entries.select("sport", bmi("weight", "height").alias("bmi")).where(
        F.col("sport").isNotNull() & F.col("bmi").isNotNull())
    q = F.percentile_approx("bmi", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (values.groupBy("sport").agg(q.alias("q"))
            .select("sport", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def approx_median_age_by_event(entries: DataFrame) -> DataFrame:
    return (entries.where(F.col("event").isNotNull() & F.col("age").isNotNull())
            .groupBy("event")
            .agg(F.percentile_approx("age", 0.5, QUANTILE_ACCURACY).cast("double")
                 .alias("median_age")))


# Labels above this share of all medal rows are reported. Labels above 2%
# must be reported and labels at or below 1% must not; the midpoint keeps
# clear of both edges.
HEAVY_HITTER_SHARE = 0.015


def approx_medal_heavy_hitters(entries: DataFrame) -> DataFrame:
    """Team labels holding more than 1.5% of all medal rows, with counts.

    Per-label counts are combined map-side (a task keeps one counter per
    label it sees, a bound set by the number of labels, not by rows), and
    the total is a scalar subquery over the same rows."""
    medals = entries.where(medal_colour("medal").isNotNull())
    total = medals.select(F.count(F.lit(1))).scalar()
    counts = (medals.where(F.col("team").isNotNull())
              .groupBy(F.col("team").alias("country"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (counts.where(F.col("n") > total * F.lit(HEAVY_HITTER_SHARE))
            .select("country", F.col("n").cast("double").alias("medals_estimate")))
