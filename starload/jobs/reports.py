"""Report jobs over the source table and the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.plans import estimates, quality, reports
from starload.plans.model import PRIOR_GOLD_TABLES
from starload.sources.tables import SourceFolder


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceFolder(spark, data_dir).entries()


def _prior_star(spark: SparkSession, data_dir: str):
    folder = SourceFolder(spark, data_dir)
    dims = {name: folder.gold(table) for name, table in PRIOR_GOLD_TABLES.items()
            if name != "fact"}
    return folder.gold(PRIOR_GOLD_TABLES["fact"]), dims


def top_medal_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_medal_countries(_entries(spark, data_dir))


def events_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.events_per_sport(_entries(spark, data_dir))


def daily_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_entry_counts(_entries(spark, data_dir))


def medal_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.medal_value_profile(_entries(spark, data_dir))


def multi_team_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.multi_team_athletes(_entries(spark, data_dir))


def team_entry_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_entry_share(_entries(spark, data_dir))


def event_podium(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.event_podium(_entries(spark, data_dir))


def top_teams_per_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_teams_per_games(_entries(spark, data_dir))


def first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_appearance(_entries(spark, data_dir))


def medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.medal_table(_entries(spark, data_dir))


def athlete_medal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.athlete_medal_totals(_entries(spark, data_dir))


def fact_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fact_grain_conflicts(_entries(spark, data_dir))


def medals_by_sport_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.medals_by_sport_year(_entries(spark, data_dir))


def team_roster_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_roster_size(_entries(spark, data_dir))


def bmi_by_sport_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bmi_by_sport_sex(_entries(spark, data_dir))


def event_field_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.event_field_size(_entries(spark, data_dir))


def noc_team_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.noc_team_labels(_entries(spark, data_dir))


def team_noc_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_noc_conflicts(_entries(spark, data_dir))


def source_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_null_profile(_entries(spark, data_dir))


def duplicate_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_source_rows(_entries(spark, data_dir))


def athlete_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.athlete_versions(_entries(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_variants(_entries(spark, data_dir))


def bmi_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bmi_exceptions(_entries(spark, data_dir))


def unresolved_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = _prior_star(spark, data_dir)
    return quality.unresolved_fact_keys(fact, dims)


def dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = _prior_star(spark, data_dir)
    return quality.dimension_orphans(fact, dims)


def star_medals_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = _prior_star(spark, data_dir)
    return quality.star_medals_by_team(fact, dims["country"])


def approx_athletes_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_athletes_per_team(_entries(spark, data_dir))


def approx_events_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_events_per_sport(_entries(spark, data_dir))


def approx_daily_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_daily_athletes(_entries(spark, data_dir))


def approx_bmi_quantiles_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_bmi_quantiles_by_sport(_entries(spark, data_dir))


def approx_median_age_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_median_age_by_event(_entries(spark, data_dir))


def approx_medal_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_medal_heavy_hitters(_entries(spark, data_dir))


def fact_day_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = _prior_star(spark, data_dir)
    return quality.fact_day_sizes(fact, dims["date"])
