"""Report, profile, audit and estimate jobs against DuckDB statements."""

import pytest

from starload.jobs import reports as jobs
from starload.plans import quality, reports
from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark

CASES = {
    "top_medal_countries": reports.TOP_MEDAL_COUNTRIES_SQL,
    "events_per_sport": reports.EVENTS_PER_SPORT_SQL,
    "daily_entry_counts": reports.DAILY_ENTRY_COUNTS_SQL,
    "medal_value_profile": reports.MEDAL_VALUE_PROFILE_SQL,
    "multi_team_athletes": reports.MULTI_TEAM_ATHLETES_SQL,
    "team_entry_share": reports.TEAM_ENTRY_SHARE_SQL,
    "event_podium": reports.EVENT_PODIUM_SQL,
    "top_teams_per_games": reports.TOP_TEAMS_PER_GAMES_SQL,
    "first_appearance": reports.FIRST_APPEARANCE_SQL,
    "medal_table": reports.MEDAL_TABLE_SQL,
    "athlete_medal_totals": reports.ATHLETE_MEDAL_TOTALS_SQL,
    "fact_grain_conflicts": reports.FACT_GRAIN_CONFLICTS_SQL,
    "medals_by_sport_year": reports.MEDALS_BY_SPORT_YEAR_SQL,
    "team_roster_size": reports.TEAM_ROSTER_SIZE_SQL,
    "bmi_by_sport_sex": reports.BMI_BY_SPORT_SEX_SQL,
    "event_field_size": reports.EVENT_FIELD_SIZE_SQL,
    "noc_team_labels": reports.NOC_TEAM_LABELS_SQL,
    "team_noc_conflicts": reports.TEAM_NOC_CONFLICTS_SQL,
    "source_null_profile": quality.SOURCE_NULL_PROFILE_SQL,
    "duplicate_source_rows": quality.DUPLICATE_SOURCE_ROWS_SQL,
    "athlete_versions": quality.ATHLETE_VERSIONS_SQL,
    "bmi_exceptions": quality.BMI_EXCEPTIONS_SQL,
    "unresolved_fact_keys": quality.UNRESOLVED_FACT_KEYS_SQL,
    "dimension_orphans": quality.DIMENSION_ORPHANS_SQL,
    "star_medals_by_team": quality.STAR_MEDALS_BY_TEAM_SQL,
    "fact_day_sizes": quality.FACT_DAY_SIZES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    cols, want = rows_of_duckdb(CASES[name], folder)
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), want)


def test_top_medal_countries_is_a_top_k_plan(spark, data_root):
    df = jobs.top_medal_countries(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.events_per_sport(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sport:string,event:string>" in plan
