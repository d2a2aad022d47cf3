"""Load jobs against DuckDB statements of their results."""

import pytest

from starload.jobs import loads as jobs
from starload.plans import audits, deletions, load_sql, repair, strict, wide
from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark

CASES = {
    "incremental_extract": load_sql.INCREMENTAL_EXTRACT_SQL,
    "silver_build": load_sql.SILVER_BUILD_SQL,
    "silver_rebuild": load_sql.SILVER_REBUILD_SQL,
    "dim_athlete_load": load_sql.DIM_ATHLETE_LOAD_SQL,
    "dim_country_load": load_sql.DIM_COUNTRY_LOAD_SQL,
    "dim_event_load": load_sql.DIM_EVENT_LOAD_SQL,
    "dim_date_load": load_sql.DIM_DATE_LOAD_SQL,
    "fact_load": load_sql.FACT_LOAD_SQL,
    "incremental_load": load_sql.INCREMENTAL_LOAD_SQL,
    "first_load": load_sql.FIRST_LOAD_SQL,
    "first_load_athletes": load_sql.FIRST_LOAD_ATHLETES_SQL,
    "bookmark_advance": load_sql.BOOKMARK_ADVANCE_SQL,
    "surrogate_key_audit": load_sql.SURROGATE_KEY_AUDIT_SQL,
    "batch_replay": load_sql.INCREMENTAL_LOAD_SQL,
    "load_restart": load_sql.INCREMENTAL_LOAD_SQL,
    "backfill_range": load_sql.BACKFILL_RANGE_SQL,
    "incremental_batch_summary": load_sql.INCREMENTAL_BATCH_SUMMARY_SQL,
    "null_business_key_rows": load_sql.NULL_BUSINESS_KEY_ROWS_SQL,
    "bookmark_skipped_rows": load_sql.BOOKMARK_SKIPPED_ROWS_SQL,
    "source_gold_reconcile": audits.SOURCE_GOLD_RECONCILE_SQL,
    "scd1_change_report": load_sql.SCD1_CHANGE_REPORT_SQL,
    "strict_load": strict.BATCH_CONFLICTS_SQL,
    "merge_duplicate_members": repair.MERGED_FACT_SQL,
    "star_wide_extract": wide.WIDE_ENTRIES_SQL,
    "overlapping_loads": load_sql.DIM_ATHLETE_LOAD_SQL,
    "source_deletions_to_gold": deletions.REMAINING_FACT_SQL,
}


def _check(spark, folder, name, sql):
    df = getattr(jobs, name)(spark, folder)
    cols, want = rows_of_duckdb(sql, folder)
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_load_matches_sql(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name, CASES[name])


@pytest.mark.parametrize("name", ["incremental_load", "first_load", "backfill_range",
                                  "silver_rebuild", "dim_athlete_load",
                                  "overlapping_loads", "source_deletions_to_gold",
                                  "incremental_batch_summary", "bookmark_skipped_rows"])
def test_load_matches_sql_on_odd_rows(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name, CASES[name])


def test_incremental_load_at_larger_scale(spark, data_root):
    _check(spark, f"{data_root}/sf0.01", "incremental_load", CASES["incremental_load"])


def test_silver_of_an_empty_source(spark, data_root, tmp_path):
    for table in ("entry_rows", "load_marks"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    rebuilt = jobs.silver_rebuild(spark, str(tmp_path))
    assert rebuilt.count() == 0 and rebuilt.columns[-1] == "BMI"
