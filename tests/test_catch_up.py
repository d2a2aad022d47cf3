"""Day-by-day catch-up on a small hand-made folder of tables."""

from starload.jobs import loads as jobs
from starload.plans import load_sql
from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark
from tests.fixture import frame, source_row

GOLD_SCHEMAS = {
    "gold_athletes": "id bigint, name string, sex string, age int, height int, weight int, "
                     "BMI double, dim_athlete_key bigint",
    "gold_teams": "country string, noc string, dim_country_key bigint",
    "gold_events": "event string, sport string, dim_event_key bigint",
    "gold_dates": "Date_ID string, Day int, Month int, year int, dim_date_key bigint",
    "gold_results": "medal string, dim_athlete_key bigint, dim_date_key bigint, "
                    "dim_event_key bigint, dim_country_key bigint",
}


def _folder(spark, root):
    # Invented rows: three days after the bookmark, a late row, a new athlete
    # on the last day, repeated rows and a NULL team.
    rows = [source_row("DT00001", 1, 180, 70, "A", "AAA", "Ev One", "Gold"),
            source_row("DT00002", 1, 180, 71, "A", "AAA", "Ev One", None),
            source_row("DT00002", 2, 170, 60, "B", "BBB", "Ev Two", "Silver"),
            source_row("DT00002", 2, 170, 60, "B", "BBB", "Ev Two", "Silver"),
            source_row("DT00003", 3, 160, 50, None, "CCC", "Ev Two", None),
            source_row("DT00001", 4, 150, 40, "A", "AAA", "Ev One", "Bronze"),
            source_row("DT00004", 5, 190, 90, "B", "BBB", "Ev One", None),
            source_row("DT00004", 1, 180, 72, "A", "AAA", "Ev Two", "Gold")]
    frame(spark, rows).write.parquet(f"{root}/entry_rows.parquet")
    spark.createDataFrame([("DT00001",)], "last_load string").write.parquet(
        f"{root}/load_marks.parquet")
    gold = {"gold_athletes": [(1, "Athlete 1", "F", 25, 180, 70, 70 / 3.24, 10)],
            "gold_teams": [("A", "AAA", 10)], "gold_events": [("Ev One", "Ev", 10)],
            "gold_dates": [("DT00001", 11, 8, 2016, 10)],
            "gold_results": [("Gold", 10, 10, 10, 10)]}
    for name, ddl in GOLD_SCHEMAS.items():
        spark.createDataFrame(gold[name], ddl).write.parquet(f"{root}/{name}.parquet")
    return root


def test_catch_up_runs_one_day_at_a_time(spark, work_dir):
    folder = _folder(spark, work_dir + "-tables")
    got = jobs.daily_catch_up(spark, folder)
    cols, want = rows_of_duckdb(load_sql.DAILY_CATCH_UP_SQL, folder)
    assert got.columns == cols
    assert_same_rows(rows_of_spark(got), want)
    assert [r["last_load"] for r in got.orderBy("run_no").collect()] == [
        "DT00002", "DT00003", "DT00004"]


def test_catch_up_ends_where_one_load_ends(spark, work_dir):
    folder = _folder(spark, work_dir + "-tables")
    one = jobs.incremental_load(spark, folder)
    cols, want = rows_of_duckdb(load_sql.INCREMENTAL_LOAD_SQL, folder)
    assert_same_rows(rows_of_spark(one), want)
    # The same state reached one day at a time.
    from starload.plans.pipeline import adopt_prior_star, run_incremental_load
    from starload.plans.pipeline import star_in_business_terms
    from starload.sources.storage import Warehouse
    from starload.sources.tables import SourceFolder
    source = SourceFolder(spark, folder)
    w = Warehouse(spark, work_dir + "-daily")
    adopt_prior_star(w, source)
    for day in ("DT00002", "DT00003", "DT00004"):
        run_incremental_load(w, source.entries(), upper=day)
    assert_same_rows(rows_of_spark(star_in_business_terms(w)), want)
