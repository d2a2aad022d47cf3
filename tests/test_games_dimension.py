"""A fifth dimension added to a star in use. All rows are made up."""

import pytest

from starload.jobs.loads import games_dimension_backfill
from starload.plans.games_dimension import GAMES_OF_FACT_SQL, add_games_dimension, fact_by_games, fact_with_games
from starload.plans.pipeline import current_fact, run_incremental_load
from starload.sources.storage import Warehouse
from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark
from tests.fixture import arrivals, frame, source_row


def _games(warehouse):
    return sorted((r["dim_date_key"], r["dim_games_key"], r["games"], r["city"]) for r in fact_by_games(warehouse).collect())


def test_stored_facts_get_the_games_of_their_day(spark, work_dir):
    w = Warehouse(spark, work_dir)
    run_incremental_load(w, arrivals(spark, 1))
    before = sorted(map(repr, current_fact(w).collect()))
    assert add_games_dimension(w, arrivals(spark, 1)) == 2
    assert _games(w) == [(1, 1, "2016 Summer", "Host"), (1, 1, "2016 Summer", "Host"), (2, 1, "2016 Summer", "Host")]
    assert sorted(map(repr, current_fact(w).collect())) == before
    assert spark.table("gold.fact_tbl").where("dim_games_key = 1").count() == 3

    version = fact_with_games(w).current_version()
    assert add_games_dimension(w, arrivals(spark, 1)) == 0
    assert fact_with_games(w).current_version() == version

    # A later load writes a day of new games; only that day is written again, and keys stay.
    later = arrivals(spark, 1).unionByName(frame(spark, [source_row(
        "DT00009", 1, 200, 80, "Northland", "NTL", "Judo Open", None, games="2012 Summer", city="Elsewhere")]))
    run_incremental_load(w, later)
    assert add_games_dimension(w, later) == 1
    assert _games(w)[-1] == (3, 2, "2012 Summer", "Elsewhere") and _games(w)[0][1] == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_sql_statement(spark, data_root, folder):
    _, expected = rows_of_duckdb(GAMES_OF_FACT_SQL, f"{data_root}/{folder}")
    assert_same_rows(rows_of_spark(games_dimension_backfill(spark, f"{data_root}/{folder}")), expected)
