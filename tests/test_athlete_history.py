"""Versions of athletes over time. All rows are made up."""

import pytest

from starload.jobs.loads import athlete_history_load
from starload.plans.athlete_history import (ATHLETE_HISTORY_SQL, history_with_results, load_athlete_history, results_table,
                                            versions_table)
from starload.sources.storage import Warehouse
from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark
from tests.fixture import frame, source_row


def _rows(spark, *days_and_weights, athlete=1, event="Judo Open"):
    return frame(spark, [source_row(day, athlete, 200, weight, "Northland", "NTL", event, None) for day, weight in days_and_weights])


def _history(warehouse):
    return sorted((r["id"], r["valid_from"], r["valid_to"], r["weight"], r["results"]) for r in history_with_results(warehouse).collect())


def _keys(warehouse):
    return {(r["id"], r["valid_from"]): r["athlete_version_key"] for r in versions_table(warehouse).read().collect()}


def test_late_rows_split_versions_and_keys_stay(spark, work_dir):
    w = Warehouse(spark, work_dir)
    load_athlete_history(w, _rows(spark, ("DT00003", 80), ("DT00007", 80), ("DT00009", None)))
    assert _history(w) == [(1, "DT00003", "DT00009", 80, 2), (1, "DT00009", None, None, 1)]
    before = _keys(w)
    late = _rows(spark, ("DT00005", 90), ("DT00005", 85)).unionByName(_rows(spark, ("DT00001", 70), athlete=2))
    for _ in range(2):  # repeated rows change nothing
        load_athlete_history(w, late)
        assert _history(w) == [(1, "DT00003", "DT00005", 80, 1), (1, "DT00005", "DT00007", 90, 1),
                               (1, "DT00007", "DT00009", 80, 1), (1, "DT00009", None, None, 1), (2, "DT00001", None, 70, 1)]
    keys = _keys(w)
    assert before.items() <= keys.items() and sorted(keys.values()) == [1, 2, 3, 4, 5]
    valid = {(r["id"], r["Date_ID"]): r["athlete_version_key"] for r in results_table(w).read().collect()}
    assert valid[1, "DT00007"] == keys[1, "DT00007"] != keys[1, "DT00003"]


def test_rows_without_athlete_or_day_are_left_out(spark, work_dir):
    w = Warehouse(spark, work_dir)
    load_athlete_history(w, _rows(spark, (None, 80)).unionByName(_rows(spark, ("DT00001", 80), athlete=None)))
    assert _history(w) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_sql_statement(spark, data_root, folder):
    _, expected = rows_of_duckdb(ATHLETE_HISTORY_SQL, f"{data_root}/{folder}")
    assert_same_rows(rows_of_spark(athlete_history_load(spark, f"{data_root}/{folder}")), expected)
