"""The athlete dimension in buckets, and runs that overlap or resume. All rows are made up."""

from dataclasses import replace

import pytest

from starload.plans import dimensions, pipeline
from starload.plans.model import ATHLETE
from starload.plans.pipeline import bookmark_value, continue_run, current_fact, run_incremental_load
from starload.plans.silver import silver_rows
from starload.sources import fs
from starload.sources.storage import StageStop, Warehouse
from tests.fixture import frame, source_row

SMALL_BUCKETS = replace(ATHLETE, rows_per_bucket=5)


def entries(spark, ids, date_id="DT00001", **extra):
    return frame(spark, [source_row(date_id, i, 180, 70, "Northland", "NTL", "Judo Open", None, **extra) for i in ids])


def members(table, version=None):
    return {r["id"]: (r["dim_athlete_key"], r["age"]) for r in table.read(version).collect()}


def test_an_upsert_writes_only_the_buckets_it_touches(spark, work_dir):
    warehouse = Warehouse(spark, work_dir)
    warehouse.ensure_namespaces()
    table = dimensions.dimension_table(warehouse, SMALL_BUCKETS)
    first = dimensions.load_dimension(warehouse, silver_rows(entries(spark, range(1, 41))), SMALL_BUCKETS)
    assert members(table) == {i: (i, 25) for i in range(1, 41)}
    layout, _ = table.stored(first)
    assert layout.path.endswith("of=8")

    second = dimensions.load_dimension(warehouse, silver_rows(entries(spark, [7], "DT00002", age=26)), SMALL_BUCKETS)
    assert len(layout.written_folders(table.stored(second)[1])) == 1
    assert members(table) == {i: (i, 26 if i == 7 else 25) for i in range(1, 41)}
    assert members(table, first)[7] == (7, 25)  # the earlier version is still there
    assert {r["id"]: r["age"] for r in spark.table("gold.dim_athlete").collect()} == {i: 26 if i == 7 else 25 for i in range(1, 41)}

    # New members go on from the largest key of all buckets, in order of their ids.
    dimensions.load_dimension(warehouse, silver_rows(entries(spark, [52, 51], "DT00003")), SMALL_BUCKETS)
    assert members(table) | {51: 0, 52: 0} == {i: (i, 26 if i == 7 else 25) for i in range(1, 41)} | {51: 0, 52: 0}
    assert members(table)[51][0] == 41 and members(table)[52][0] == 42


def test_a_table_that_outgrows_its_buckets_gets_more(spark, work_dir):
    warehouse = Warehouse(spark, work_dir)
    warehouse.ensure_namespaces()
    table = dimensions.dimension_table(warehouse, SMALL_BUCKETS)
    for date_id, ids in (("DT00001", range(1, 5)), ("DT00002", range(5, 31)), ("DT00003", range(1, 2))):
        dimensions.load_dimension(warehouse, silver_rows(entries(spark, ids, date_id)), SMALL_BUCKETS)
    assert fs.list_children(spark, table.path) == ["of=1", "of=6"]
    assert table.layout(1).current_version() == 1  # the rows that outgrew it were written once, to the new buckets
    assert members(table) == {i: (i, 25) for i in range(1, 31)}


def test_a_run_overtaken_by_another_gives_way(spark, work_dir):
    warehouse = Warehouse(spark, work_dir)
    old = entries(spark, [1, 2], age=25)
    grown = old.unionByName(entries(spark, [1, 3], "DT00002", age=26))
    with pytest.raises(StageStop):
        run_incremental_load(warehouse, old, stop_after="bronze")
    slow = warehouse.load_run_states()[0]
    assert run_incremental_load(warehouse, grown, fresh=True).loaded
    summary = continue_run(warehouse, old, slow, bookmark=lambda: bookmark_value(warehouse))
    assert not summary.loaded and bookmark_value(warehouse) == "DT00002"
    assert members(dimensions.dimension_table(warehouse, ATHLETE)) == {1: (1, 26), 2: (2, 25), 3: (3, 26)}
    assert current_fact(warehouse).count() == 4
    assert not run_incremental_load(warehouse, grown).loaded


def test_a_fresh_backfill_reads_rows_that_arrived_since_the_stop(spark, work_dir):
    warehouse = Warehouse(spark, work_dir)
    source = entries(spark, [1, 2])
    bounds = {"lower": None, "upper": "DT00001", "advance": False}
    with pytest.raises(StageStop):
        run_incremental_load(warehouse, source, stop_after="silver", **bounds)
    run_incremental_load(warehouse, source.unionByName(entries(spark, [3])), fresh=True, **bounds)
    assert current_fact(warehouse).count() == 3
    assert pipeline.pending_run(warehouse, None, "DT00001", False) is None
