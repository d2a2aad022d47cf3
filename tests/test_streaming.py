"""Streaming jobs on small arrival files built in the test."""

from starload.operators import merge
from starload.plans.pipeline import run_incremental_load, star_in_business_terms
from starload.sources.storage import Warehouse
from starload.streaming import aggregates, gold_upsert
from tests.compare import assert_same_rows, rows_of_spark
from tests.fixture import frame, source_row

# Invented arrivals; the third file carries a late row for DT00001 with a
# different weight, which must not overwrite the athlete's newer values.
ARRIVALS = [
    [source_row("DT00001", 1, 180, 70, "A", "AAA", "Ev One", "Silver"),
     source_row("DT00001", 2, 170, 60, None, "BBB", "Ev One", None)],
    [source_row("DT00002", 1, 180, 72, "A", "AAA", "Ev Two", "Gold"),
     source_row("DT00002", 3, 160, 50, "B", "BBB", "Ev Two", "NA")],
    [source_row("DT00001", 1, 180, 65, "A", "AAA", "Ev One", "Gold"),
     source_row("DT00002", 3, 160, 50, "B", "BBB", "Ev Two", None)],
]


def _land(spark, landing):
    for i, rows in enumerate(ARRIVALS):
        frame(spark, rows).coalesce(1).write.parquet(f"{landing}/arrival={i:04d}")


def test_streamed_star_equals_a_first_load_for_any_batch_size(spark, work_dir):
    all_rows = frame(spark, [r for rows in ARRIVALS for r in rows])
    batch = Warehouse(spark, f"{work_dir}/batch")
    run_incremental_load(batch, all_rows)
    expected = rows_of_spark(star_in_business_terms(batch))
    _land(spark, f"{work_dir}/landing")
    for per_batch in (1, 3):
        w = Warehouse(spark, f"{work_dir}/stream-{per_batch}")
        gold_upsert.gold_upsert_stream(spark, f"{work_dir}/landing/*", f"{work_dir}/ck-{per_batch}",
                                       w, files_per_batch=per_batch)
        assert_same_rows(rows_of_spark(gold_upsert.streamed_star_in_business_terms(w)), expected)
        athletes = {r["id"]: r for r in gold_upsert.streaming_dimension(w, gold_upsert.DIMENSIONS[0])
                    .read().collect()}
        assert athletes[1]["weight"] == 72


def test_running_aggregates_survive_a_restart(spark, work_dir):
    landing = f"{work_dir}/landing"
    frame(spark, ARRIVALS[0]).write.parquet(f"{landing}/arrival=0000")
    aggregates.medal_counts_stream(spark, f"{landing}/*", f"{work_dir}/ck", f"{work_dir}/out")
    for i, rows in enumerate(ARRIVALS[1:], start=1):
        frame(spark, rows).write.parquet(f"{landing}/arrival={i:04d}")
    aggregates.medal_counts_stream(spark, f"{landing}/*", f"{work_dir}/ck", f"{work_dir}/out")
    got = {r["country"]: r["total_medals"] for r in
           aggregates.latest_per_key(spark, f"{work_dir}/out", aggregates.MEDAL_COUNTS_DDL,
                                     ["country"]).collect()}
    assert got == {"A": 3, None: 0, "B": 1}


def test_new_members_are_numbered_without_their_attributes(spark, work_dir, monkeypatch):
    numbered, number = [], merge.assign_dense_keys
    monkeypatch.setattr(merge, "assign_dense_keys", lambda members, *rest: numbered.append(members.columns) or number(members, *rest))
    w = Warehouse(spark, f"{work_dir}/star")
    for i, (day, weight) in enumerate([("DT00002", 70), ("DT00002", 60), ("DT00002", 80), ("DT00001", 99)]):
        gold_upsert.upsert_micro_batch(w, frame(spark, [source_row(day, 1, 180, weight, "A", "AAA", "Ev One", None)]), i)
    athletes = gold_upsert.streaming_dimension(w, gold_upsert.DIMENSIONS[0]).read()
    # Of one day's rows the largest attributes count; an earlier day's never do.
    assert [(r.weight, r.dim_athlete_key, r._version.asDict()) for r in athletes.collect()] == [(80, 1, {"_order": "DT00002"})]
    assert all(len(columns) == 1 for columns in numbered)
