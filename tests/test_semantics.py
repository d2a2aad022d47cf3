"""The load rules on small hand-made inputs, one decision per test."""

from pyspark.sql import functions as F

from starload.operators.keys import assign_dense_keys
from starload.plans.dimensions import dimension_table
from starload.plans.model import ATHLETE, COUNTRY, DATE, EVENT
from starload.plans.pipeline import (STAGES, bookmark_value, current_fact, landed_rows,
                                     run_incremental_load, star_in_business_terms)
from starload.plans.repair import merge_duplicate_members
from starload.plans.strict import strict_incremental_load
from starload.sources.storage import StageStop, Warehouse
from tests.fixture import arrivals, frame, source_row


def _dim(warehouse, spec):
    return {r[spec.stored_key]: r for r in dimension_table(warehouse, spec).read().collect()}


def _fact(warehouse):
    return sorted((tuple(r) for r in current_fact(warehouse).collect()),
                  key=lambda t: tuple((v is None, v) for v in t))


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((v is None, v) for v in t))


def test_two_loads_follow_the_worked_example(spark, work_dir):
    w = Warehouse(spark, work_dir)
    run_incremental_load(w, arrivals(spark, 1))
    assert bookmark_value(w) == "DT00002"
    athletes = _dim(w, ATHLETE)
    assert (athletes[1]["dim_athlete_key"], athletes[1]["BMI"]) == (1, 20.0)
    assert (athletes[2]["dim_athlete_key"], athletes[2]["BMI"]) == (2, None)
    assert {k: r["dim_country_key"] for k, r in _dim(w, COUNTRY).items()} == {
        "Northland": 1, "Northland-1": 2}
    assert {k: r["dim_event_key"] for k, r in _dim(w, EVENT).items()} == {
        "Rowing Pairs, Open": 1, "Rowing Singles": 2}
    assert {k: r["dim_date_key"] for k, r in _dim(w, DATE).items()} == {
        "DT00001": 1, "DT00002": 2}
    first = [("Gold", 1, 1, 1, 1), (None, 2, 1, 1, 2), ("Silver", 1, 2, 2, 1)]
    assert _fact(w) == _sorted(first)

    run_incremental_load(w, arrivals(spark, 2))
    assert bookmark_value(w) == "DT00003"
    athletes = _dim(w, ATHLETE)
    assert (athletes[1]["dim_athlete_key"], athletes[1]["BMI"]) == (1, 25.0)
    assert athletes[2]["dim_athlete_key"] == 2
    assert (athletes[3]["dim_athlete_key"], athletes[3]["BMI"]) == (3, None)
    assert 4 not in athletes  # arrived late, below the bookmark
    assert _dim(w, COUNTRY)["Southland"]["dim_country_key"] == 3
    assert _dim(w, EVENT)["Judo Open"]["dim_event_key"] == 3
    assert _dim(w, DATE)["DT00003"]["dim_date_key"] == 3
    assert _fact(w) == _sorted(first + [(None, 1, 3, 2, 1), ("Bronze", 3, 3, 3, 3)])


def test_latest_row_wins_within_a_batch(spark, work_dir):
    rows = [source_row("DT00001", 7, 180, 70, "A", "AAA", "Ev", None),
            source_row("DT00002", 7, 180, 72, "A", "AAA", "Ev", None),
            source_row("DT00002", 7, 180, 71, "A", "AAA", "Ev", None)]
    w = Warehouse(spark, work_dir)
    run_incremental_load(w, frame(spark, rows))
    members = dimension_table(w, ATHLETE).read().collect()
    assert len(members) == 1 and members[0]["weight"] == 72


def test_keys_do_not_depend_on_partitioning(spark):
    members = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k"))
    expected = {r["k"]: r["sk"] for r in assign_dense_keys(members, ["k"], "sk", 10)
                .collect()}
    assert sorted(expected.values()) == list(range(11, 5011))
    assert [expected[k] for k in sorted(expected)] == list(range(11, 5011))
    for parts in (1, 7):
        spread = members.repartition(parts)
        got = {r["k"]: r["sk"] for r in assign_dense_keys(spread, ["k"], "sk", 10).collect()}
        assert got == expected


def test_existing_but_empty_dimension_starts_keys_at_one(spark, work_dir):
    w = Warehouse(spark, work_dir)
    empty = spark.createDataFrame([], "id bigint, name string, sex string, age int, "
                                      "height int, weight int, BMI double, dim_athlete_key bigint")
    dimension_table(w, ATHLETE).write(empty)
    run_incremental_load(w, arrivals(spark, 1))
    assert sorted(r["dim_athlete_key"] for r in dimension_table(w, ATHLETE).read().collect()) == [1, 2]


def test_null_team_adds_no_member_and_keeps_one_fact_row(spark, work_dir):
    rows = [source_row("DT00001", 1, 180, 70, None, "NTL", "Ev", None)]
    w = Warehouse(spark, work_dir)
    run_incremental_load(w, frame(spark, rows))
    rows.append(source_row("DT00002", 1, 180, 70, None, "NTL", "Ev", None))
    run_incremental_load(w, frame(spark, rows))
    assert dimension_table(w, COUNTRY).read().count() == 0
    fact = current_fact(w).collect()
    assert len(fact) == 2 and all(r["dim_country_key"] is None for r in fact)
    # Replaying the same rows keeps one row per grain.
    w2 = Warehouse(spark, work_dir + "-replay")
    run_incremental_load(w2, frame(spark, rows[:1]))
    run_incremental_load(w2, frame(spark, rows[:1]), lower=None)
    assert current_fact(w2).count() == 1


def test_one_grain_with_gold_and_null_keeps_gold(spark, work_dir):
    rows = [source_row("DT00001", 1, 180, 70, "A", "AAA", "Ev", None),
            source_row("DT00001", 1, 180, 70, "A", "AAA", "Ev", "Gold"),
            source_row("DT00001", 1, 180, 70, "A", "AAA", "Ev", "gold")]
    w = Warehouse(spark, work_dir)
    run_incremental_load(w, frame(spark, rows))
    assert [r["medal"] for r in current_fact(w).collect()] == ["Gold"]


def test_stored_grain_sent_again_replaces_its_medal(spark, work_dir):
    w = Warehouse(spark, work_dir)
    first = [source_row("DT00001", 1, 180, 70, "A", "AAA", "Ev", "Silver")]
    run_incremental_load(w, frame(spark, first))
    again = [source_row("DT00001", 1, 180, 70, "A", "AAA", "Ev", None)]
    run_incremental_load(w, frame(spark, again), lower="DT00000")
    assert [r["medal"] for r in current_fact(w).collect()] == [None]


def test_no_rows_above_the_bookmark_changes_nothing(spark, work_dir):
    w = Warehouse(spark, work_dir)
    source = arrivals(spark, 1)
    run_incremental_load(w, source)
    versions = {spec.table: dimension_table(w, spec).current_version()
                for spec in (ATHLETE, COUNTRY, EVENT, DATE)}
    before = _fact(w)
    summary = run_incremental_load(w, source)
    assert not summary.loaded
    assert versions == {spec.table: dimension_table(w, spec).current_version()
                        for spec in (ATHLETE, COUNTRY, EVENT, DATE)}
    assert _fact(w) == before and bookmark_value(w) == "DT00002"


def test_zero_height_gives_null_bmi(spark, work_dir):
    w = Warehouse(spark, work_dir)
    run_incremental_load(w, frame(spark, [source_row("DT00001", 9, 0, 60, "A", "A", "E", None)]))
    assert dimension_table(w, ATHLETE).read().first()["BMI"] is None


def _business(w):
    return _sorted(tuple(r) for r in star_in_business_terms(w).collect())


def test_restart_after_any_stage_ends_as_a_clean_run(spark, work_dir):
    clean = Warehouse(spark, work_dir + "-clean")
    run_incremental_load(clean, arrivals(spark, 1))
    run_incremental_load(clean, arrivals(spark, 2))
    expected = _business(clean)
    expected_keys = _dim(clean, ATHLETE)
    for stage in [s for s in STAGES if s != "bookmark"]:
        w = Warehouse(spark, f"{work_dir}-{stage}")
        run_incremental_load(w, arrivals(spark, 1))
        try:
            run_incremental_load(w, arrivals(spark, 2), stop_after=stage)
        except StageStop:
            pass
        assert bookmark_value(w) == "DT00002"
        fresh = spark.newSession()
        resumed = Warehouse(fresh, w.root)
        run_incremental_load(resumed, arrivals(fresh, 2))
        assert bookmark_value(resumed) == "DT00003"
        assert _business(resumed) == expected, stage
        assert {k: r["dim_athlete_key"] for k, r in _dim(resumed, ATHLETE).items()} == \
            {k: r["dim_athlete_key"] for k, r in expected_keys.items()}


def test_new_session_continues_keys_without_overwriting(spark, work_dir):
    w = Warehouse(spark, work_dir)
    run_incremental_load(w, arrivals(spark, 1))
    first_version = dimension_table(w, ATHLETE).current_version()
    fresh = spark.newSession()
    resumed = Warehouse(fresh, work_dir)
    run_incremental_load(resumed, arrivals(fresh, 2))
    assert _dim(resumed, ATHLETE)[3]["dim_athlete_key"] == 3
    # The earlier version is still there, unchanged.
    old = dimension_table(resumed, ATHLETE).read(first_version).count()
    assert old == 2


def test_replaying_a_batch_changes_nothing(spark, work_dir):
    w = Warehouse(spark, work_dir)
    run_incremental_load(w, arrivals(spark, 1))
    keys = _dim(w, ATHLETE)
    fact = _fact(w)
    run_incremental_load(w, arrivals(spark, 1), lower=None)
    assert _fact(w) == fact
    assert {k: r["dim_athlete_key"] for k, r in _dim(w, ATHLETE).items()} == \
        {k: r["dim_athlete_key"] for k, r in keys.items()}


def test_rows_landed_by_overlapping_batches_count_once(spark, work_dir):
    w = Warehouse(spark, work_dir)
    run_incremental_load(w, arrivals(spark, 1))
    run_incremental_load(w, arrivals(spark, 2))
    # The backfill brings the late row of DT00002 and repeats the rest of that day.
    run_incremental_load(w, arrivals(spark, 2), lower="DT00001", upper="DT00002", advance=False)
    assert len(w.landed_batches()) == 3
    landed = [tuple(r) for r in landed_rows(w).collect()]
    assert _sorted(landed) == _sorted(tuple(r) for r in arrivals(spark, 2).collect())


def test_strict_load_refuses_conflicts_and_loads_clean_batches(spark, work_dir):
    w = Warehouse(spark, work_dir)
    clean = [source_row("DT00001", 1, 180, 70, "A", "AAA", "Ev", None)]
    assert strict_incremental_load(w, frame(spark, clean)).count() == 0
    assert bookmark_value(w) == "DT00001" and current_fact(w).count() == 1
    # Athlete 2 has two weights, and one grain two rows.
    mixed = clean + [source_row("DT00002", 2, 180, weight, "A", "AAA", "Ev", None) for weight in (70, 71)]
    found = {(r.target, r.id, r.versions) for r in strict_incremental_load(w, frame(spark, mixed)).collect()}
    assert found == {("athlete", 2, 2), ("fact", 2, 2)}
    assert bookmark_value(w) == "DT00001" and current_fact(w).count() == 1
    assert strict_incremental_load(w, frame(spark, clean)).count() == 0


def test_merged_members_leave_one_key_and_no_old_day(spark, work_dir):
    w = Warehouse(spark, work_dir)
    run_incremental_load(w, arrivals(spark, 1))
    dates = dimension_table(w, DATE)
    # An earlier load gave the second day of the fact to a second member of the first.
    dates.write(dates.read().withColumn("Date_ID", F.lit("DT00001")))
    merge_duplicate_members(w)
    assert {r.dim_date_key for r in current_fact(w).collect()} == {1}
    assert [r.dim_date_key for r in dates.read().collect()] == [1]
    assert spark.table("gold.fact_tbl").count() == current_fact(w).count() == 3
    before = _fact(w)
    merge_duplicate_members(w)
    assert _fact(w) == before
