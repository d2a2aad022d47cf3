"""Athletes deleted in the source leave every layer. All rows are made up."""

from pyspark.sql import functions as F

from starload.plans.deletions import remove_gone_athletes
from starload.plans.dimensions import dimension_table
from starload.plans.model import ATHLETE
from starload.plans.pipeline import current_fact, landed_rows, rebuild_silver, run_incremental_load, silver_table
from starload.sources.storage import Warehouse
from tests.fixture import arrivals


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_gone_athletes_leave_every_layer(spark, work_dir):
    w = Warehouse(spark, work_dir)
    run_incremental_load(w, arrivals(spark, 1))
    run_incremental_load(w, arrivals(spark, 2))
    rebuild_silver(w)
    left = arrivals(spark, 2).where(F.col("id") != 1)
    keys = {r["id"]: r["dim_athlete_key"] for r in dimension_table(w, ATHLETE).read().collect()}
    kept = sorted(map(repr, current_fact(w).where(F.col("dim_athlete_key") != keys[1]).collect()))
    for _ in range(2):  # a second run removes nothing
        remove_gone_athletes(w, left)
        assert {r["id"]: r["dim_athlete_key"] for r in dimension_table(w, ATHLETE).read().collect()} == {i: k for i, k in keys.items() if i != 1}
        assert sorted(map(repr, current_fact(w).collect())) == kept
        assert _ids(landed_rows(w)) == [2, 3] and _ids(silver_table(w).read()) == [2, 3]
        assert spark.table("gold.fact_tbl").count() == len(kept)
    assert len(w.landed_batches()) == 3
