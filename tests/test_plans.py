"""Plan-level checks of the properties the loads rely on at scale."""

from starload.plans.facts import batch_grains, fact_table
from starload.plans.incremental import batch_rows, read_bookmark
from starload.plans.model import PRIOR_GOLD_TABLES
from starload.plans.pipeline import adopt_prior_star
from starload.plans.silver import silver_rows
from starload.sources.storage import Warehouse
from starload.sources.tables import SourceFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_filter_reaches_the_scan(spark, data_root):
    folder = SourceFolder(spark, f"{data_root}/sf0.01")
    bookmark = read_bookmark(folder.marks())
    plan = _plan(batch_rows(folder.entries(), bookmark, None))
    assert f"GreaterThan(Date_ID,{bookmark})" in plan


def test_small_dimensions_are_broadcast_in_the_star_join(spark, data_root):
    folder = SourceFolder(spark, f"{data_root}/sf0.01")
    silver = silver_rows(batch_rows(folder.entries(), read_bookmark(folder.marks()), None))
    dims = {n: folder.gold(t) for n, t in PRIOR_GOLD_TABLES.items() if n != "fact"}
    plan = _plan(batch_grains(silver, dims))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


def test_fact_upsert_opens_only_touched_days(spark, data_root, work_dir):
    folder = SourceFolder(spark, f"{data_root}/sf0.001")
    w = Warehouse(spark, work_dir)
    adopt_prior_star(w, folder, parts=("fact",))
    table = fact_table(w)
    days = sorted(r[0] for r in table.read().select("dim_date_key").distinct().collect()
                  if r[0] is not None)
    chosen = days[:2]
    files = table.read_partitions(chosen).inputFiles()
    assert files and all(any(f"dim_date_key={d}/" in f for d in chosen) for f in files)
