"""Load jobs: each builds a warehouse in a new folder under the shared
root (``spark.checkpoint.dir``), takes over the earlier load's bookmark and
gold tables where the job starts from them, runs its stages and returns the
resulting table read back from storage."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans import audits
from starload.plans.athlete_history import history_with_results, load_athlete_history
from starload.plans.deletions import remove_gone_athletes
from starload.plans.dimensions import conform, dimension_table, load_dimension, upsert_dimension
from starload.plans.facts import batch_grains
from starload.plans.games_dimension import add_games_dimension, fact_by_games
from starload.plans.incremental import batch_rows, high_watermark, read_bookmark
from starload.plans.model import ATHLETE, COUNTRY, DATE, DIMENSIONS, EVENT, PRIOR_GOLD_TABLES
from starload.plans.pipeline import (ALL_PARTS, adopt_prior_star, bookmark_value, continue_run, current_dimensions,
                                     current_fact, extract_to_bronze, rebuild_silver,
                                     run_incremental_load, star_in_business_terms,
                                     store_bookmark, write_silver)
from starload.plans.repair import merge_duplicate_members as repair_star
from starload.plans.sales import SALES_STAR, order_lines, sales_with_members
from starload.plans.silver import silver_rows
from starload.plans.strict import strict_incremental_load
from starload.plans.wide import wide_entries
from starload.session import new_work_folder
from starload.sources.storage import StageStop, Warehouse
from starload.sources.tables import SourceFolder, read_table


def _warehouse(spark: SparkSession, data_dir: str, label: str, adopt: bool = True,
               parts: tuple[str, ...] = ALL_PARTS):
    folder = SourceFolder(spark, data_dir)
    warehouse = Warehouse(spark, new_work_folder(spark, label))
    warehouse.ensure_namespaces()
    if adopt:
        adopt_prior_star(warehouse, folder, parts)
    return warehouse, folder


def _bookmark_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = SourceFolder(spark, data_dir)
    return batch_rows(folder.entries(), read_bookmark(folder.marks()), None)


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the rows above the bookmark, up to the current maximum, to bronze."""
    warehouse, folder = _warehouse(spark, data_dir, "extract", parts=())
    source = folder.entries()
    lower = bookmark_value(warehouse)
    path = extract_to_bronze(warehouse, source, lower, high_watermark(source, above=lower))
    if path is None:
        return source.limit(0)
    return spark.read.parquet(path)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the batch and replace silver with its enrichment."""
    warehouse, folder = _warehouse(spark, data_dir, "silver", parts=())
    source = folder.entries()
    lower = bookmark_value(warehouse)
    path = extract_to_bronze(warehouse, source, lower, high_watermark(source, above=lower))
    bronze = spark.read.parquet(path) if path else source.limit(0)
    return spark.read.parquet(write_silver(warehouse, bronze))


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land history (up to the stored bookmark) and the increment as two
    bronze batches, then rebuild silver from every batch landed."""
    warehouse, folder = _warehouse(spark, data_dir, "rebuild", adopt=False)
    source = folder.entries()
    history_end = read_bookmark(folder.marks())
    if history_end is not None:
        extract_to_bronze(warehouse, source, None, history_end)
    extract_to_bronze(warehouse, source, history_end,
                      high_watermark(source, above=history_end))
    rebuilt = rebuild_silver(warehouse)
    return spark.read.parquet(rebuilt) if rebuilt else silver_rows(source.limit(0))


def _dimension_load(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    warehouse, folder = _warehouse(spark, data_dir, f"load-{spec.table}", parts=(spec.name,))
    silver = silver_rows(batch_rows(folder.entries(), bookmark_value(warehouse), None))
    version = load_dimension(warehouse, silver, spec)
    return dimension_table(warehouse, spec).read(version)


def dim_athlete_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_load(spark, data_dir, ATHLETE)


def dim_country_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_load(spark, data_dir, COUNTRY)


def dim_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_load(spark, data_dir, EVENT)


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_load(spark, data_dir, DATE)


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole load and return the fact with its surrogate keys."""
    warehouse, folder = _warehouse(spark, data_dir, "fact")
    run_incremental_load(warehouse, folder.entries(), advance=False)
    return current_fact(warehouse)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole incremental run; the final fact in business terms."""
    warehouse, folder = _warehouse(spark, data_dir, "incremental")
    run_incremental_load(warehouse, folder.entries())
    return star_in_business_terms(warehouse)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole star from the source alone; the fact in business terms."""
    warehouse, folder = _warehouse(spark, data_dir, "first", adopt=False)
    run_incremental_load(warehouse, folder.entries())
    return star_in_business_terms(warehouse)


def first_load_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The athlete dimension built from scratch over the whole source."""
    warehouse, folder = _warehouse(spark, data_dir, "first-athletes", adopt=False)
    silver = silver_rows(batch_rows(folder.entries(), None, None))
    version = load_dimension(warehouse, silver, ATHLETE)
    return dimension_table(warehouse, ATHLETE).read(version)


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch only if its rows do not conflict; the conflicts found."""
    warehouse, folder = _warehouse(spark, data_dir, "strict")
    return strict_incremental_load(warehouse, folder.entries())


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier load's fact after members with several keys were merged."""
    warehouse, _ = _warehouse(spark, data_dir, "repair")
    repair_star(warehouse)
    return current_fact(warehouse)


def source_deletions_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier load's fact after athletes that the source no longer holds were removed."""
    warehouse, folder = _warehouse(spark, data_dir, "deletions")
    remove_gone_athletes(warehouse, folder.entries())
    return current_fact(warehouse)


def games_dimension_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier load's fact after it got a fifth dimension, the games."""
    warehouse, folder = _warehouse(spark, data_dir, "games", parts=("date", "fact"))
    add_games_dimension(warehouse, folder.entries())
    return fact_by_games(warehouse)


def athlete_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every athlete. The rows above the bookmark are loaded first and
    the older ones after them, as when history is filled in later."""
    warehouse, folder = _warehouse(spark, data_dir, "history", adopt=False)
    source, bookmark = folder.entries(), read_bookmark(folder.marks())
    load_athlete_history(warehouse, batch_rows(source, bookmark, None))
    if bookmark is not None:
        load_athlete_history(warehouse, batch_rows(source, None, bookmark))
    return history_with_results(warehouse)


def sales_star_load(spark: SparkSession, data_dir: str, first_until: str = "1998-12-31") -> DataFrame:
    """Order lines loaded into a star of their own in two incremental runs, the first up
    to the day ``first_until``; the final fact with attributes of its members."""
    warehouse = Warehouse(spark, new_work_folder(spark, "sales"), silver_schema="silver_sales", gold_schema="gold_sales")
    lines = order_lines(*[read_table(spark, data_dir, name) for name in ("lineitem", "orders", "customer", "part", "supplier")])
    run_incremental_load(warehouse, lines, upper=first_until, model=SALES_STAR)
    run_incremental_load(warehouse, lines, model=SALES_STAR)
    return sales_with_members(warehouse)


def star_wide_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier load's fact with all its members' attributes, written as one table."""
    root = new_work_folder(spark, "wide")
    # Schemas of its own: another star may hold the usual names in this catalog.
    name = re.sub(r"\W", "_", root.rstrip("/").rsplit("/", 1)[-1])
    warehouse = Warehouse(spark, root, silver_schema=f"silver_{name}", gold_schema=f"gold_{name}")
    adopt_prior_star(warehouse, SourceFolder(spark, data_dir))
    table = warehouse.table("extracts/wide_entries")
    return table.read(table.write(wide_entries(warehouse)))


def bookmark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run: the bookmark before, after, and the rows the run loaded."""
    warehouse, folder = _warehouse(spark, data_dir, "bookmark")
    previous = bookmark_value(warehouse)
    summary = run_incremental_load(warehouse, folder.entries())
    loaded = (spark.read.parquet(summary.bronze_path).select(F.count(F.lit(1)))
              if summary.loaded else None)
    marks = warehouse.table("control/bookmark").read_or_empty() \
        if warehouse.table("control/bookmark").exists() else None
    batch_count = loaded.scalar() if loaded is not None else F.lit(0).cast("bigint")
    last = marks.select(F.max("last_load")).scalar() if marks is not None else F.lit(None)
    return spark.range(1).select(F.lit(previous).cast("string").alias("previous_load"),
                                 last.cast("string").alias("last_load"),
                                 batch_count.cast("bigint").alias("batch_rows"))


def surrogate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four dimensions from one batch and audit the keys issued."""
    warehouse, folder = _warehouse(spark, data_dir, "key-audit",
                                   parts=tuple(d.name for d in DIMENSIONS))
    before = current_dimensions(warehouse)
    silver = silver_rows(batch_rows(folder.entries(), bookmark_value(warehouse), None))
    for spec in DIMENSIONS:
        load_dimension(warehouse, silver, spec)
    return audits.key_audit(before, current_dimensions(warehouse))


def batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run, restore the bookmark, run the same batch again."""
    warehouse, folder = _warehouse(spark, data_dir, "replay")
    before = bookmark_value(warehouse)
    run_incremental_load(warehouse, folder.entries())
    store_bookmark(warehouse, before)
    run_incremental_load(warehouse, folder.entries())
    return star_in_business_terms(warehouse)


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run once the fact is written but the bookmark is not, then finish
    it from a new session that only sees storage."""
    warehouse, folder = _warehouse(spark, data_dir, "restart")
    try:
        run_incremental_load(warehouse, folder.entries(), stop_after="fact")
    except StageStop:
        pass
    fresh = spark.newSession()
    resumed = Warehouse(fresh, warehouse.root)
    run_incremental_load(resumed, SourceFolder(fresh, data_dir).entries())
    return star_in_business_terms(resumed)


def overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run that lands the first half of the batch's days goes on only after a
    faster run has loaded the whole batch; the athlete dimension afterwards."""
    warehouse, folder = _warehouse(spark, data_dir, "overlap")
    source = folder.entries()
    before = bookmark_value(warehouse)
    # The batch's competition days, bounded by the calendar.
    days = [r[0] for r in batch_rows(source, before, None).select("Date_ID").distinct().orderBy("Date_ID").collect()]
    if days:
        earlier = source.where(F.col("Date_ID") <= days[(len(days) + 1) // 2 - 1])
        try:
            run_incremental_load(warehouse, earlier, stop_after="bronze")
        except StageStop:
            pass
        slow = warehouse.load_run_states()[-1]
        run_incremental_load(warehouse, source, fresh=True)
        continue_run(warehouse, earlier, slow, bookmark=lambda: bookmark_value(warehouse))
    return dimension_table(warehouse, ATHLETE).read_or_empty()


def backfill_range(spark: SparkSession, data_dir: str, lower: str = "DT00100") -> DataFrame:
    """Reload ``lower < Date_ID <= bookmark`` into the star; the bookmark stays."""
    warehouse, folder = _warehouse(spark, data_dir, "backfill")
    upper = bookmark_value(warehouse)
    if upper is not None:
        # Without a bookmark the range is empty and nothing is loaded.
        run_incremental_load(warehouse, folder.entries(), lower=lower, upper=upper,
                             advance=False)
    return star_in_business_terms(warehouse)


def daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the incremental load one competition day at a time, each run
    bounded above by the next remaining day, and report each run.

    The loop is over runs, not rows: each run is a full distributed load,
    the day list is bounded by the calendar, and the bookmark advances after
    every run, so a stopped catch-up resumes from the stored bookmark."""
    warehouse, folder = _warehouse(spark, data_dir, "catch-up")
    source = folder.entries()
    start = bookmark_value(warehouse)
    later = source.where(F.col("Date_ID").isNotNull())
    if start is not None:
        later = later.where(F.col("Date_ID") > start)
    # The remaining competition days, one run each (bounded by the calendar).
    days = [r[0] for r in later.select("Date_ID").distinct().orderBy("Date_ID").collect()]
    runs = []
    athletes = dimension_table(warehouse, ATHLETE)
    for run_no, day in enumerate(days, start=1):
        members_before = athletes.read_or_empty().count()
        summary = run_incremental_load(warehouse, source, upper=day)
        bronze = spark.read.parquet(summary.bronze_path)
        stats = bronze.agg(F.count(F.lit(1)).alias("rows"),
                           F.count_distinct(F.struct("id", "event", "team")).alias("grains")
                           ).first()
        new_athletes = athletes.read_or_empty().count() - members_before
        runs.append((run_no, bookmark_value(warehouse), stats["rows"], new_athletes,
                     stats["grains"]))
    return spark.createDataFrame(
        runs, "run_no int, last_load string, batch_rows bigint, new_athletes bigint, "
              "grains bigint")


def incremental_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one run will load. The dimensions are upserted in the plan only, to
    learn the keys that new members would get; nothing is written to a star."""
    folder = SourceFolder(spark, data_dir)
    source = folder.entries()
    lower = read_bookmark(folder.marks())
    upper = high_watermark(source)
    batch = batch_rows(source, lower, upper)
    stored = {spec.name: conform(folder.gold(PRIOR_GOLD_TABLES[spec.name]), spec) for spec in DIMENSIONS}
    new_keys = audits.new_business_keys(batch, stored)
    silver = silver_rows(batch)
    upserted = {spec.name: upsert_dimension(stored[spec.name], silver, spec) for spec in DIMENSIONS}
    split = audits.grain_split(batch_grains(silver, upserted), folder.gold(PRIOR_GOLD_TABLES["fact"]))
    rows = batch.select(F.count(F.lit(1)))
    return new_keys.select(
        F.lit(lower).cast("string").alias("lower_bound"),
        F.lit(upper).cast("string").alias("upper_bound"),
        rows.scalar().alias("batch_rows"),
        "new_athletes", "new_teams", "new_events", "new_dates",
        split.select("new_grains").scalar().alias("new_grains"),
        split.select("replaced_grains").scalar().alias("replaced_grains"))


def null_business_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.null_business_key_rows(_bookmark_batch(spark, data_dir))


def bookmark_skipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = SourceFolder(spark, data_dir)
    bookmark = read_bookmark(folder.marks())
    entries = folder.entries().where(F.col("Date_ID").isNotNull())
    old = entries.where(F.col("Date_ID") <= F.lit(bookmark)) if bookmark is not None \
        else entries.where(F.lit(False))
    dims = {name: folder.gold(table) for name, table in PRIOR_GOLD_TABLES.items()
            if name != "fact"}
    return audits.bookmark_skipped_rows(old, dims, folder.gold(PRIOR_GOLD_TABLES["fact"]))


def source_gold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = SourceFolder(spark, data_dir)
    return audits.source_gold_reconcile(folder.entries(), read_bookmark(folder.marks()),
                                        folder.gold("gold_dates"), folder.gold("gold_results"))


def scd1_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = SourceFolder(spark, data_dir)
    return audits.scd1_change_report(_bookmark_batch(spark, data_dir),
                                     folder.gold("gold_athletes"))

