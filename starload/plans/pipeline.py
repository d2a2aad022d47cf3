"""One incremental run from the source to the gold star, safe to restart.

Stages, in order: bronze copy, silver, the dimensions, the fact, the
bookmark. What the star holds is told by a ``StarModel``, by default the games. A run first fixes its bounds and records them with its progress
under ``control/runs``; a run stopped after any stage is finished by the
next call on the same storage (also from a new session), which reuses the
recorded bounds and skips completed stages. Every stage writes a new
version or a staged copy, so repeating one is harmless, and the bookmark
moves last.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame

from starload.plans.dimensions import adopt_dimension, dimension_table, load_dimension
from starload.plans.facts import adopt_fact, fact_table, in_business_terms, load_fact
from starload.plans.incremental import (BOOKMARK_DDL, advance_bookmark, batch_rows,
                                        bookmark_frame, high_watermark, read_bookmark,
                                        stored_bookmark)
from starload.plans.model import DIMENSIONS, PRIOR_GOLD_TABLES, StarModel
from starload.plans.silver import GAMES_STAR, silver_layout
from starload.sources.storage import StageStop, VersionedTable, Warehouse
from starload.sources.tables import SourceFolder

STAGES = ("bronze", "silver") + tuple(d.table for d in DIMENSIONS) + ("fact", "bookmark")
_OPEN = object()


@dataclass
class RunSummary:
    run_id: str | None
    lower: str | None
    upper: str | None
    loaded: bool
    bronze_path: str | None = None
    versions: dict = field(default_factory=dict)


def bookmark_table(warehouse: Warehouse) -> VersionedTable:
    return warehouse.table("control/bookmark", BOOKMARK_DDL)


def silver_table(warehouse: Warehouse) -> VersionedTable:
    return warehouse.table("silver/entries")


def current_dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {d.name: dimension_table(warehouse, d).read_or_empty() for d in DIMENSIONS}


def current_fact(warehouse: Warehouse) -> DataFrame:
    return fact_table(warehouse).read_or_empty()


def star_in_business_terms(warehouse: Warehouse) -> DataFrame:
    """The stored fact with business keys in place of surrogate keys."""
    return in_business_terms(current_fact(warehouse), current_dimensions(warehouse))


ALL_PARTS = tuple(d.name for d in DIMENSIONS) + ("fact",)


def adopt_prior_star(warehouse: Warehouse, folder: SourceFolder,
                     parts: tuple[str, ...] = ALL_PARTS) -> None:
    """Take over the bookmark and the named dimensions (and the fact) of an
    earlier load; the copies run as concurrent jobs."""
    warehouse.ensure_namespaces()
    tasks = [lambda spec=spec: adopt_dimension(
        warehouse, folder.gold(PRIOR_GOLD_TABLES[spec.name]), spec)
        for spec in DIMENSIONS if spec.name in parts]
    if "fact" in parts:
        tasks.append(lambda: adopt_fact(warehouse, folder.gold(PRIOR_GOLD_TABLES["fact"])))
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()
    previous = read_bookmark(folder.marks())
    if previous is not None:
        advance_bookmark(bookmark_table(warehouse), previous)


def extract_to_bronze(warehouse: Warehouse, source: DataFrame, lower: str | None,
                      upper: str | None) -> str | None:
    """Land ``lower < Date_ID <= upper`` as a new bronze batch; None (and
    nothing written) for an empty one."""
    batch = batch_rows(source, lower, upper)
    if batch.limit(1).count() == 0:
        return None
    return warehouse.land_batch(batch, lower, upper)


def write_silver(warehouse: Warehouse, bronze: DataFrame, global_sort: bool = False,
                 model: StarModel = GAMES_STAR) -> str:
    """Replace the silver dataset with the enriched batch (a new version)."""
    table = silver_table(warehouse)
    version = table.write(silver_layout(model.enrich(bronze), global_sort, model.silver_order))
    path = table.version_path(version)
    warehouse.register(warehouse.silver_schema, "entries", path)
    return path


def _overlap(one: tuple, other: tuple) -> bool:
    """Whether two ranges (lower, upper], None being open, share any value."""
    (lower, upper), (low, high) = one, other
    return (high is None or lower is None or lower < high) and (upper is None or low is None or low < upper)


def _within(inner: tuple, outer: tuple) -> bool:
    return ((outer[0] is None or inner[0] is not None and inner[0] >= outer[0])
            and (outer[1] is None or inner[1] is not None and inner[1] <= outer[1]))


def landed_rows(warehouse: Warehouse) -> DataFrame | None:
    """The source rows of every bronze batch, each once per occurrence.

    Where batches overlap (a replay, a backfill), the newest supplies the
    shared Date_IDs, late rows included. Batches that share none with a newer
    one, usually nearly all, are read as one table."""
    spark = warehouse.spark
    newer, whole, parts = [], [], []
    for lower, upper, path in warehouse.landed_batches():
        shared = [bounds for bounds in newer if _overlap((lower, upper), bounds)]
        newer.append((lower, upper))
        if not shared:
            whole.append(path)
        elif not any(_within((lower, upper), bounds) for bounds in shared):
            rows = spark.read.parquet(path)
            for low, high in shared:
                below = [] if low is None else [batch_rows(rows, None, low)]
                above = [] if high is None else [batch_rows(rows, high, None)]
                rows = reduce(DataFrame.unionByName, below + above)
            parts.append(rows)
    return reduce(DataFrame.unionByName, parts, spark.read.parquet(*whole)) if whole else None


def rebuild_silver(warehouse: Warehouse) -> str | None:
    """Replace silver with the enrichment of every source row ever landed."""
    rows = landed_rows(warehouse)
    return None if rows is None else write_silver(warehouse, rows)


def pending_run(warehouse: Warehouse, lower, upper, advance: bool) -> dict | None:
    """The newest run above ``lower``, which the next call would resume, if it was
    stopped. Runs stopped before a finished one are past."""
    for state in reversed(warehouse.load_run_states()):
        if state["lower"] == lower and state["advance"] == advance and (
                upper is None or state["upper"] == upper):
            return None if state.get("finished") else state
    return None


def run_incremental_load(warehouse: Warehouse, source: DataFrame, *, lower=_OPEN,
                         upper: str | None = None, advance: bool = True,
                         stop_after: str | None = None, fresh: bool = False,
                         bookmark: Callable[[], str | None] | None = None,
                         model: StarModel = GAMES_STAR) -> RunSummary:
    """Load the batch above the bookmark (or ``lower < Date_ID <= upper``
    when given) into bronze, silver, the dimensions and the fact, then
    advance the bookmark to the upper bound (unless ``advance`` is False).

    A stopped run with these bounds is finished with the batch it had landed;
    ``fresh`` reads the source again instead, for rows that arrived since.
    ``bookmark`` reads the current bookmark if it is kept elsewhere (see
    ``continue_run``). ``stop_after`` names a stage after which the run raises
    ``StageStop``, for restart drills."""
    warehouse.ensure_namespaces()
    lo = bookmark_value(warehouse) if lower is _OPEN else lower
    state = None if fresh else pending_run(warehouse, lo, upper, advance)
    if state is None:
        hi = high_watermark(source, model.batch_column, above=lo) if upper is None else upper
        batch = batch_rows(source, lo, hi, model.batch_column)
        if hi is None or batch.limit(1).count() == 0:
            return RunSummary(None, lo, hi, loaded=False)
        state = {"run_id": f"run-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}",
                 "lower": lo, "upper": hi, "advance": advance, "done": {},
                 "started": time.time(), "finished": False}
        warehouse.save_run_state(state["run_id"], state)
    if bookmark is None and advance and lower is _OPEN:
        bookmark = partial(bookmark_value, warehouse)
    return continue_run(warehouse, source, state, stop_after, bookmark, model)


def continue_run(warehouse: Warehouse, source: DataFrame, state: dict, stop_after: str | None = None,
                 bookmark: Callable[[], str | None] | None = None, model: StarModel = GAMES_STAR) -> RunSummary:
    """Carry out the stages of a run that are not done yet.

    With ``bookmark`` the run loads what lies above it, and gives way to a
    faster one: if the bookmark has left the run's lower bound before a stage
    of gold, another run has loaded newer rows, and this one ends without
    writing older values over them. What the other one did not reach still lies
    above the bookmark and is loaded by the next run."""
    spark = warehouse.spark
    run_id, lo, hi, done = state["run_id"], state["lower"], state["upper"], state["done"]

    def finish(stage: str, value) -> None:
        done[stage] = value
        warehouse.save_run_state(run_id, state)
        if stop_after == stage:
            raise StageStop(f"stopped after {stage}")

    def end(loaded: bool) -> RunSummary:
        state["finished"] = True
        warehouse.save_run_state(run_id, state)
        return RunSummary(run_id, lo, hi, loaded=loaded, bronze_path=done["bronze"], versions=dict(done))

    def overtaken() -> bool:
        return bookmark is not None and bookmark() != lo

    if "bronze" not in done:
        finish("bronze", warehouse.land_batch(batch_rows(source, lo, hi, model.batch_column), lo, hi))
    if overtaken():
        return end(loaded=False)
    if "silver" not in done:
        finish("silver", write_silver(warehouse, spark.read.parquet(done["bronze"]), model=model))
    silver = spark.read.parquet(done["silver"])
    pending = [spec for spec in model.dimensions if spec.table not in done]
    if pending:
        # The dimensions are independent: load them as concurrent jobs.
        with ThreadPoolExecutor(max_workers=len(pending)) as pool:
            versions = list(pool.map(lambda spec: load_dimension(warehouse, silver, spec),
                                     pending))
        for spec, version in zip(pending, versions):
            finish(spec.table, version)
    dims = {d.name: dimension_table(warehouse, d).read(done[d.table]) for d in model.dimensions}
    if "fact" not in done:
        if overtaken():
            return end(loaded=False)
        load_fact(warehouse, silver, dims, model.fact)
        finish("fact", True)
    if state["advance"] and "bookmark" not in done:
        current = bookmark_value(warehouse)
        if current is None or hi > current:
            advance_bookmark(bookmark_table(warehouse), hi)
        finish("bookmark", hi)
    return end(loaded=True)


def store_bookmark(warehouse: Warehouse, value: str | None) -> None:
    """Overwrite the stored bookmark with ``value`` (a new version)."""
    bookmark_table(warehouse).write(bookmark_frame(warehouse.spark, value).coalesce(1))


def bookmark_value(warehouse: Warehouse) -> str | None:
    return stored_bookmark(bookmark_table(warehouse))
