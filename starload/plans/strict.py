"""Loads that refuse a batch with conflicting rows instead of resolving them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.pipeline import bookmark_value, continue_run, run_incremental_load
from starload.sources.storage import StageStop, Warehouse

#: Business key of each dimension and the attributes of which a batch may hold one version.
VERSIONED = {
    "athlete": ("id", ("name", "sex", "age", "height", "weight")),
    "country": ("team", ("noc",)),
    "event": ("event", ("sport",)),
    "date": ("Date_ID", ("Day", "Month", "Year")),
}
GRAIN = ("id", "Date_ID", "event", "team")
CONFLICT_DDL = "target string, id bigint, Date_ID string, event string, country string, versions bigint"


def batch_conflicts(batch: DataFrame) -> DataFrame:
    """One row per business key with several versions of its attributes, and per
    fact grain with several rows; ``versions`` counts them."""
    def conflicts(target: str, keys: tuple[str, ...], versions: DataFrame) -> DataFrame:
        shown = [(F.col(k) if k in keys else F.lit(None).cast(batch.schema[k].dataType)).alias("country" if k == "team" else k)
                 for k in GRAIN]
        return versions.where("versions > 1").select(F.lit(target).alias("target"), *shown, "versions")

    found = [conflicts(target, (key,), batch.where(F.col(key).isNotNull()).groupBy(key)
                       .agg(F.count_distinct(F.struct(*attributes)).alias("versions")))
             for target, (key, attributes) in VERSIONED.items()]
    found.append(conflicts("fact", GRAIN, batch.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("versions"))))
    return reduce(DataFrame.unionByName, found)


def strict_incremental_load(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Load the batch above the bookmark if it has no conflict. Otherwise leave
    gold and the bookmark as they are. Returns the conflicts, as stored under
    ``control/conflicts``.

    The landed batch is checked, and the load goes on with it, so rows that reach
    the source in between wait for the next run."""
    found = warehouse.table("control/conflicts", CONFLICT_DDL)
    bookmark = partial(bookmark_value, warehouse)
    try:
        run_incremental_load(warehouse, source, stop_after="bronze", fresh=True)
    except StageStop:
        run = warehouse.load_run_states()[-1]
        conflicts = found.read(found.write(batch_conflicts(warehouse.spark.read.parquet(run["done"]["bronze"]))))
        if conflicts.isEmpty():
            continue_run(warehouse, source, run, bookmark=bookmark)
        else:
            warehouse.save_run_state(run["run_id"], run | {"finished": True})
        return conflicts
    return found.read(found.write(batch_conflicts(source.limit(0))))


_VERSIONS_SQL = """
SELECT '{target}' AS target, {id} AS id, {day} AS Date_ID, {event} AS event, {team} AS country, count(*) AS versions
FROM (SELECT DISTINCT {key}, {attributes} FROM batch WHERE {key} IS NOT NULL) GROUP BY {key} HAVING count(*) > 1
UNION ALL"""


def _versions_sql(target: str) -> str:
    key, attributes = VERSIONED[target]
    shown = {name: column if column == key else "NULL" for name, column in
             (("id", "id"), ("day", "Date_ID"), ("event", "event"), ("team", "team"))}
    return _VERSIONS_SQL.format(target=target, key=key, attributes=", ".join(attributes), **shown)


BATCH_CONFLICTS_SQL = f"""
WITH mark AS (SELECT max(last_load) AS m FROM load_marks),
batch AS (SELECT e.* FROM entry_rows e, mark WHERE e.Date_ID IS NOT NULL AND (m IS NULL OR e.Date_ID > m))
{"".join(map(_versions_sql, VERSIONED))}
SELECT 'fact', id, Date_ID, event, team, count(*) FROM batch GROUP BY id, Date_ID, event, team HAVING count(*) > 1
"""
