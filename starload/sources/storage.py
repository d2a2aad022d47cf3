"""Gold storage on plain Parquet folders, safe to rerun and to restart.

* ``VersionedTable``: each write lands in a new numbered folder
  (``v00000001``, ...); the current version is the highest one holding the
  ``_SUCCESS`` marker Spark's committer writes. A crashed write is never
  visible, a reader never sees a half-replaced table, and nothing a plan is
  reading is overwritten. Existence is decided from storage, not from the
  session catalog.
* ``PartitionedTable``: a table partitioned by a column (the fact by its
  date key), copy-on-write per partition: an upsert writes new copies of
  only the partitions it touches, in a new committed version folder.
* ``Warehouse``: the folder layout of one star (bronze, silver, gold,
  control) plus catalog registration of its tables.
"""

from __future__ import annotations

import json
import re
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources import fs

_VERSION = re.compile(r"^v(\d{8})$")
SUCCESS = "_SUCCESS"
# The folder name under which Spark writes the partition of NULL.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema_ddl: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema_ddl = schema_ddl

    def _versions(self, committed_only: bool) -> list[int]:
        names = (fs.glob_parents(self.spark, f"{self.path}/v*/{SUCCESS}") if committed_only
                 else fs.list_children(self.spark, self.path))
        return sorted(int(m.group(1)) for m in map(_VERSION.match, names) if m)

    def committed_versions(self) -> list[int]:
        return self._versions(committed_only=True)

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def current_version(self) -> int | None:
        committed = self._versions(committed_only=True)
        return committed[-1] if committed else None

    def current_path(self) -> str | None:
        v = self.current_version()
        return None if v is None else self.version_path(v)

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        reader = self.spark.read
        if self.schema_ddl:
            reader = reader.schema(self.schema_ddl)
        return reader.parquet(self.version_path(v))

    def read_or_empty(self) -> DataFrame:
        """The current version, or a typed empty relation if none exists."""
        if self.exists():
            return self.read()
        if not self.schema_ddl:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.createDataFrame([], self.schema_ddl)

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number. The number
        is above every folder present, committed or not, so an abandoned
        attempt is never overwritten."""
        existing = self._versions(committed_only=False)
        version = (existing[-1] if existing else 0) + 1
        df.write.mode("errorifexists").parquet(self.version_path(version))
        return version


class PartitionedTable:
    """A table partitioned by one column, stored copy-on-write per
    partition: every write lands in a new folder ``version=N`` holding only
    the partitions it rewrites (committed by ``_SUCCESS``), and a partition's
    current content is its copy in the highest committed version holding
    it. Nothing is overwritten or deleted, a crashed write is never visible,
    and readers open exactly the current partition folders by path.

    A version that replaces the whole table is named under ``_replacing/``:
    once it is committed, older versions no longer count."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str,
                 schema_ddl: str, column_order: tuple[str, ...]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_column = partition_column
        self.schema_ddl = schema_ddl
        self.column_order = column_order

    def _committed(self) -> list[int]:
        names = fs.glob_parents(self.spark, f"{self.path}/version=*/{SUCCESS}")
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))

    def _all_versions(self) -> list[int]:
        names = fs.list_children(self.spark, self.path)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))

    def current_version(self) -> int | None:
        return max(self._committed(), default=None)

    def current_folders(self, as_of: int | None = None) -> dict[str, str]:
        """partition folder name (``col=value``) -> path of its current copy, or
        of the copy that was current after version ``as_of``."""
        committed = {v for v in self._committed() if as_of is None or v <= as_of}
        replacing = {int(name) for name in fs.list_children(self.spark, f"{self.path}/_replacing")}
        oldest = max(committed & replacing, default=0)
        current: dict[str, tuple[int, str]] = {}
        for folder in fs.glob_paths(self.spark, f"{self.path}/version=*/{self.partition_column}=*"):
            version_dir, name = folder.rstrip("/").rsplit("/", 2)[-2:]
            version = int(version_dir.split("=", 1)[1])
            if version in committed and version >= current.get(name, (oldest, ""))[0]:
                current[name] = (version, folder)
        return {name: path for name, (_, path) in current.items()}

    def exists(self) -> bool:
        return bool(self._committed())

    def folder_name(self, value) -> str:
        text = NULL_FOLDER if value is None else str(value)
        return f"{self.partition_column}={text}"

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema_ddl).select(*self.column_order)
        return (self.spark.read.schema(f"{self.schema_ddl}, version int")
                .option("basePath", self.path).parquet(*paths).select(*self.column_order))

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._read_paths(sorted(self.current_folders(as_of).values()))

    def read_or_empty(self) -> DataFrame:
        return self.read()

    def written_folders(self, version: int) -> dict[str, str]:
        """partition folder name -> path of the partitions that a version wrote."""
        folders = fs.glob_paths(self.spark, f"{self.path}/version={version}/{self.partition_column}=*")
        return {folder.rsplit("/", 1)[1]: folder for folder in folders}

    def read_partitions(self, values: list) -> DataFrame:
        """Only the current copies of the partitions holding ``values``."""
        current = self.current_folders()
        wanted = {self.folder_name(v) for v in values}
        return self._read_paths(sorted(p for n, p in current.items() if n in wanted))

    def write_partitions(self, df: DataFrame, replace_all: bool = False) -> int:
        """Write the partitions ``df`` holds as new current copies, in one
        version: readers see all of them or, before the commit, none. With
        ``replace_all`` partitions that ``df`` lacks end with the commit.

        The rebalance hint sizes the files: small partitions get one each,
        and a large one is split over several tasks. Returns the version."""
        existing = self._all_versions()
        version = (existing[-1] if existing else 0) + 1
        if replace_all:
            fs.write_text(self.spark, f"{self.path}/_replacing/{version}", "")
        (df.select(*self.column_order).hint("rebalance", F.col(self.partition_column))
         .write.mode("errorifexists").partitionBy(self.partition_column)
         .parquet(f"{self.path}/version={version}"))
        return version


class StageStop(RuntimeError):
    """Raised to stop a load after a chosen stage (restart drills)."""


class Warehouse:
    """Folder layout of one star under ``root``::

        bronze/batch=N/from=<lower>/to=<upper>  one folder per extracted batch
        silver/vNNNNNNNN                      the enriched current batch
        gold/<table>/vNNNNNNNN                dimensions
        gold/fact_tbl/version=N/<key>=<value>/  the fact, copy-on-write per day
        control/bookmark/vNNNNNNNN            the bookmark (one row)
        control/runs/<run id>.json            bounds and progress of a run
    """

    def __init__(self, spark: SparkSession, root: str, silver_schema: str = "silver",
                 gold_schema: str = "gold"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.silver_schema = silver_schema
        self.gold_schema = gold_schema

    def table(self, relative: str, schema_ddl: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{relative}", schema_ddl)

    def land_batch(self, batch: DataFrame, lower: str | None, upper: str | None) -> str:
        """Write the rows of ``lower < Date_ID <= upper`` as the next bronze
        batch and return its folder, whose name holds the bounds."""
        taken = [int(name.split("=")[1]) for name in fs.list_children(self.spark, f"{self.root}/bronze")]
        bounds = [quote(bound or "", safe="") for bound in (lower, upper)]
        path = f"{self.root}/bronze/batch={max(taken, default=0) + 1:08d}/from={bounds[0]}/to={bounds[1]}"
        batch.write.mode("errorifexists").parquet(path)
        return path

    def landed_batches(self) -> list[tuple[str | None, str | None, str]]:
        """(lower, upper, folder) of every complete bronze batch, newest first."""
        batches = []
        for marker in fs.glob_paths(self.spark, f"{self.root}/bronze/batch=*/from=*/to=*/{SUCCESS}"):
            folder = marker.rsplit("/", 1)[0]
            lower, upper = (unquote(part.split("=", 1)[1]) or None for part in folder.rsplit("/", 2)[1:])
            batches.append((lower, upper, folder))
        return sorted(batches, key=lambda batch: batch[2], reverse=True)

    def run_state_path(self, run_id: str) -> str:
        return f"{self.root}/control/runs/{run_id}.json"

    def save_run_state(self, run_id: str, state: dict) -> None:
        fs.write_text(self.spark, self.run_state_path(run_id), json.dumps(state, sort_keys=True))

    def load_run_states(self) -> list[dict]:
        states = []
        for name in fs.list_children(self.spark, f"{self.root}/control/runs"):
            if name.endswith(".json"):
                text = fs.read_text(self.spark, f"{self.root}/control/runs/{name}")
                if text:
                    states.append(json.loads(text))
        return sorted(states, key=lambda s: s.get("started", 0))

    def ensure_namespaces(self) -> None:
        """Create the silver and gold namespaces if missing."""
        for name in (self.silver_schema, self.gold_schema):
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` "
                           f"LOCATION '{self.root}/{name}'")

    def register_partitioned(self, namespace: str, name: str, table: "PartitionedTable",
                             version: int | None = None) -> None:
        """Expose a copy-on-write table as catalog table ``namespace.name``, in which
        every partition has a location of its own.

        With ``version`` only the partitions that it wrote are pointed to their new
        copies; the others are neither listed nor changed. Without it, or if the
        catalog lacks the table, the table is registered anew. A convenience
        for SQL users: the loads read the table from storage."""
        full = f"`{namespace}`.`{name}`"
        column = table.partition_column
        known = version is not None and self.spark.catalog.tableExists(f"{namespace}.{name}")
        folders = table.written_folders(version) if known else table.current_folders()
        if not known:
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")  # external: its files stay
            kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.read_partitions([]).schema)
            self.spark.sql(f"CREATE TABLE {full} ({kinds}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{table.path}'")
        held = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {full}").collect()} if known else set()
        added = []
        for folder, path in folders.items():
            value = folder.split("=", 1)[1]
            partition = f"PARTITION (`{column}` = {'NULL' if value == NULL_FOLDER else value})"
            if folder in held:
                self.spark.sql(f"ALTER TABLE {full} {partition} SET LOCATION '{path}'")
            else:
                added.append(f"{partition} LOCATION '{path}'")
        if added:
            self.spark.sql(f"ALTER TABLE {full} ADD {' '.join(added)}")

    def register(self, namespace: str, table: str, path: str,
                 partition_column: str | None = None) -> None:
        """Point catalog table ``namespace.table`` at ``path``. A convenience
        for SQL users only: the loads find their tables from storage."""
        name = f"`{namespace}`.`{table}`"
        if self.spark.catalog.tableExists(f"{namespace}.{table}"):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        else:
            # Partition columns of an existing folder are inferred from it.
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        if partition_column:
            self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
