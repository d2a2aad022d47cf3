"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("entry_rows", "entry_files", "load_marks", "gold_athletes", "gold_teams",
          "gold_events", "gold_dates", "gold_results",
          "lineitem", "orders", "customer", "part", "supplier")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.10g}")
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    folder = folder[len("file:"):] if folder.startswith("file:") else folder
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(spark_rows, duck_rows, tolerance=1e-9):
    a = sorted(spark_rows, key=sort_key)
    b = sorted(duck_rows, key=sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=tolerance, abs_tol=tolerance), (x, y)
            else:
                assert u == v, (x, y)
