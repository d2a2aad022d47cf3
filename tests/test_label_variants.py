"""Label folding, checked against a plain Python version of the rule."""

import re

import duckdb

from starload.jobs import reports as jobs


def _fold(text: str) -> str:
    return re.sub(r"\s+", " ", text.strip()).lower()


def test_label_variants_match_python_folding(spark, data_root):
    folder = f"{data_root}/odd"
    expected = {}
    for column in ("name", "team", "event"):
        values = duckdb.sql(
            f"SELECT DISTINCT {column} FROM '{folder}/entry_rows.parquet' "
            f"WHERE {column} IS NOT NULL").fetchall()
        groups = {}
        for (raw,) in values:
            groups.setdefault(_fold(raw), set()).add(raw)
        for folded, raws in groups.items():
            if len(raws) > 1:
                expected[(column, folded)] = sorted(raws)
    got = {(r["column_name"], r["folded"]): list(r["variants"])
           for r in jobs.label_variants(spark, folder).collect()}
    assert got == expected


def test_folding_handles_unicode_space_and_case(spark):
    # Made-up labels for the test: one NBSP, one tab, mixed case.
    rows = [("N\u00f6rd\u00a0Land",), ("n\u00f6rd land",), (" N\u00d6RD\tLAND ",), ("Other",)]
    df = spark.createDataFrame(rows, "team string").selectExpr(
        "team AS name", "team", "team AS event")
    from starload.plans.quality import label_variants
    out = {r["column_name"]: list(r["variants"]) for r in label_variants(df).collect()}
    assert out["team"] == sorted(["N\u00f6rd\u00a0Land", "n\u00f6rd land", " N\u00d6RD\tLAND "])
