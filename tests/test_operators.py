"""Small operators on invented rows."""

from starload.operators.aggregates import (count_by_group, count_distinct_by_group,
                                           distinct_members, max_surrogate_key, top_k)
from starload.operators.joins import existing_members, fits_broadcast, key_lookup, new_members
from starload.operators.transform import (convert_types, map_columns, null_split,
                                          range_filter)
from starload.sources.tables import sql_on_files


def test_map_and_convert(spark):
    df = spark.createDataFrame([("7", "72.9", "x"), ("NA", "-3.7", "y"), ("1", "abc", None)],
                               "a string, b string, c string")
    mapped = map_columns(df, [("a", "id", None), ("b", "weight", None), ("c", "name", None)])
    typed = convert_types(mapped, {"id": "bigint", "weight": "int"})
    assert [tuple(r) for r in typed.collect()] == [(7, 72, "x"), (None, -3, "y"), (1, None, None)]
    assert dict(typed.dtypes) == {"id": "bigint", "weight": "int", "name": "string"}


def test_range_filter_and_null_split(spark):
    df = spark.createDataFrame([("DT00001",), ("DT00002",), ("DT00003",), (None,)], "d string")
    assert [r.d for r in range_filter(df, "d", "DT00001", "DT00002").collect()] == ["DT00002"]
    assert range_filter(df, "d", None, None).count() == 3
    present, missing = null_split(df, "d")
    assert (present.count(), missing.count()) == (3, 1)


def test_lookups_and_members(spark):
    dim = spark.createDataFrame([("A", 5), ("A", 3), ("B", 9), (None, 1)], "k string, sk bigint")
    src = spark.createDataFrame([("A",), ("C",), (None,)], "k string")
    assert {r.k: r.sk for r in key_lookup(dim, "k", "sk").collect()} == {"A": 3, "B": 9}
    assert [r.k for r in existing_members(src, dim, "k", "sk").collect()] == ["A"]
    assert [r.k for r in new_members(src, dim, "k").collect()] == ["C"]
    assert spark.range(1).select(max_surrogate_key(dim, "sk")).first()[0] == 9
    empty = dim.limit(0)
    assert spark.range(1).select(max_surrogate_key(empty, "sk")).first()[0] == 0


def test_only_small_tables_are_broadcast(spark):
    lookup = spark.createDataFrame([], "k bigint, sk bigint")
    assert fits_broadcast(lookup, 100_000) and not fits_broadcast(lookup, 1_000_000)


def test_group_counts_and_top_k(spark):
    df = spark.createDataFrame([("x", "a"), ("x", "a"), ("x", None), ("y", "b"), (None, "c")],
                               "g string, v string")
    assert {r.g: r.n for r in count_by_group(df, "g", "v", "n").collect()} == {
        "x": 2, "y": 1, None: 1}
    assert {r.g: r.n for r in count_distinct_by_group(df, "g", "v", "n").collect()} == {
        "x": 1, "y": 1, None: 1}
    counts = count_by_group(df, "g", "v", "n")
    assert [r.g for r in top_k(counts, "n", 2, "g").collect()] == ["x", "y"]
    assert distinct_members(df, ["g", "v"]).count() == 4


def test_sql_on_files(spark, work_dir):
    spark.createDataFrame([(1,), (2,)], "x int").write.parquet(f"{work_dir}/t")
    out = sql_on_files(spark, f"SELECT sum(x) AS s FROM parquet.`{work_dir}/t`")
    assert out.first().s == 3
