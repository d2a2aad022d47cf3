"""Row-wise transforms: column mapping, type conversion, derived and renamed
columns, bounded filters and NULL splits. All are single projections or
filters that Catalyst fuses into one code-generated stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import truncate_integer_text


def map_columns(df: DataFrame, mapping: list[tuple[str, str, str | None]]) -> DataFrame:
    """One select of ``col(src).alias(dst)``, cast to ``type`` when given."""
    out = []
    for src, dst, kind in mapping:
        c = F.col(src)
        out.append((c.cast(kind) if kind else c).alias(dst))
    return df.select(*out)


def convert_types(df: DataFrame, types: dict[str, str], allow_truncation: bool = True,
                  null_tokens: tuple[str, ...] = ("NA", "")) -> DataFrame:
    """Convert text columns to integer types. A null token gives NULL. With
    truncation a decimal part is dropped toward zero (72.9 -> 72); other
    text gives NULL."""
    out = []
    for name in df.columns:
        if name not in types:
            out.append(F.col(name))
            continue
        c = F.col(name)
        value = (truncate_integer_text(c, types[name]) if allow_truncation
                 else c.try_cast(types[name]))
        out.append(F.when(c.isin(*null_tokens), F.lit(None).cast(types[name]))
                   .otherwise(value).alias(name))
    return df.select(*out)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    return df.withColumns({name: expr})


def rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(renames)


def select_columns(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    return df.select(*columns)


def range_filter(df: DataFrame, column: str, lower: str | None, upper: str | None) -> DataFrame:
    """Rows with ``lower < column <= upper`` compared as strings; a missing
    bound is open. NULL values never qualify. Pushed down to the scan."""
    cond = F.col(column).isNotNull()
    if lower is not None:
        cond = cond & (F.col(column) > F.lit(lower))
    if upper is not None:
        cond = cond & (F.col(column) <= F.lit(upper))
    return df.where(cond)


def null_split(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(rows where ``column`` is present, rows where it is NULL)."""
    return df.where(F.col(column).isNotNull()), df.where(F.col(column).isNull())


def multi_key_sort(df: DataFrame, columns: list[str], ascending: bool = True) -> DataFrame:
    """Global sort (range shuffle), NULLs first as Spark's ascending default."""
    return df.orderBy(*columns, ascending=ascending)
