"""Bronze to silver: add BMI, rename team to country, keep every row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starload.functions import bmi
from starload.operators.transform import derive_column, rename_columns
from starload.plans.model import (DIMENSIONS, GAMES_FACT, SILVER_COLUMNS, SILVER_RENAMES, SOURCE_COLUMNS,
                                  StarModel)


def silver_rows(bronze: DataFrame) -> DataFrame:
    """The 18 source columns with team renamed country, then BMI. No row is
    dropped, merged or altered; a single projection."""
    enriched = derive_column(bronze.select(*SOURCE_COLUMNS), "BMI", bmi("weight", "height"))
    return rename_columns(enriched, SILVER_RENAMES).select(*SILVER_COLUMNS)


GAMES_STAR = StarModel(GAMES_FACT, DIMENSIONS, silver_rows, silver_order=("Day", "id"))


def silver_layout(silver: DataFrame, global_sort: bool = False,
                  by: tuple[str, ...] = GAMES_STAR.silver_order) -> DataFrame:
    """Order for storage, by default Day then id. ``global_sort`` gives a total
    order (a range shuffle); the default sorts within each output file only,
    which keeps the write shuffle-free since no reader relies on order."""
    if global_sort:
        return silver.orderBy(*by)
    return silver.sortWithinPartitions(*by)


SILVER_SQL = """
SELECT Date_ID, Day, Month, Year, id, name, sex, age, height, weight, team AS country, noc,
       games, season, city, sport, event, medal,
       CASE WHEN height <> 0 THEN weight / ((height / 100) * (height / 100)) END AS BMI
FROM batch
"""
