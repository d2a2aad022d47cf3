"""The data model: source columns, the four Type 1 dimensions and the fact.

A dimension is described by a spec (business key, attributes, surrogate key
and how to choose one version per key), and a star by a ``StarModel``, so the
same loader serves any subject; the games model is one configuration of it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# The 18 source columns in source order, with their Spark types.
SOURCE_SCHEMA = (
    ("Date_ID", "string"), ("Day", "int"), ("Month", "int"), ("Year", "int"),
    ("id", "bigint"), ("name", "string"), ("sex", "string"), ("age", "int"),
    ("height", "int"), ("weight", "int"), ("team", "string"), ("noc", "string"),
    ("games", "string"), ("season", "string"), ("city", "string"),
    ("sport", "string"), ("event", "string"), ("medal", "string"),
)
SOURCE_COLUMNS = tuple(name for name, _ in SOURCE_SCHEMA)
INTEGER_COLUMNS = tuple(name for name, kind in SOURCE_SCHEMA if kind in ("int", "bigint"))
STRING_COLUMNS = tuple(name for name, kind in SOURCE_SCHEMA if kind == "string")
SOURCE_DDL = ", ".join(f"{name} {kind}" for name, kind in SOURCE_SCHEMA)

# Silver renames team to country and appends BMI.
SILVER_RENAMES = {"team": "country"}
SILVER_SCHEMA = tuple((SILVER_RENAMES.get(name, name), kind) for name, kind in SOURCE_SCHEMA) + (("BMI", "double"),)
SILVER_COLUMNS = tuple(name for name, _ in SILVER_SCHEMA)

# The bookmark column (the largest Date_ID already extracted).
BOOKMARK_COLUMN = "last_load"
# The column the incremental extract bounds.
BATCH_COLUMN = "Date_ID"


@dataclass(frozen=True)
class DimensionSpec:
    """One Type 1 dimension.

    ``business_key`` is the silver column matched against the stored
    ``stored_key``; ``attributes`` are (silver column, stored column) pairs in
    stored order and are also the tie-break order when several rows of a
    batch carry one key: the row with the largest ``order_by`` wins, ties
    broken by the largest attributes, NULLs lowest.
    """

    name: str
    table: str
    business_key: str
    stored_key: str
    attributes: tuple[tuple[str, str], ...]
    surrogate_key: str
    order_by: str = BATCH_COLUMN
    with_bmi: bool = False
    #: For a dimension that grows with the data: its members lie in buckets of about so
    #: many, and an upsert rewrites only the buckets it touches. None: always whole.
    rows_per_bucket: int | None = None
    #: Names and types of the silver columns that the attributes come from.
    silver_schema: tuple[tuple[str, str], ...] = SILVER_SCHEMA

    @property
    def stored_columns(self) -> tuple[str, ...]:
        derived = ("BMI",) if self.with_bmi else ()
        return (self.stored_key, *(dst for _, dst in self.attributes), *derived,
                self.surrogate_key)


@dataclass(frozen=True)
class FactSpec:
    """The fact: its measures, one surrogate key per dimension, and ``own_keys``, which
    tell rows apart without a dimension (such as a line number).

    Several source rows may share all keys. With ``largest_measures`` the row with the
    largest measures in order is kept, NULLs lowest; otherwise the one measure is a
    medal, and the best is kept. An upsert rewrites the touched values of
    ``partition_column``, so that all rows with equal keys must share one."""

    table: str = "fact_tbl"
    measures: tuple[tuple[str, str], ...] = (("medal", "string"),)
    dimensions: tuple[DimensionSpec, ...] = field(default_factory=tuple)
    own_keys: tuple[tuple[str, str], ...] = ()
    partition_column: str = "dim_date_key"
    largest_measures: bool = False

    @property
    def measure_columns(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.measures)

    @property
    def key_columns(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.own_keys) + tuple(d.surrogate_key for d in self.dimensions)

    @property
    def stored_columns(self) -> tuple[str, ...]:
        # Stored order: measures, then keys (of the games: athlete, date, event, country).
        return (*self.measure_columns, *self.key_columns)

    @property
    def stored_types(self) -> dict[str, str]:
        return {**dict.fromkeys(self.stored_columns, "bigint"), **dict(self.measures), **dict(self.own_keys)}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {kind}" for name, kind in self.stored_types.items())


@dataclass(frozen=True)
class StarModel:
    """All that the incremental loader needs to know of a subject.

    ``batch_column`` is the text column that the bookmark bounds; ``enrich`` turns source
    rows into silver rows, which are stored in the order of ``silver_order``."""

    fact: FactSpec
    dimensions: tuple[DimensionSpec, ...]
    enrich: Callable[[DataFrame], DataFrame]
    silver_order: tuple[str, ...]
    batch_column: str = BATCH_COLUMN


ATHLETE = DimensionSpec(
    name="athlete", table="dim_athlete", business_key="id", stored_key="id",
    attributes=(("name", "name"), ("sex", "sex"), ("age", "age"),
                ("height", "height"), ("weight", "weight")),
    surrogate_key="dim_athlete_key", with_bmi=True, rows_per_bucket=1_000_000)

COUNTRY = DimensionSpec(
    name="country", table="dim_country", business_key="country",
    stored_key="country", attributes=(("noc", "noc"),),
    surrogate_key="dim_country_key")

EVENT = DimensionSpec(
    name="event", table="dim_event", business_key="event", stored_key="event",
    attributes=(("sport", "sport"),), surrogate_key="dim_event_key")

DATE = DimensionSpec(
    name="date", table="dim_date", business_key="Date_ID", stored_key="Date_ID",
    attributes=(("Day", "Day"), ("Month", "Month"), ("Year", "year")),
    surrogate_key="dim_date_key")

# Fact key order follows the stored fact: athlete, date, event, country.
GAMES_FACT = FactSpec(dimensions=(ATHLETE, DATE, EVENT, COUNTRY))
DIMENSIONS = (ATHLETE, COUNTRY, EVENT, DATE)

# Names of the gold tables of an earlier load, per dimension / the fact.
PRIOR_GOLD_TABLES = {
    "athlete": "gold_athletes",
    "country": "gold_teams",
    "event": "gold_events",
    "date": "gold_dates",
    "fact": "gold_results",
}

# Medal texts as stored, in the order in which one grain's medal is chosen;
# any other non-null text comes next (smallest first), NULL last.
MEDAL_PRIORITY = ("Gold", "Silver", "Bronze")
