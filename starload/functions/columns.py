"""Scalar column expressions.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.plans.model import MEDAL_PRIORITY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bmi(weight: Column | str = "weight", height: Column | str = "height") -> Column:
    """weight / ((height/100) * (height/100)) in double precision, in exactly
    that order of operations; NULL when either input is NULL or height is 0."""
    w, h = _col(weight), _col(height)
    metres = h.cast("double") / F.lit(100.0)
    return F.when(h != 0, w.cast("double") / (metres * metres))


def medal_colour(medal: Column | str = "medal") -> Column:
    """'Gold', 'Silver' or 'Bronze' when the text, trimmed and lower-cased,
    is that word; NULL otherwise (so 'NA' and NULL give NULL). One map
    lookup, so the normalised text is computed once per row."""
    colours = F.create_map(*[F.lit(x) for m in MEDAL_PRIORITY for x in (m.lower(), m)])
    return F.try_element_at(colours, F.lower(F.trim(_col(medal))))


def medal_choice_key(medal: Column | str = "medal") -> Column:
    """A struct whose minimum over a group picks the group's medal: exact
    'Gold', then 'Silver', then 'Bronze', then the smallest other non-null
    text, then NULL."""
    m = _col(medal)
    rank = F.when(m.isNull(), F.lit(len(MEDAL_PRIORITY) + 1))
    for position, text in enumerate(MEDAL_PRIORITY):
        rank = rank.when(m == text, F.lit(position))
    rank = rank.otherwise(F.lit(len(MEDAL_PRIORITY)))
    return F.struct(rank.alias("rank"), m.alias("medal"))


def best_medal(medal: Column | str = "medal") -> Column:
    """Aggregate: the medal a group of rows resolves to (see ``medal_choice_key``)."""
    return F.min(medal_choice_key(medal)).getField("medal")


# Plain integer text, and a number with a decimal part that is truncated.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?[0-9]+\.[0-9]+$"


def integer_text_kind(text: Column | str) -> Column:
    """'integer', 'truncated' or 'not_a_number' for a non-null field text."""
    t = _col(text)
    return (F.when(t.rlike(PLAIN_INTEGER), F.lit("integer"))
            .when(t.rlike(DECIMAL_NUMBER), F.lit("truncated"))
            .otherwise(F.lit("not_a_number")))


def truncate_integer_text(text: Column | str, type_name: str = "int") -> Column:
    """Integer value of a field text, truncated toward zero (72.9 -> 72,
    -3.7 -> -3); NULL for text that is not a number or does not fit."""
    t = _col(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)(\.[0-9]+)?$", 1)
    return F.when(t.rlike(PLAIN_INTEGER) | t.rlike(DECIMAL_NUMBER),
                  whole.try_cast(type_name))


def fold_text(text: Column | str) -> Column:
    """Trim, collapse each inner run of white space to one space, lower-case
    (Unicode white space and case rules)."""
    t = _col(text)
    trimmed = F.regexp_replace(t, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def date_ordinal(date_id: Column | str = "Date_ID") -> Column:
    """The ordinal of a 'DT' + five digit Date_ID; NULL if malformed."""
    d = _col(date_id)
    return F.when(d.rlike(r"^DT[0-9]{5}$"), F.substring(d, 3, 5).cast("int"))
