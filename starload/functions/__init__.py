"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from starload.functions.columns import (
    best_medal,
    bmi,
    date_ordinal,
    fold_text,
    integer_text_kind,
    medal_choice_key,
    medal_colour,
    truncate_integer_text,
)

__all__ = [
    "best_medal", "bmi", "date_ordinal", "fold_text", "integer_text_kind",
    "medal_choice_key", "medal_colour", "truncate_integer_text",
]
