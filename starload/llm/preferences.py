"""Preference pairs for training: one shared prompt and two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|", "|>\n", "<|end|>\n"


def conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as (role, text).

    Exact repeats of a turn count once. NULL roles and texts become empty."""
    ordered = F.array_sort(F.collect_set(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _escaped(turn: Column) -> Column:
    """The turn without markers in its words: a backslash parts the two signs of each (one more
    if there are some), so that no text can pose as another turn, and all can be read back."""
    def part(text: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")

    return F.struct(part(turn["role"]).alias("role"), part(turn["text"]).alias("text"))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(ROLE_END), turn["text"], F.lit(TURN_END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _trained_spans(turns: Column) -> Column:
    """Where the assistant's words (with their end mark) stand in the rendered turns: the
    characters that count towards the loss. All others are masked."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(_rendered(turn))
        words = state["at"] + F.length(turn["role"]) + len(TURN_START + ROLE_END)
        span = F.array(F.struct(words.cast("int").alias("start"), end.cast("int").alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pair_id``, ``prompt``, ``chosen``, ``rejected`` and the trained spans of both
    completions, from columns ``pair_id``, ``chosen`` and ``rejected`` (arrays of turns).

    The prompt is the longest run of leading turns that both have. Equal
    conversations leave two empty completions; a NULL conversation counts as empty.
    Markers inside a turn are escaped."""
    empty = F.array().cast("array<struct<role:string,text:string>>")
    chosen, rejected = (F.transform(F.coalesce(name, empty), _escaped) for name in ("chosen", "rejected"))
    same = F.zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right))
    shared = F.when(F.array_contains(same, False), F.array_position(same, False) - 1).otherwise(F.size(same)).cast("int")
    split = pairs.select("pair_id", chosen.alias("chosen"), rejected.alias("rejected"), shared.alias("shared"))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("shared") + 1, F.greatest(F.size(name) - F.col("shared"), F.lit(0)))

    return split.select(
        "pair_id", F.col("shared").alias("prompt_turns"), _render(F.slice("chosen", F.lit(1), F.col("shared"))).alias("prompt"),
        _render(rest("chosen")).alias("chosen"), _render(rest("rejected")).alias("rejected"),
        _trained_spans(rest("chosen")).alias("chosen_spans"), _trained_spans(rest("rejected")).alias("rejected_spans"))
