"""Removal of boilerplate lines that many sites share.

Sites per line are counted with HyperLogLog sketches, which merge by
aggregation and stay small however often a line occurs. Only lines whose
estimate is close to the threshold are counted exactly. A boilerplate line
stays in the document with the smallest id that has it, so no text leaves the
corpus altogether."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import tables
from starload.llm.tables import saved

SKETCH_LG_K = 10
#: Three standard errors of a sketch with 2**SKETCH_LG_K registers.
ESTIMATE_MARGIN = 3 * 1.04 / 2 ** (SKETCH_LG_K / 2)


def _split(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ only in white space at their ends; NULL for blank lines."""
    stripped = F.trim(F.regexp_replace(line, "[\t\r]", " "))
    return F.when(stripped != "", F.xxhash64(stripped))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per distinct line of each document: its site, key and line hash."""
    return (docs.select(F.col("source").alias("site"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
                        F.explode(F.array_distinct(F.transform(_split(F.col("text")), _line_hash))).alias("line"))
            .where("line IS NOT NULL"))


def boilerplate_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """(line, first): hashes of lines on at least ``min_sites`` sites, and the key
    of the document that keeps the line. Documents without a site count for none."""
    lines = _lines(docs)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LG_K))).alias("sites"), F.min("key").alias("first"))
    margin = max(1, round(min_sites * ESTIMATE_MARGIN))
    candidates = saved(spread.where(F.col("sites") >= min_sites - margin), "line-candidates")
    certain = candidates.where(F.col("sites") > min_sites + margin).select("line", "first")
    near = candidates.where(F.col("sites") <= min_sites + margin).select("line", "first")
    counted = (lines.join(near.select("line"), "line", "left_semi").groupBy("line")
               .agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    return saved(certain.union(near.join(counted, "line", "left_semi")), "boilerplate")


def remove_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """``row`` (the columns of ``docs``), ``kept_text`` and ``n_removed`` lines.

    NULL text stays NULL; a document of nothing but boilerplate becomes empty."""
    removed = (_lines(docs).join(boilerplate_lines(docs, min_sites), "line")
               .where(~F.col("key").eqNullSafe(F.col("first")))
               .groupBy("key").agg(F.collect_set("line").alias("removed")))
    removed = saved(removed.select("key.*", "removed").withColumnsRenamed({"doc_id": "key_id", "text_hash": "key_hash"}),
                    "removed-lines")
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(removed, F.col("row.doc_id").eqNullSafe(F.col("key_id"))
                       & (F.xxhash64("row.text") == F.col("key_hash")), "left")
    lines = _split(F.col("row.text"))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("removed", _line_hash(line)), F.lit(False)))
    return joined.select(
        "row", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias("n_removed"))


def without_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text``; ``n_chars`` follows."""
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return remove_boilerplate(docs, min_sites).select(
        *(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines shared by ten or more sites."""
    return remove_boilerplate(tables.read(spark, folder, "documents")).select(
        "row.doc_id", "n_removed", F.col("kept_text").alias("text"))
