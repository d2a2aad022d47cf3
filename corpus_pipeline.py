"""From raw documents to packed training sequences, in five filtering and packing stages.

Each stage takes (spark, docs, folder) and works on what its predecessor kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starload.llm import contamination, lines, packing, quality, simhash, tables
from starload.llm.tables import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return lines.without_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return contamination.without_leaks(docs, tables.read(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.piece_digests(packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line deduplication", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the documents table, each stage's result written and read again."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
