"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits; documents are linked when theirs differ in at most
``max_bits`` (0 to 2). Fingerprints are embedded as the bit counts of 32
segments of two bits. The Manhattan distance of two embeddings never exceeds
the number of differing bits, so only pairs close in the embedding are
compared. The embedding's coordinates form ``max_bits + 2`` blocks; close
embeddings agree entirely in two of them at least, and each pair of blocks
gives a grid whose cells bring close embeddings together."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starload.llm import tables
from starload.llm.components import connected_components
from starload.llm.tables import saved

HASH_SEED = 42
EVEN_BITS = 0x5555555555555555
#: Fingerprints in a cell above which they are linked through shared neighbours instead of in pairs.
CROWDED_CELL = 64


def fingerprint_text(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash; a bit is 1 if set in over half the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    ones = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0).sum(axis=0, dtype=np.int64)  # no byte overflows
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(text, shingle_words) for text in texts], dtype="int64")

    return of_texts.asNondeterministic()(text.cast("binary"))


def segment_counts(value: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each in unary (0, 1, 3), so that the
    Manhattan distance of two embeddings is the number of bits in which they differ."""
    even, odd = value.bitwiseAND(F.lit(EVEN_BITS)), F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(EVEN_BITS))
    return even.bitwiseOR(odd).bitwiseOR(F.shiftleft(even.bitwiseAND(odd), 1))


def grid_masks(max_bits: int) -> list[int]:
    """For each pair of blocks, the bits of the embedding that name a cell, as signed longs."""
    edges = [round(32 * i / (max_bits + 2)) * 2 for i in range(max_bits + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = [left | right for left, right in combinations(blocks, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def differing_bits(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect exactly the distinct values of column
    ``fingerprint`` that lie within ``max_bits`` of one another, directly or in a chain."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    embedded = F.col("embedded")
    cells = F.array(*(F.struct(F.lit(i).alias("grid"), embedded.bitwiseAND(F.lit(mask)).alias("cell"))
                      for i, mask in enumerate(grid_masks(max_bits))))
    members = (fingerprints.select("fingerprint").withColumn("embedded", segment_counts(F.col("fingerprint")))
               .select("fingerprint", "embedded", F.explode(cells).alias("at")).select("fingerprint", "embedded", "at.*"))
    sizes = members.groupBy("grid", "cell").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(members.join(sizes, ["grid", "cell"]), "cells")
    left, right = (shared.where(F.col("size") <= CROWDED_CELL).alias(side) for side in ("l", "r"))
    pairs = left.join(right, [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("grid", "cell")] + [
        F.col("l.fingerprint") < F.col("r.fingerprint"),
        differing_bits(F.col("l.embedded"), F.col("r.embedded")) <= max_bits,
        differing_bits(F.col("l.fingerprint"), F.col("r.fingerprint")) <= max_bits,
    ]).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))
    return pairs.union(_links_through_neighbours(
        shared.where(F.col("size") > CROWDED_CELL).select("fingerprint").distinct(), max_bits))


def _links_through_neighbours(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """The same links for crowded cells, in linear space: two values differ in at
    most two bits exactly if some value differs from each in at most one."""
    if max_bits == 0:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    flips = [0, *(1 << i for i in range(63)), -(1 << 63)]
    value = F.col("fingerprint")
    near = fingerprints.select(value, F.explode(F.array(*(value.bitwiseXOR(F.lit(flip)) for flip in flips))).alias("near"))
    if max_bits == 1:  # only neighbours that are fingerprints themselves
        return near.join(fingerprints.select(value.alias("near")), "near").select(value.alias("a"), F.col("near").alias("b"))
    shared = near.groupBy("near").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return near.join(shared, "near").select(value.alias("a"), "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint, root, component_id) for every row of ``docs``.

    component_id is the smallest document id that links of at most ``max_bits``
    differing bits reach; root, one of the component's fingerprints, names it
    even where no document has an id. Texts without words (NULL, empty, blank)
    have fingerprint zero and are linked like any other. NULL ids are never the
    smallest unless a whole component has no other."""
    prints = saved(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                               fingerprint(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = connected_components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(nodes, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = saved(rooted.join(components, "root").select("fingerprint", "root", "component_id"), "labels")
    return prints.join(labels, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest
    doc_id stays (of equal ids, one row)."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = saved(groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
                 .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash")), "kept")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key_id"), F.xxhash64("text").alias("key_hash"))
    return (rows.join(kept, F.col("key_id").eqNullSafe(F.col("first_id")) & (F.col("key_hash") == F.col("first_hash")), "left_semi")
            .dropDuplicates(["key_id", "key_hash"]).select("row.*"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, from shingles of
    three words and links of at most two differing bits."""
    groups = near_duplicate_groups(tables.read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
