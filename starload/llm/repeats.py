"""Removal of long passages that occur more than once in a corpus.

A passage is any string of ``length`` bytes. Each one is named by an anchor: the
ANCHOR_BYTES of it with the smallest hash. Equal passages have equal anchors, so
only texts around anchors that repeat need a closer look, and all equal
passages meet in the task of their anchor. There the texts are joined into
shards and compared by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import tables
from starload.llm.hashing import range_hashes
from starload.llm.suffixes import shared_prefixes, suffix_array
from starload.llm.tables import saved

ANCHOR_BYTES = 80
SHARD_BYTES = 1 << 20
#: Different surroundings of one anchor above which their passages are counted by hash, over many tasks.
CROWDED_ANCHOR = 1000

SURROUNDINGS = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("anchor", pa.int64()),
                          ("around", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its hash, and the hash, start and size of the stretch
    that holds all passages with that anchor (at its place in the text)."""
    if len(text) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    data = np.frombuffer(text, np.uint8)
    places = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = range_hashes(data, places, places + ANCHOR_BYTES)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)  # the first of equals wins
    window, width = length - ANCHOR_BYTES + 1, 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < window:
        least = np.minimum(least[:width - window], least[window - width:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchor, prepend=-1))
    sizes = np.diff(starts, append=len(anchor)) + length - 1
    return hashes[anchor[starts]], range_hashes(data, starts, starts + sizes), starts, sizes


def _surroundings(docs: DataFrame, length: int) -> DataFrame:
    """One row per anchor of every document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(text.as_py() or b"", length) for text in batch.column(2)]
            counts = [len(rows[0]) for rows in found]
            if sum(counts):
                own = pa.array(np.repeat(np.arange(len(found)), counts))
                hashed, around, starts, sizes = (np.concatenate(part) for part in zip(*found))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(own), batch.column(1).take(own), pa.array(hashed.view(np.int64)),
                    pa.array(around.view(np.int64)), pa.array(starts.astype(np.int32)), pa.array(sizes.astype(np.int32))],
                    schema=SURROUNDINGS)

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")).mapInArrow(
        find, "doc_id long, text_hash long, anchor long, around long, start int, size int")


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marks, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def _compare(stretches: DataFrame, length: int) -> DataFrame:
    """(anchor, around, first, size): parts of the stretches whose passages occur in others too."""
    def shard(rows: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        text = np.frombuffer(b"\xff".join(row[2] for row in rows) + b"\xff", np.uint8)  # 0xff is in no UTF-8 text
        begins = np.cumsum([0, *(len(row[2]) + 1 for row in rows)])
        marks = shared_prefixes(text, suffix_array(text), length)
        for begin in begins[1:]:
            marks[max(0, begin - length):begin] = False  # passages do not run on into the next stretch
        starts, ends = _runs(marks)
        own = np.searchsorted(begins, starts, side="right") - 1
        return pd.DataFrame({"anchor": [rows[i][0] for i in own], "around": [rows[i][1] for i in own],
                             "first": starts - begins[own], "size": ends - starts + length - 1})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None
        for frame in frames:
            for row in frame.itertuples(index=False, name=None):
                if size > SHARD_BYTES and row[0] != held[-1][0]:  # all stretches of an anchor share a shard
                    yield shard(held)
                    held, size = [], 0
                if row[:2] != last:  # rows of equal documents repeat their stretches
                    held.append(row)
                    size += len(row[2])
                    last = row[:2]
        if held:
            yield shard(held)

    return stretches.repartition("anchor").sortWithinPartitions("anchor", "around").mapInPandas(
        compare, "anchor long, around long, first int, size int")


def _count_passages(stretches: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many different surroundings: each passage is a row."""
    passages = stretches.dropDuplicates(["anchor", "around"]).select("anchor", "around", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length("stretch") - length + 1),
        lambda at: F.xxhash64(F.substring("stretch", at, F.lit(length))))).alias("first", "passage"))
    repeated = passages.groupBy("anchor", "passage").agg(F.count("*").alias("n")).where("n > 1")
    return passages.join(repeated, ["anchor", "passage"]).select("anchor", "around", "first", F.lit(length).alias("size"))


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """(text_hash, start, size): parts of texts, in bytes, that passages with another occurrence cover."""
    around = _surroundings(docs, length)
    repeated = saved(around.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("varied"))
                     .where("n > 1").drop("n"), "anchors")
    places = saved(around.join(repeated, "anchor"), "places")
    varied = places.where("varied")
    different = varied.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("text_hash", "doc_id", "start", "size")).alias("at"))
    crowds = different.groupBy("anchor").agg((F.count("*") > CROWDED_ANCHOR).alias("crowded"))
    wanted = different.join(crowds, "anchor").groupBy("at.text_hash", "at.doc_id").agg(
        F.collect_list(F.struct("anchor", "around", "crowded", "at.start", "at.size")).alias("wanted"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), F.col("text").cast("binary").alias("text"))
    stretches = saved(texts.join(wanted, (F.col("hash") == F.col("text_hash")) & F.col("id").eqNullSafe(F.col("doc_id"))).select(
        F.explode(F.transform("wanted", lambda w: F.struct(
            w["anchor"].alias("anchor"), w["around"].alias("around"), w["crowded"].alias("crowded"),
            F.substring("text", w["start"] + 1, w["size"]).alias("stretch")))).alias("s")).select("s.*"), "stretches")
    plain, crowded = (stretches.where(side).select("anchor", "around", "stretch") for side in ("NOT crowded", "crowded"))
    shared = _compare(plain, length).union(_count_passages(crowded, length)).union(  # stretches that occur twice as they are
        different.where("n > 1").select("anchor", "around", F.lit(0), "at.size"))
    partly = varied.select("anchor", "around", "text_hash", "start").join(shared, ["anchor", "around"]).select(
        "text_hash", (F.col("start") + F.col("first")).alias("start"), "size")
    return places.where("NOT varied").select("text_hash", "start", "size").union(partly)


def cut_text(text: bytes, removed: list) -> tuple[bytes, int]:
    """What is left of a text without the removed stretches, and how many runs they form."""
    marks = np.zeros(len(text) + 1, np.int32)
    for stretch in removed:
        marks[stretch["start"]] += 1
        marks[stretch["start"] + stretch["size"]] -= 1
    gone = np.cumsum(marks[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), len(_runs(gone)[0])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``row`` (the columns of ``docs``), ``kept`` (the remaining bytes) and ``n_spans``.

    Every byte goes that lies in a string of ``length`` bytes which starts anywhere
    else too, in the same document or another; both occurrences go. Texts are
    compared as UTF-8; a cut may divide a character. NULL counts as empty."""
    removed = saved(repeated_stretches(docs, length).groupBy("text_hash").agg(
        F.collect_set(F.struct("start", "size")).alias("removed")), "removed-stretches")

    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_text(text, stretches) if stretches is not None else (text, 0)
                             for text, stretches in zip(texts, removed)], columns=["kept", "n_spans"])

    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"))
    return rows.join(removed, F.col("hash") == F.col("text_hash"), "left").select(
        "row", F.pandas_udf(cut, "kept binary, n_spans long")(F.coalesce("row.text", F.lit("")).cast("binary"), "removed").alias("c")).select("row", "c.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 200 bytes leaves of every document."""
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return remove_repeats(tables.read(spark, folder, "documents")).select(
        "row.doc_id", size.alias("n_bytes"), (size - F.length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
