"""Benchmark passages in training documents, found with spaced seeds.

Windows of up to ``SPAN`` words are hashed under several fixed masks, each of
which ignores some positions, so a passage is still hit after some of its words
were replaced. A text of ``SPAN`` words or fewer has masks of its own length.
Test hashes and document hashes are joined, and around each hit the aligned
words are compared."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import tables
from starload.llm.hashing import mix, range_hashes
from starload.llm.tables import saved

SPAN = 12
#: Positions marked 1 are hashed. In any passage of 13 words or more of which up to a fifth
#: were replaced, one of these masks fits somewhere without touching a replaced word.
MASKS = ["11101111", "11110010011", "1111100101", "110100001111", "1100101111", "11100110101"]
FILTER_BITS = 26
#: Words kept on either side of the hits of a document for the comparison.
CONTEXT_WORDS = 64
CHUNK_CHARACTERS = 1 << 20

_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(0x80, 0x100)]] = True
_FACTORS = mix(np.arange(1, SPAN + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each lower-cased run of letters and digits."""
    return words_of_texts([text])[0]


def words_of_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all texts in a row, and how many words end before each text."""
    encoded = [(text or "").lower().encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    inside = _WORD_BYTES[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    return range_hashes(data, edges[::2], edges[1::2]), np.searchsorted(edges[::2], text_starts)


def masks_of_length(n_words: int) -> list[str]:
    """The masks for a text of so many words. Up to SPAN words they are as long as
    the text, and one of them stays whole after any fifth of its words was replaced."""
    if n_words > SPAN:
        return MASKS
    replaced = n_words // 5
    classes = 2 * replaced + 1
    return ["".join("01"[i % classes in kept] for i in range(n_words))
            for kept in combinations(range(classes), replaced + 1)] if n_words else []


def seed_hashes(words: np.ndarray, masks: list[str]) -> np.ndarray:
    """Hashes by mask and window start. Windows that run past the last word are included."""
    padded = np.concatenate((words, np.zeros(SPAN - 1, np.uint64)))
    seeds = np.zeros((len(masks), len(words)), np.uint64)
    for i in range(SPAN):
        part = padded[i:i + len(words)] * _FACTORS[i]
        for row, mask in zip(seeds, masks):
            if mask[i:i + 1] == "1":
                row += part
    return seeds + mix(np.array([int("1" + mask, 2) for mask in masks], np.uint64))[:, None]


def _probes(hashes: np.ndarray) -> list[np.ndarray]:
    """Three positions in the filter for each hash."""
    return [(hashes >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1) for shift in (38, 24, 10)]


def _item_seeds(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = word_hashes(text)
        masks = masks_of_length(len(words))
        starts = np.arange(len(words), dtype=np.int32)
        mask, start = np.nonzero(starts + np.array([len(mask) for mask in masks], np.int64)[:, None] <= len(words))
        rows.append((words.view(np.int64), seed_hashes(words, masks)[mask, start].view(np.int64), starts[start]))
    return pd.DataFrame(rows, columns=["words", "seeds", "starts"])


def _filter_bits(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the test hashes. Its size is fixed: 2**FILTER_BITS bits."""
    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(np.concatenate(_probes(batch.column(0).to_numpy().view(np.uint64))))
            yield pa.RecordBatch.from_arrays([pa.array((found >> np.uint64(5)).astype(np.int32)), pa.array(
                (np.uint64(1) << (found & np.uint64(31))).astype(np.int64))], ["word", "bits"])

    packed = (seeds.select("seed").mapInArrow(positions, "word int, bits long")
              .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    words = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    words[packed["word"].to_numpy()] = packed["bits"].to_numpy().astype(np.uint32)
    return words


def _chunks(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in groups of about CHUNK_CHARACTERS, so that memory stays bounded."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text)
        held += len(text or "")
        if held > CHUNK_CHARACTERS:
            yield chunk
            chunk, held = [], 0
    yield chunk


def _known_seeds(seeds: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, hashes and mask numbers of the seeds that pass the filter, by start."""
    flat, at = seeds.ravel(), slice(None)
    for probe in range(3):
        bits = _probes(flat[at])[probe] if probe else _probes(flat)[0]
        passed = np.flatnonzero((known[bits >> np.uint64(5)] >> (bits & np.uint64(31)).astype(np.uint32)) & np.uint32(1))
        at = at[passed] if probe else passed
    starts = at % max(1, seeds.shape[1])
    order = np.argsort(starts, kind="stable")
    return starts[order], flat[at][order], (at // max(1, seeds.shape[1]))[order]


def _regions_of_texts(words: np.ndarray, edges: np.ndarray, hits: tuple[np.ndarray, np.ndarray, np.ndarray],
                      masks: list[str]) -> list[list[dict]]:
    """For each text its stretches of words with hits, contexts included."""
    starts, seeds, mask = hits
    found: list[list[dict]] = [[] for _ in edges[1:]]
    text_of = np.searchsorted(edges, starts, side="right") - 1
    ends = starts + np.array([len(mask) for mask in masks])[mask]
    whole = ends <= edges[1:][np.minimum(text_of, len(found) - 1)]  # not windows that run into the next text
    exact = np.array(["0" not in mask for mask in masks])[mask]
    if exact.any():  # a mask without gaps finds whole texts, of which the first copy is enough
        copies = pd.DataFrame({"text": text_of, "seed": seeds}).duplicated().to_numpy()
        whole &= ~(exact & copies)
    starts, seeds, text_of = starts[whole], seeds[whole], text_of[whole]
    if len(starts):
        breaks = np.flatnonzero((np.diff(starts) > 2 * CONTEXT_WORDS) | (np.diff(text_of) > 0)) + 1
        for members in np.split(np.arange(len(starts)), breaks):
            low, high = edges[text_of[members[0]]], edges[text_of[members[0]] + 1]
            first = max(low, starts[members[0]] - CONTEXT_WORDS)
            end = min(high, starts[members[-1]] + SPAN + CONTEXT_WORDS)
            found[text_of[members[0]]].append({
                "first": int(first - low), "words": words[first:end].view(np.int64), "seeds": seeds[members].view(np.int64),
                "starts": (starts[members] - low).astype(np.int32)})
    return found


def _document_hits(docs: DataFrame, test_filter: np.ndarray, masks: list[str]) -> DataFrame:
    """Regions of documents whose seed hashes pass the filter."""
    shared = docs.sparkSession.sparkContext.broadcast(test_filter)

    def find(texts: pd.Series) -> pd.Series:
        found = []
        for chunk in _chunks(texts):
            words, edges = words_of_texts(chunk)
            found += _regions_of_texts(words, edges, _known_seeds(seed_hashes(words, masks), shared.value), masks)
        return pd.Series(found)

    region = "first int, words array<long>, seeds array<long>, starts array<int>"
    find = F.pandas_udf(find, f"array<struct<{region.replace(' ', ':').replace(',:', ', ')}>>").asNondeterministic()
    regions = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), find("text").alias("regions")).where(F.size("regions") > 0)
    return regions.select("doc_id", "text_hash", F.explode("regions").alias("region")).select("doc_id", "text_hash", "region.*")


def best_overlap(same: np.ndarray, min_share: float) -> tuple[int, int]:
    """Start and length of the longest stretch in which at least ``min_share`` of the words agree."""
    level = np.concatenate(([0.0], np.cumsum(same - min_share))) + 1e-9 * np.arange(len(same) + 1)
    lowest = np.minimum.accumulate(level)
    best = (0, 0)
    for end in range(len(same), 0, -1):
        if end <= best[1]:
            break
        start = int(np.searchsorted(-lowest, -level[end]))  # first point no higher than the end
        if end - start > best[1]:
            best = (start, end - start)
    return best


def find_passages(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_share: float = 0.8) -> DataFrame:
    """(doc_id, text_hash, item_id, first_word, n_words): documents that hold a
    stretch of a benchmark text of ``min_words`` words or more (a shorter text:
    all of it) with at least ``min_share`` of them equal and in place.

    NULL and empty texts hold nothing."""
    item_seeds = F.pandas_udf(_item_seeds, "words array<long>, seeds array<long>, starts array<int>")
    items = saved(benchmark.select("item_id", item_seeds("text").alias("i")).select("item_id", "i.*"), "benchmark")
    tests = items.select("item_id", F.explode(F.arrays_zip("seeds", "starts")).alias("s")).select(
        "item_id", F.col("s.seeds").alias("seed"), F.col("s.starts").alias("at"))
    n_words = F.size("words")
    short = items.where(n_words.between(1, SPAN)).select(n_words).distinct().collect()
    masks = MASKS + [mask for length, in sorted(short) for mask in masks_of_length(length)]
    hits = saved(_document_hits(docs, _filter_bits(tests), masks), "hits").withColumn(
        "region", F.struct("doc_id", "text_hash", "first"))
    aligned = (hits.select("region", F.explode(F.arrays_zip("seeds", "starts")).alias("s"))
               .select("region", F.col("s.seeds").alias("seed"), F.col("s.starts").alias("start"))
               .join(tests, "seed").select("region", "item_id", (F.col("start") - F.col("at")).alias("shift")).distinct())

    @F.pandas_udf("struct<first_word:int,n_words:int>")
    def overlap(words: pd.Series, first: pd.Series, item: pd.Series, shift: pd.Series) -> pd.DataFrame:
        rows = []
        for document, begin, test, moved in zip(words, first, item, shift):
            low, high = max(begin, moved), min(begin + len(document), moved + len(test))
            start, length = best_overlap(document[low - begin:high - begin] == test[low - moved:high - moved], min_share)
            rows.append((low + start, length if length >= min(min_words, len(test)) else 0))
        return pd.DataFrame(rows, columns=["first_word", "n_words"])

    compared = (aligned.join(hits.select("region", "words"), "region").join(items.select("item_id", F.col("words").alias("test")), "item_id")
                .select("region.doc_id", "region.text_hash", "item_id", overlap("words", "region.first", "test", "shift").alias("o"))
                .where("o.n_words > 0"))
    return compared.groupBy("doc_id", "text_hash", "item_id").agg(F.max_by("o", F.struct("o.n_words", -F.col("o.first_word"))).alias("o")).select(
        "doc_id", "text_hash", "item_id", "o.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_item_words: int = 8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Benchmark texts of fewer than ``min_item_words`` words, such as one-word
    answers, are left out: clean documents hold them too."""
    n_words = F.pandas_udf(lambda texts: texts.map(lambda text: len(word_hashes(text))), "int")
    leaks = saved(find_passages(docs, benchmark.where(n_words("text") >= min_item_words)).select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash"))
                  .distinct(), "leaks")
    return docs.select(F.struct("*").alias("row")).join(
        leaks, F.col("row.doc_id").eqNullSafe(F.col("leak_id")) & (F.xxhash64("row.text") == F.col("leak_hash")),
        "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark text of which it holds a passage."""
    return find_passages(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark")).drop("text_hash")
