"""How document filters interact: what each removes, alone and after the others.

Every document gets a mask of the filters it fails; counts of masks then answer
for any order of the filters. One filter drops documents whose text an earlier
document has. For it, texts are dealt to tasks by prefixes, longer ones where many
texts begin alike, and each task puts whole texts into a compressed trie that
holds the smallest id of each text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import tables
from starload.llm.tables import saved

#: The filters and their bits in a mask.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: Text that one task should hold in its trie.
RANGE_BYTES = 64 << 20
#: The first prefix length tried; each next one is so many times as long.
PREFIX_BYTES, PREFIX_GROWTH = 8, 8
#: Crowded prefixes are sent to every task up to this size, and joined by a shuffle beyond it.
BROADCAST_BYTES = 64 << 20
#: Text that a task remembers to recognise repeats before the shuffle.
REMEMBERED_BYTES = 32 << 20


@dataclass(frozen=True)
class Limits:
    min_words: int = 200
    min_distinct_percent: int = 50
    max_upper_percent: int = 2


def text_mask(text: bytes, limits: Limits) -> int:
    """The filters that a text fails by itself: too short (A), too few distinct words (B),
    too many capitals (C), symbols (D)."""
    words = text.split()
    characters = len(text.decode("utf-8", "replace")) if not text.isascii() else len(text)
    failed = (len(words) < limits.min_words, 100 * len(set(words)) < limits.min_distinct_percent * len(words),
              100 * (len(text) - len(text.translate(None, UPPER))) > limits.max_upper_percent * characters,
              len(text.translate(None, SYMBOLS)) < len(text))
    return sum(bit for bit, fails in zip(FILTERS.values(), failed) if fails)


@dataclass(slots=True)
class Node:
    """The text from the parent to here, what follows by its first byte, and the
    smallest id of the text that ends here."""

    label: bytes
    following: dict[int, Node] = field(default_factory=dict)
    least: object = None


def shared_length(left: bytes, right: bytes) -> int:
    """How many first bytes are equal."""
    size = min(len(left), len(right))
    differ = np.frombuffer(left, np.uint8, size) != np.frombuffer(right, np.uint8, size)
    return int(differ.argmax()) if differ.any() else size


class TextTrie:
    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, text: bytes, number) -> Node:
        """The node at which ``text`` ends, with ``number`` taken into its smallest id."""
        node, at = self.root, 0
        while at < len(text):
            child = node.following.get(text[at])
            if child is None:
                child = node.following[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                shared = shared_length(child.label, text[at:at + len(child.label)])
                upper = node.following[text[at]] = Node(child.label[:shared], {child.label[shared]: child})
                child.label = child.label[shared:]
                child = upper
            node, at = child, at + len(child.label)
        if node.least is None or number < node.least:
            node.least = number
        return node


def crowded_prefixes(texts: DataFrame, text: str, ranges: int, total_bytes: int) -> set[bytes]:
    """The prefixes, at each length tried, with which more than one range's share of
    all text begins, unless all those texts are equal. There are at most
    ``ranges`` of each length."""
    crowded: set[bytes] = set()
    length, rest = PREFIX_BYTES, texts.select(F.col(text).alias("text"))
    while True:
        prefix = F.substring("text", 1, length)
        digest = F.xxhash64("text")
        found = (rest.groupBy(prefix.alias("prefix"))
                 .agg(F.sum(F.length("text")).alias("bytes"), F.min(digest).alias("least"), F.max(digest).alias("greatest"))
                 .where((F.col("bytes") > total_bytes / ranges) & (F.col("least") != F.col("greatest"))).select("prefix").collect())
        if not found:
            return crowded
        crowded |= {bytes(row.prefix) for row in found}
        listed = texts.sparkSession.createDataFrame(found, "prefix binary")
        if len(found) * length <= BROADCAST_BYTES:
            listed = F.broadcast(listed)
        rest = rest.join(listed, prefix == F.col("prefix"), "left_semi")
        length *= PREFIX_GROWTH


def failed_filters(docs: DataFrame, limits: Limits = Limits(), part: str = "source", doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, part, mask): which filters each document fails.

    NULL texts count as empty, and a NULL part is the empty string. A document fails E
    if a smaller id has the same text; rows with one id and text don't fail it for
    each other, and a document without an id neither fails nor causes it."""
    spark = docs.sparkSession
    id_type = docs.schema[doc_id].dataType.simpleString()
    columns = f"id {id_type}, part string, mask int, text binary, place binary"
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    total_bytes = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total_bytes // RANGE_BYTES))
    crowded = crowded_prefixes(rows, "text", ranges, total_bytes)

    def place_of(content: bytes) -> bytes:
        length = PREFIX_BYTES
        while content[:length] in crowded:
            length *= PREFIX_GROWTH
        return content[:length]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only a text's first document of a task, and those with ever smaller ids, need to meet the other tasks' ones.
        least, held, repeated = {}, 0, set()
        for batch in batches:
            ids, masks, texts, places = batch.column("id").to_pylist(), [], [], []
            for number, content in zip(ids, batch.column("text").to_pylist()):
                mask, known = text_mask(content, limits), least.get(content)
                if number is None or known is not None and known < number:
                    if number is not None:
                        mask |= FILTERS["E"]
                        repeated.add(content)
                    texts.append(None)
                    places.append(str(number if number is not None else len(places)).encode())
                else:
                    held += len(content) if known is None else 0
                    least[content] = number
                    texts.append(content)
                    places.append(place_of(content))
                masks.append(mask)
            if held > REMEMBERED_BYTES:
                least = {content: least[content] for content in repeated} if sum(map(len, repeated)) < held / 2 else {}
                held, repeated = sum(map(len, least)), set()
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), pa.array(masks, pa.int32()),
                                              pa.array(texts, pa.binary()), pa.array(places, pa.binary())], ["id", "part", "mask", "text", "place"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, waiting, ends = TextTrie(), [], []
        for batch in batches:
            nodes = [None if content is None else trie.insert(content, number)
                     for number, content in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())]
            waiting.append(batch.select(["id", "part", "mask"]))
            ends.append(nodes)
        for batch, nodes in zip(waiting, ends):
            masks = [mask | FILTERS["E"] * (node is not None and node.least < number)
                     for number, mask, node in zip(batch.column("id").to_pylist(), batch.column("mask").to_pylist(), nodes)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), pa.array(masks, pa.int32())], ["id", "part", "mask"])

    return (rows.mapInArrow(measure, columns).repartition(ranges, "place")
            .mapInArrow(meet, f"id {id_type}, part string, mask int").withColumnRenamed("id", doc_id))


def interactions(masks: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per part, order of the filters and step, with the counts of documents there.

    ``labels`` has quality and toxic by document; a document with several labels is
    good or toxic if one of them says so, and one without any is neither."""
    def flag(name: str) -> Column:
        return F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)

    marked = masks.join(labels.where(F.col(doc_id).isNotNull()).groupBy(doc_id).agg(flag("quality"), flag("toxic")), doc_id, "left")
    cells = (marked.groupBy("part", "mask")
             .agg(F.count(F.lit(1)).alias("documents"), F.count_if("quality").alias("good"), F.count_if("toxic").alias("toxic"))
             .groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("cells")))
    steps = [("".join(order), step, FILTERS[order[step - 1]], sum(FILTERS[name] for name in order[:step - 1]))
             for order in permutations(FILTERS) for step in range(1, len(order) + 1)]
    listed = F.from_json(F.lit("[" + ",".join('{"o":"%s","s":%d,"b":%d,"e":%d}' % step for step in steps) + "]"),
                         "array<struct<o:string,s:int,b:int,e:int>>")
    own, earlier = F.col("at.b"), F.col("at.e")

    def total(condition, value=lambda cell: cell.documents) -> Column:
        chosen = F.filter("cells", lambda cell: condition(cell["mask"]))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda sum_, cell: sum_ + value(cell))

    def fails(mask: Column, filters: Column) -> Column:
        return mask.bitwiseAND(filters) != 0

    def here(mask: Column) -> Column:
        return fails(mask, own) & ~fails(mask, earlier)

    orders = reduce(lambda product, n: product * n, range(1, len(FILTERS) + 1))
    return cells.select("part", "cells", F.explode(listed).alias("at")).select(
        "part", F.col("at.o").alias("filter_order"), F.col("at.s").alias("step"),
        total(lambda mask: ~fails(mask, own.bitwiseOR(earlier))).alias("kept"),
        total(here).alias("removed"),
        total(lambda mask: fails(mask, own) & fails(mask, earlier)).alias("redundant"),
        total(lambda mask: mask == own).alias("unique_fails"),
        total(here, lambda cell: cell.good).alias("good_lost"),
        total(here, lambda cell: cell.toxic).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of all orders.
        total(lambda mask: fails(mask, own), lambda cell: (cell.documents * orders / F.bit_count(cell["mask"])).cast("long")).alias("shapley"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions of the five filters in every source of the documents table."""
    masks = saved(failed_filters(tables.read(spark, folder, "documents")), "failed-filters")
    return interactions(masks, tables.read(spark, folder, "labels"))
