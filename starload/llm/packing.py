"""Packing tokenised documents into training windows of near-equal length.

Documents are cut into pieces, and pieces are dealt to windows by
Karmarkar-Karp differencing: each piece starts as a partition of its own, and
the two partitions with the largest imbalance are merged again and again, the
fullest windows of one with the emptiest of the other. If a window exceeds the
capacity, the number of windows rises and the batch is dealt anew. Each task
packs the documents it has tokenised, batch by batch, so nothing is shuffled."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm import tables

END_OF_DOCUMENT = 1
#: Words of which each worker keeps the token ids; the memory is emptied when full.
REMEMBERED_WORDS = 800_000
PUNCTUATION = b".,;:!?|#$%&*()\""
#: Longest piece of what is left of a document after its full windows.
PIECE_TOKENS = 512
#: Windows that are packed together.
BATCH_WINDOWS = 1024

PIECES = "start long, ids binary, doc_tokens long, sequence_id long, offset long"


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if it is
    printable in Latin-1, else the next free one from U+0100."""
    free = iter(range(256, 512))
    return [chr(b if 33 <= b <= 126 or 161 <= b <= 255 and b != 173 else next(free)) for b in range(256)]


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, encoded when first asked for.

    The tokenizer lower-cases, and never joins text across white space or letters
    with punctuation, so a document's ids are those of its words in a row, and
    those of "word," are those of "word" and ","."""

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        lowered = word.lower()
        core = lowered.rstrip(PUNCTUATION)
        if len(core) < len(word) and self._normal(core).isalpha():
            packed = self[core] + self[lowered[len(core):]]
        elif lowered.isalpha():
            packed = self._packed([token.id for token in self.tokenize(lowered.decode())])
        elif (text := self._normal(lowered)).isalpha():
            packed = self._packed([token.id for token in self.tokenize("".join([self.letters[b] for b in text.encode()]))])
        else:
            packed = self._packed(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)
        self[word] = packed
        return packed

    @staticmethod
    def _normal(word: bytes) -> str:
        """What the tokenizer makes of a word before splitting it."""
        if word.isascii():
            return word.decode()
        return "".join([letter.lower() for letter in normalize("NFC", word.decode("utf-8", "replace"))])

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}I", *ids)

    def of_text(self, text: bytes | None) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or b"").split())) + self._packed([END_OF_DOCUMENT])


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def difference(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and the total of each window, by Karmarkar-Karp
    differencing into ``windows`` parts. Ties go to the earlier piece."""
    following = np.full(len(lengths), -1)  # chains of the pieces that share a window
    heap = []
    order = np.argsort(-lengths, kind="stable")
    for first in range(0, len(order), windows):  # the merge of single pieces, largest first, in one step
        members = order[first:first + windows]
        totals, heads = np.zeros(windows, np.int64), np.full(windows, -1)
        totals[:len(members)], heads[:len(members)] = lengths[members], members
        heap.append((int(totals[-1] - totals[0]), first, totals, heads, heads.copy()))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, totals, heads, tails = heapq.heappop(heap)
        _, number, more, other_heads, other_tails = heapq.heappop(heap)
        totals, heads, tails = totals + more[::-1], heads.copy(), tails.copy()
        other_heads, other_tails = other_heads[::-1], other_tails[::-1]
        joined = (heads >= 0) & (other_heads >= 0)
        following[tails[joined]] = other_heads[joined]
        heads = np.where(heads >= 0, heads, other_heads)
        tails = np.where(other_tails >= 0, other_tails, tails)
        order = np.argsort(-totals, kind="stable")
        totals = totals[order]
        heapq.heappush(heap, (int(totals[-1] - totals[0]), number, totals, heads[order], tails[order]))
    _, _, totals, heads, _ = heap[0]
    window_of = np.empty(len(lengths), np.int64)
    at, windows_left = heads, np.arange(windows)
    while len(at):
        windows_left, at = windows_left[at >= 0], at[at >= 0]
        window_of[at] = windows_left
        at = following[at]
    return window_of, totals


def deal(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece. Pieces that fill a window have it to themselves;
    the others get as few more windows than their total needs as it takes."""
    window_of = np.empty(len(lengths), np.int64)
    full = lengths == capacity
    window_of[full] = np.arange(full.sum())
    rest = lengths[~full]
    windows = -(-int(rest.sum()) // capacity)
    while len(rest):
        shared, totals = difference(rest, windows)
        if totals.max() <= capacity:
            window_of[~full] = full.sum() + shared
            break
        windows += 1
    return window_of


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full windows, then pieces of PIECE_TOKENS at most."""
    full, rest = divmod(tokens, capacity)
    size = min(PIECE_TOKENS, capacity)
    return [capacity] * full + [size] * (rest // size) + [rest % size] * (rest % size > 0)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document: doc_id, start (tokens before it), ids (token
    ids as little-endian 32-bit integers), doc_tokens, sequence_id and offset.

    A document's ids end with END_OF_DOCUMENT; NULL and empty texts have only
    that. Every id lies in one piece, and the pieces of a sequence follow one
    another from offset 0 up to ``capacity`` at most."""
    id_type = docs.schema[doc_id].dataType

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_file)
        next_window = TaskContext.get().partitionId() << 33
        pieces, held = [], 0
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                ids = words.of_text(content.as_py())
                start = 0
                for length in cut(len(ids) // 4, capacity):
                    pieces.append((name, start, ids[4 * start:4 * (start + length)], len(ids) // 4))
                    start += length
                held += start
            if held >= BATCH_WINDOWS * capacity:
                    packed, used = _packed_batch(pieces, capacity, next_window, batch.schema.field(0).type)
                    yield packed
                    next_window, pieces, held = next_window + used, [], 0
        if pieces:
            yield _packed_batch(pieces, capacity, next_window, pieces[0][0].type)[0]

    return docs.select(doc_id, docs[text].cast("binary")).mapInArrow(
        pack_task, f"`{doc_id}` {id_type.simpleString()}, {PIECES}")


def _packed_batch(pieces: list[tuple], capacity: int, first_window: int, id_type: pa.DataType) -> tuple[pa.RecordBatch, int]:
    """One output row per piece, and the number of windows used."""
    names, starts, ids, totals = zip(*pieces)
    lengths = np.array([len(part) // 4 for part in ids])
    window_of = deal(lengths, capacity)
    order = np.argsort(window_of, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    opens = np.diff(window_of[order], prepend=-1) > 0
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = before - np.maximum.accumulate(np.where(opens, before, 0))
    columns = [pa.array([name.as_py() for name in names], id_type), pa.array(starts, pa.int64()), pa.array(ids, pa.binary()),
               pa.array(totals, pa.int64()), pa.array(first_window + window_of), pa.array(offsets)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]), int(window_of.max()) + 1


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens."""
    return piece_digests(pack_documents(tables.read(spark, folder, "documents"),
                                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with length and checksum in place of their ids."""
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
