"""Encoding to the ids of a SentencePiece BPE model and back, in numpy.

No piece goes on after a blank, so a text's words (a blank and what follows it) are
merged apart, and each distinct word only once. The symbols of many words lie in
one flat array. A round finds every word's best pair, merges all its occurrences
from the left, and closes the gaps; words without a pair left drop out. A long
text without blanks is only a long word."""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starload.llm import tables

BLANK = "▁"
#: Words of which each worker keeps the ids, and their bytes; the memory is emptied when full.
REMEMBERED_WORDS = 800_000
REMEMBERED_BYTES = 64 << 20
#: Symbols that are merged together: more of them no longer fit the processor's cache.
ROUND_SYMBOLS = 1 << 16
#: Characters of the texts that are encoded together.
GROUP_CHARACTERS = 1 << 20
NEVER = np.iinfo(np.int32).max
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

codecs.register_error("replace each byte", lambda error: ("�" * (error.end - error.start), error.end))


def _text_hash(text: str) -> int:
    value = 0
    for letter in text:
        value = (value * int(HASH_BASE) + ord(letter)) % 2**64
    return value


class PieceModel:
    """The pieces of a model, and which two symbols join to which piece.

    A symbol is a piece's id, or for a character that is no piece its code point
    plus the number of pieces. Covers BPE models with byte fallback that leave
    texts as they are but for one blank put before; others raise ValueError."""

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        ids = range(self.size)
        self.bos, self.eos, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        if model.normalize("  Ａ ") != f"{BLANK * 3}Ａ{BLANK}" or not any(map(model.is_byte, ids)):
            raise ValueError(f"{model_file} changes texts before encoding them, or has no byte pieces")
        names = [model.id_to_piece(i) for i in ids]
        self.control = frozenset(i for i in ids if model.is_control(i))
        byte_ids = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.byte_ids = np.array([byte_ids[value] for value in range(256)], np.uint32)
        ordinary = {names[i]: i for i in ids if not (model.is_byte(i) or i in self.control or i == self.unknown)}
        self.symbols = {piece: i for piece, i in ordinary.items() if len(piece) == 1}
        self.blank = ordinary[BLANK]
        #: Ids of rows of blanks, by their length.
        self.blanks = {len(piece): i for piece, i in ordinary.items() if not piece.strip(BLANK)}
        if any(BLANK in piece[1:] and piece.strip(BLANK) for piece in ordinary):
            raise ValueError(f"{model_file} has pieces that go on after a blank")
        scores = {piece: model.get_score(i) for piece, i in ordinary.items() if len(piece) > 1 and piece.strip(BLANK)}
        by_score = sorted(scores, key=scores.__getitem__, reverse=True)
        if len(set(scores.values())) < len(scores) or any(
                model.get_score(i) >= scores[by_score[-1]] for length, i in self.blanks.items() if length > 1):
            raise ValueError(f"{model_file} has pieces of equal rank, or joins blanks before words")
        joins = []  # left symbol, right symbol, rank
        for rank, piece in enumerate(by_score):
            for cut in range(1, len(piece)):
                left, right = (part if part in ordinary else None if len(part) > 1 else part for part in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    joins.append((self._symbol(left, ordinary), self._symbol(right, ordinary), rank))
        lefts, rights, ranks = np.array(joins, np.int64).reshape(-1, 3).T
        self.width = self.size + 0x110000
        order = np.argsort(lefts * self.width + rights)
        self.pairs = np.append((lefts * self.width + rights)[order], np.iinfo(np.int64).max)
        self.ranks = np.append(ranks[order], NEVER).astype(np.int32)
        self.merged = np.array([*(ordinary[piece] for piece in by_score), -1])
        self.longest = max(map(len, by_score))
        self.piece_hashes = [np.sort(np.array([_text_hash(piece) for piece in by_score if len(piece) == length], np.uint64))
                             for length in range(self.longest + 1)]
        # If a piece can grow into one of better rank, its occurrences are merged in turn:
        # what grows from one comes before the next.
        rank_of = np.full(self.width, NEVER)
        rank_of[self.merged[:-1]] = np.arange(len(by_score))
        grows = np.zeros(len(by_score) + 1, bool)
        for part in (lefts, rights):
            own = rank_of[part]
            grows[own[(own < NEVER) & (ranks < own)]] = True
        self.in_turn = grows
        self.texts = [b"" if i in self.control else b" \xe2\x81\x87 " if i == self.unknown else
                      bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(BLANK, " ").encode()
                      for i, name in enumerate(names)]
        self.starts_blank = frozenset(i for piece, i in ordinary.items() if piece.startswith(BLANK))

    def _symbol(self, part: str, ordinary: dict[str, int]) -> int:
        return ordinary[part] if part in ordinary else self.size + ord(part)

    def pair_ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """The rank of the piece that each two symbols join to, or NEVER."""
        wanted = lefts * self.width + rights
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NEVER)

    def _joined(self, characters: np.ndarray, word_of: np.ndarray) -> np.ndarray:
        """Whether some piece lies over each character and the one before: only those can merge."""
        joined = np.zeros(len(characters) + self.longest, bool)
        hashes = characters.copy()
        starts = np.arange(len(characters))
        for length in range(2, self.longest + 1):
            starts = starts[starts <= len(characters) - length]
            starts = starts[word_of[starts] == word_of[starts + length - 1]]
            hashes[starts] = hashes[starts] * HASH_BASE + characters[starts + length - 1]
            known = self.piece_hashes[length]
            if len(known):
                wanted = hashes[starts]
                found = starts[known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted]
                for inner in range(1, length):
                    joined[found + inner] = True
        return joined[:len(characters)]

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers, once no two symbols join any more."""
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        distinct, inverse = np.unique(characters, return_inverse=True)
        symbols = np.array([self.symbols.get(chr(c), self.size + int(c)) for c in distinct], np.int64)[inverse]
        lengths = np.array([len(word) for word in words])
        joined = self._joined(characters.astype(np.uint64), np.repeat(np.arange(len(words)), lengths))
        part_of = np.cumsum(~joined)  # words fall into parts that merge apart
        places = np.arange(len(symbols))
        ranks = np.full(len(symbols), NEVER, np.int32)  # of each symbol with the next
        inner = np.flatnonzero(joined)
        ranks[inner - 1] = self.pair_ranks(symbols[inner - 1], symbols[inner])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(part_of, prepend=-1))
            sizes = np.diff(starts, append=len(symbols))
            best = np.minimum.reduceat(ranks, starts)
            finished = best == NEVER
            if finished.any():
                going_on = np.repeat(~finished, sizes)
                done.append((places[~going_on], symbols[~going_on]))
                symbols, part_of, ranks, places = symbols[going_on], part_of[going_on], ranks[going_on], places[going_on]
                best, sizes = best[~finished], sizes[~finished]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, sizes))
            # Of pairs that overlap in a row, every second one from the left is merged.
            opens = np.diff(at, prepend=-2) != 1
            number = np.arange(len(at))
            at = at[(number - np.maximum.accumulate(np.where(opens, number, 0))) % 2 == 0]
            # No piece is long enough to hold two occurrences so far apart.
            apart = (np.diff(places[at], prepend=-self.longest) >= self.longest) | (np.diff(part_of[at], prepend=-1) != 0)
            at = at[apart | ~self.in_turn[ranks[at]]]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))  # where the merged symbols stand once the gaps are closed
            symbols, part_of, ranks, places = symbols[keep], part_of[keep], ranks[keep], places[keep]
            touched = np.concatenate([at, at[at > 0] - 1])
            last = part_of[np.minimum(touched + 1, len(symbols) - 1)] != part_of[touched]
            last |= touched == len(symbols) - 1
            ranks[touched[last]] = NEVER
            touched = touched[~last]
            ranks[touched] = self.pair_ranks(symbols[touched], symbols[touched + 1])
        places, symbols = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(places)
        ids, starts = self._with_bytes(symbols[order])
        ends = 4 * starts[np.searchsorted(places[order], np.cumsum(lengths))]
        packed = ids.astype("<u4").tobytes()
        return list(map(packed.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist())))

    def _with_bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids with bytes for the characters that are no piece, and where each symbol
        starts among them (with the end)."""
        others = {int(s): chr(s - self.size).encode("utf-8", "replace") for s in np.unique(symbols[symbols >= self.size])}
        sizes = np.ones(len(symbols), np.int64)
        for symbol, encoded in others.items():
            sizes[symbols == symbol] = len(encoded)
        starts = np.append(0, np.cumsum(sizes))
        ids = np.repeat(symbols, sizes)
        for symbol, encoded in others.items():
            for place, value in enumerate(encoded):
                ids[starts[:-1][symbols == symbol] + place] = self.byte_ids[value]
        return ids, starts

    def blank_row(self, length: int) -> list[int]:
        """The lengths of the pieces that a row of blanks is joined to. All such pieces
        have one rank, so the leftmost two that join always come first."""
        row: list[int] = []
        for _ in range(length):
            row.append(1)
            while len(row) > 1 and row[-2] + row[-1] in self.blanks:
                row[-2:] = [row[-2] + row[-1]]
        return row

    def join_blanks(self, ids: bytes) -> bytes:
        """Ids with each row of single blanks joined to longer pieces of blanks."""
        numbers = np.frombuffer(ids, "<u4")
        edges = np.flatnonzero(np.diff(numbers == self.blank, prepend=False, append=False))
        parts, at = [], 0
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start > 1:
                parts += [numbers[at:start], np.array([self.blanks[size] for size in self.blank_row(end - start)], "<u4")]
                at = end
        return np.concatenate([*parts, numbers[at:]]).astype("<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of ids: the blank put before it goes, and a byte that is no UTF-8 gives U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self.texts.__getitem__, numbers))
        first = next((i for i in numbers if i not in self.control), None)
        return text[first in self.starts_blank:].decode("utf-8", "replace each byte")


class Encoder(dict):
    """Encodes texts, keeping the ids of the words met before."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model
        self.held = 0
        self.opening, self.closing = (np.array([i], "<u4").tobytes() for i in (model.bos, model.eos))
        self.two_blanks = np.array([model.blank] * 2, "<u4").tobytes()

    @staticmethod
    def words(text: str) -> list[str]:
        """A text in words. Each stands for a blank and itself, but one that begins
        with a line break stands for itself: no piece holds a line break, so
        what follows one is merged apart too."""
        return text.replace(BLANK, " ").replace("\n", " \n").split(" ")

    def learn(self, words: set[str]) -> None:
        """Merge the words in groups of about ROUND_SYMBOLS symbols, short ones together."""
        group, symbols = [], 0
        for word in sorted(words, key=len):
            group.append(word)
            symbols += len(word) + 1
            if symbols >= ROUND_SYMBOLS:
                self._learn_group(group)
                group, symbols = [], 0
        if group:
            self._learn_group(group)

    def _learn_group(self, group: list[str]) -> None:
        self.update(zip(group, self.model.merge([word if word.startswith("\n") else BLANK + word for word in group])))
        self.held += sum(map(len, group))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, with begin and end, as little-endian 32-bit integers."""
        group, characters = [], 0
        for text in texts:
            group.append(text)
            characters += len(text)
            if characters >= GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, characters = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        if len(self) > REMEMBERED_WORDS or self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        in_words = [self.words(text) if text else [] for text in texts]
        self.learn(set().union(*in_words).difference(self))
        for words in in_words:
            ids = b"".join(map(self.__getitem__, words))
            yield self.opening + (self.model.join_blanks(ids) if self.two_blanks in ids else ids) + self.closing


@lru_cache(maxsize=1)
def _encoder(model_file: str) -> Encoder:
    return Encoder(PieceModel(model_file))


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``ids``, each text's ids with begin and end as little-endian 32-bit
    integers, and with ``decode`` also ``decoded``, the text that they give back.
    Columns of these names are replaced.

    NULL counts as empty and has only begin and end. Texts are encoded in whole."""
    added = ["ids", "decoded"] if decode else ["ids"]

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model_file)
        for texts in batches:
            ids = list(encoder.encode([content or "" for content in texts]))
            columns = [ids, map(encoder.model.decode, ids)] if decode else [ids]
            yield pd.DataFrame(dict(zip(added, map(list, columns))), columns=added)

    kinds = ", ".join(f"{name} {kind}" for name, kind in zip(added, ("binary", "string")))
    kept = [f"row.`{name}`" for name in docs.columns if name not in added]
    return docs.select(F.struct("*").alias("row"), F.pandas_udf(encode, kinds)(F.col(text)).alias("encoded")).select(*kept, "encoded.*")


def decode_ids(ids: Column, model_file: str) -> Column:
    """The texts of ids; NULL counts as no ids and gives an empty text."""
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _encoder(model_file).model
        for batch in batches:
            yield pd.Series([model.decode(packed or b"") for packed in batch], dtype=object)

    return F.pandas_udf(decode, "string")(ids)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = encode_documents(tables.read(spark, folder, "documents").select("doc_id", "text"), model_file, decode=True)
    return docs.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
