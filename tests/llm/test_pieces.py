import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starload.llm import pieces
from tests.llm.rows import documents, odd_documents, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Kinds of characters from which the test makes up texts.
ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "etaoin shrdlu", "ab ", "  \n\tx", "0123456789.,", "éèüñßçа бвгдежз", "中文字的是 不了在人",
             "()[]{};:=+-*/<>_ if for", "▁ a😀‍", "\r\n\x00 �"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder():
    return pieces.Encoder(pieces.PieceModel(MODEL))


def assert_like_library(encoder, library, texts):
    for text, packed in zip(texts, encoder.encode(texts), strict=True):
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(packed, "<u4").tolist() == ids, text[:80]
        assert encoder.model.decode(packed) == library.decode(ids), text[:80]


def test_ids_and_texts_are_the_librarys(encoder, library):
    draw = random.Random(5)
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for letters in ALPHABETS for _ in range(1000)]
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(library.get_piece_size())]
    texts += ["".join(draw.choice(names) for _ in range(draw.randint(1, 12))) for _ in range(10_000)]
    assert_like_library(encoder, library, texts)


def test_very_long_words_and_rows_of_blanks(encoder, library):
    draw = random.Random(6)
    assert_like_library(encoder, library, [
        "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(50_000)), "a" * 50_000, "ab" * 20_000, "-=" * 20_000,
        *(" " * n + "x" for n in range(70)), " " * 10_001])


def test_any_ids_decode_like_the_librarys(encoder, library):
    draw = random.Random(7)
    for _ in range(3000):
        ids = [draw.choice([draw.randrange(3, 259), draw.randrange(library.get_piece_size()), encoder.model.blank]) for _ in range(6)]
        assert encoder.model.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids


def test_documents_and_odd_rows(spark, library):
    docs = documents(spark, [prose(seed, 200) for seed in range(20)]).union(odd_documents(spark))
    encoded = pieces.encode_documents(docs, MODEL)
    assert encoded.columns == [*docs.columns, "ids"]
    rows = encoded.withColumn("decoded", pieces.decode_ids(encoded.ids, MODEL)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == (row.text or "")
    assert pieces.encode_documents(docs, MODEL, decode=True).columns == [*docs.columns, "ids", "decoded"]
    assert pieces.encode_documents(docs.limit(0), MODEL).count() == 0


def test_digests_of_the_documents_table(spark, data_root, library):
    rows = {row.doc_id: row for row in pieces.encoded_documents(spark, f"{data_root}/odd").collect()}
    for doc in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect():
        ids = library.encode(doc.text or "", add_bos=True, add_eos=True)
        row = rows[doc.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
