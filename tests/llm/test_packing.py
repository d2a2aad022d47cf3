import os

import numpy as np
from tokenizers import Tokenizer

from starload.llm import packing
from tests.llm.rows import odd_documents, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_are_the_tokenizers():
    tokenizer, words = Tokenizer.from_file(TOKENIZER), packing.WordIds(TOKENIZER)
    for text in ["It's 'tis Σίσυφος ΣΑΣ, don't! “x” naïve… éá ǅ ß İstanbul", "a.b.c !'s it's, ﬁne ½ ２ 3rd 中文。", prose(1, 300)]:
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert np.frombuffer(words.of_text(text.encode()), "<u4").tolist() == expected


def test_windows_are_near_equal_and_within_capacity():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 513, 3000)
    totals = np.bincount(packing.deal(lengths, 2048), lengths)
    assert totals.max() <= 2048 and totals.sum() == lengths.sum()
    assert totals.sum() / (2048 * len(totals)) > 0.98


def test_pieces_round_trip_and_odd_rows(spark):
    docs = odd_documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(docs, TOKENIZER, capacity=256).toPandas()
    words = packing.WordIds(TOKENIZER)
    for doc in docs.collect():
        own = pieces[pieces.doc_id == doc.doc_id].sort_values("start")
        assert b"".join(map(bytes, own.ids)) == words.of_text((doc.text or "").encode())
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        sizes = window.ids.map(len) // 4
        assert window.offset.tolist() == [0, *sizes.cumsum()[:-1]] and sizes.sum() <= 256
    assert packing.pack_documents(odd_documents(spark), TOKENIZER).where("doc_id IS NULL").count() == 2
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0
