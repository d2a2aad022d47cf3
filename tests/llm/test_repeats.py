import random
from collections import Counter

import numpy as np

from starload.llm import repeats, suffixes
from tests.llm.rows import documents, odd_documents, prose


def plain_removal(texts, length):
    """(bytes left, runs removed) per text, from counting every string of that length."""
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    left = []
    for t in texts:
        gone = [any(counts[t[i:i + length]] > 1 for i in range(max(0, at - length + 1), min(at, len(t) - length) + 1)) for at in range(len(t))]
        left.append((bytes(b for b, g in zip(t, gone) if not g), sum(g and not p for g, p in zip(gone, [False, *gone]))))
    return left


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(0)
    for _ in range(500):
        data = rng.integers(0, rng.integers(1, 6), rng.integers(1, 40)).astype(np.uint8)
        text = bytes(data)
        order = suffixes.suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        length = int(rng.integers(1, 6))
        parts = Counter(text[i:i + length] for i in range(len(text) - length + 1))
        assert suffixes.shared_prefixes(data, order, length).tolist() == [
            i + length <= len(text) and parts[text[i:i + length]] > 1 for i in range(len(text))]


def test_removal_matches_counting(spark, monkeypatch):
    draw = random.Random(5)
    passages = [prose(200 + i, 45) for i in range(4)]
    texts = [prose(i, 60) + draw.choice(["", "é", "\n"]) + draw.choice(passages)[draw.randrange(40):] + prose(300 + i, 30) for i in range(14)]
    texts += [texts[0], "ab" * 300, "x" * 450, "short", ""]
    expected = plain_removal([t.encode() for t in texts], 200)
    for crowd in (1000, 1):  # the second counts the passages of nearly all anchors by hash
        monkeypatch.setattr(repeats, "CROWDED_ANCHOR", crowd)
        found = {r.row.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
        assert [found[i] for i in range(len(texts))] == expected


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert repeats.remove_repeats(docs).count() == docs.count()
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
