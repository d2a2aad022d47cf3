from itertools import combinations

import numpy as np

from starload.llm import contamination
from tests.llm.rows import documents, odd_documents, prose


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_passages_are_found_despite_replaced_words(spark):
    items = [prose(100 + i, 40) for i in range(5)]
    changed = items[2].split()
    changed[5] = changed[16] = changed[17] = "other"
    texts = [f"{prose(1, 60)} {items[0]} {prose(2, 60)}", f"{prose(3, 50)} {' '.join(changed).upper()}!", prose(4, 300),
             " ".join(items[3].split()[:20]), " ".join(items[4].split()[:10])]
    found = contamination.find_passages(documents(spark, texts), benchmark(spark, items)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 2), (3, 3)}
    first = next(r for r in found if r.doc_id == 0)
    assert (first.first_word, first.n_words) == (60, 40)
    kept = contamination.without_leaks(documents(spark, texts), benchmark(spark, items))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4]


def test_short_texts_are_found_whole(spark):
    items = [" ".join(f"w{n}x{i}" for i in range(n)) for n in range(1, 13)]
    changed = [" ".join("other" if i < n // 5 else word for i, word in enumerate(item.split())) for n, item in enumerate(items, 1)]
    cut = [" ".join(item.split()[n // 5 + 1:]) for n, item in enumerate(items, 1)]
    texts = [f"{prose(i, 30)} {text} {text} {prose(i + 50, 30)}" for i, text in enumerate([*items, *changed])] + items + cut
    found = contamination.find_passages(documents(spark, texts), benchmark(spark, items)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % 12) for i in range(36)]
    assert all(r.first_word == 30 for r in found if r.doc_id < 12)


def test_one_word_answers_remove_nothing(spark):
    docs = documents(spark, [f"The answer is yes. {prose(i, 50)}" for i in range(20)])
    assert contamination.without_leaks(docs, benchmark(spark, ["The", "yes", "answer is"])).count() == 20


def test_masks_of_short_texts_withstand_every_fifth_word_replaced():
    for length in range(1, contamination.SPAN + 1):
        for replaced in combinations(range(length), length // 5):
            assert any(all(mask[i] == "0" for i in replaced) for mask in contamination.masks_of_length(length))


def test_masks_withstand_every_fifth_word_replaced():
    """Longer passages can be cut into pieces of 13 to 25 words, one of which has no larger share replaced."""
    for length in range(13, 26):
        replaced = np.array([sum(1 << i for i in places) for places in combinations(range(length), length // 5)])
        for mask in contamination.MASKS:
            for start in range(length - len(mask) + 1):
                replaced = replaced[replaced & (int(mask[::-1], 2) << start) != 0]
        assert not len(replaced), length


def test_best_overlap_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        same = rng.random(rng.integers(1, 25)) < 0.7
        longest = max((j - i for i in range(len(same)) for j in range(i + 1, len(same) + 1)
                       if same[i:j].sum() >= 0.8 * (j - i) - 1e-9), default=0)
        assert contamination.best_overlap(same, 0.8)[1] == longest


def test_odd_rows(spark):
    docs, items = odd_documents(spark), benchmark(spark, [None, "", "short text", prose(98, 80)])
    assert {r.doc_id for r in contamination.find_passages(docs, items).collect()} == {8, 9}
    assert contamination.find_passages(docs.limit(0), items).count() == 0
    assert contamination.without_leaks(docs, items.limit(0)).count() == docs.count()
