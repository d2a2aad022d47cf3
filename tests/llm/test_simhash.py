import random
from collections import Counter

from xxhash import xxh64_intdigest

from starload.llm import simhash
from starload.llm.components import connected_components
from tests.llm.rows import documents, odd_documents, prose


def plain_groups(values, max_bits):
    """Smallest value reachable, by comparing all pairs."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) % 2**64).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_is_the_majority_of_hash_bits():
    words = "the cat sat on The mat".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(4)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 4)
    assert simhash.fingerprint_text(b"The cat  sat\non The mat", 3) % 2**64 == expected
    assert simhash.fingerprint_text(None, 3) == simhash.fingerprint_text(b" \n", 3) == 0


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    draw = random.Random(3)
    values = set()
    for _ in range(25):  # chains of values that differ in few bits
        value = draw.getrandbits(64)
        for _ in range(8):
            values.add(value)
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for crowd in (64, 2):  # the second sends nearly all cells down the path for crowded ones
        monkeypatch.setattr(simhash, "CROWDED_CELL", crowd)
        for max_bits in (0, 1, 2):
            groups = {}
            for row in connected_components(simhash.links(prints, max_bits)).collect():
                groups[row.node] = row.root
            expected = plain_groups(signed, max_bits)
            found = Counter(frozenset(v for v in signed if groups.get(v, v) == r) for r in {groups.get(v, v) for v in signed})
            assert found == Counter(frozenset(v for v in signed if expected[v] == r) for r in set(expected.values()))


def test_one_of_each_group_stays(spark):
    text = prose(5, 400)
    docs = documents(spark, [prose(1, 300), text, text, text + " end", prose(2, 300)])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect())[:2] == [0, 1]
    assert 2 not in {r.doc_id for r in kept.collect()}


def test_different_documents_without_ids_stay(spark):
    docs = documents(spark, [prose(1, 300), prose(2, 300), prose(2, 300)]).selectExpr(
        "CAST(NULL AS long) AS doc_id", "text", "lang", "source", "n_chars", "row", "fingerprint")
    assert sorted(r.text for r in simhash.keep_one_of_each(docs).collect()) == sorted([prose(1, 300), prose(2, 300)])


def test_odd_rows(spark):
    docs = odd_documents(spark)
    groups = simhash.near_duplicate_groups(docs).collect()
    assert len(groups) == docs.count()
    assert {r.component_id for r in groups if r.fingerprint == 0} == {0}
    assert simhash.keep_one_of_each(docs).count() == len({r.component_id for r in groups})
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
