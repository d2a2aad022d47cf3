import random
import re
from collections import Counter
from itertools import permutations

import pytest

from starload.llm import filter_audit as audit
from tests.llm.rows import documents, odd_documents, prose


def failed(docs):
    """The failed filters of each document, from its text and all others."""
    result = []
    for doc in docs:
        text = doc.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        letters = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        letters += "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        smaller = doc.doc_id is not None and any(
            other.doc_id is not None and other.doc_id < doc.doc_id and (other.text or "") == text for other in docs)
        result.append(letters + "E" * smaller)
    return result


def replay(docs, labels):
    """Every order applied filter by filter to the documents of every part."""
    rows, fails = {}, failed(docs)
    for part in {doc.source or "" for doc in docs}:
        own = [(set(f), doc.doc_id) for f, doc in zip(fails, docs) if (doc.source or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [doc for doc in left if name in doc[0]]
                left = [doc for doc in left if name not in doc[0]]
                failing = sum(name in f for f, _ in own)
                shapley[name] += len(removed)
                rows[part, "".join(order), step] = [
                    len(left), len(removed), failing - len(removed), sum(f == {name} for f, _ in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for _, i in removed), sum(labels.get(i, (0, 0))[1] == 1 for _, i in removed)]
        for (p, order, step), counts in rows.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return rows


def as_dict(result):
    return {(row.part, row.filter_order, row.step): list(row)[3:] for row in result.collect()}


def test_counts_equal_a_replay_of_every_order(spark):
    texts = [prose(1, 250), prose(1, 250), prose(2, 250).upper(), prose(3, 250) + " #", "same words " * 150, "same words " * 150, prose(2, 20)] * 3
    docs = documents(spark, texts).union(odd_documents(spark))
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 0), (2, 0, 1), (2, None, None), (5, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    result = audit.interactions(audit.failed_filters(docs), labels)
    assert as_dict(result) == replay(docs.collect(), {0: (1, 0), 1: (1, 0), 2: (0, 1), 5: (1, 1)})


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_documents_tables(spark, data_root, folder):
    labels = {row.doc_id: (row.quality, row.toxic) for row in spark.read.parquet(f"{data_root}/{folder}/labels.parquet").collect()}
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()
    assert as_dict(audit.filter_interactions(spark, f"{data_root}/{folder}")) == replay(docs, labels)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert audit.interactions(audit.failed_filters(docs), docs.selectExpr("doc_id", "1 AS quality", "1 AS toxic")).count() == 0


def test_trie_keeps_the_smallest_id_of_each_text():
    draw = random.Random(3)
    texts = ["".join(draw.choice("ab") for _ in range(draw.randint(0, 9))).encode() for _ in range(3000)]
    trie = audit.TextTrie()
    nodes = [trie.insert(text, number) for number, text in sorted(enumerate(texts), key=lambda _: draw.random())]
    assert {id(node): node.least for node in nodes}.keys() == {id(trie.insert(text, 9999)) for text in texts}
    assert all(trie.insert(text, 9999).least == texts.index(text) for text in texts)


def test_prefixes_grow_where_texts_begin_alike(spark):
    texts = ["shared beginning of a licence " * 9 + str(i) for i in range(50)] + ["copy " * 60] * 30
    docs = spark.createDataFrame([(text.encode(),) for text in texts], "text binary")
    crowded = audit.crowded_prefixes(docs, "text", 10, sum(map(len, texts)))
    assert {len(prefix) for prefix in crowded} == {8, 64} and b"copy cop" not in crowded
