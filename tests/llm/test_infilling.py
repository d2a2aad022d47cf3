import hashlib

from pyspark.sql import functions as F

from starload.llm import infilling
from tests.llm.rows import ODD_TEXTS, documents, odd_documents, prose

#: Made up for the test: letters of one to four bytes, and texts that hold a marker or parts of one.
TEXTS = ODD_TEXTS + ["é", "aé中😀b" * 40, "x<P>y", "<S", "ab<", "P>S>M>", *(prose(seed, 60) + "ß😀" for seed in range(60))]


def expected(doc_id, text):
    """The same by slices of Python strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_at_code_points_and_restored(spark):
    docs = documents(spark, TEXTS).union(odd_documents(spark))
    result = infilling.fill_in_middle(docs)
    rows = [tuple(row) for row in result.collect()]
    assert sorted(rows, key=repr) == sorted(((doc.doc_id, *expected(doc.doc_id, doc.text)) for doc in docs.collect()), key=repr)
    assert {row[2] for row in rows} == {"plain", "psm", "spm"}
    rebuilt = result.select("doc_id", infilling.restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert sorted(map(repr, rebuilt)) == sorted(map(repr, docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()))


def test_empty_table(spark):
    assert infilling.fill_in_middle(documents(spark, [])).count() == 0


def test_code_points_to_bytes():
    text = "aé中😀b"
    points = infilling.CodePoints(text.encode())
    assert [points.byte(k) for k in range(points.count + 1)] == [len(text[:k].encode()) for k in range(6)]


def test_digests_of_the_documents_table(spark, data_root):
    rows = {row.doc_id: row for row in infilling.rearranged_documents(spark, f"{data_root}/odd").collect()}
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()
    for doc in docs:
        want = expected(doc.doc_id, doc.text)
        row = rows[doc.doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == want[:4]
        assert row.output_sha256 == hashlib.sha256(want[4].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()
