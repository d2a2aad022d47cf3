from starload.llm import lines
from tests.llm.rows import documents, odd_documents, prose


def test_lines_of_many_sites_stay_once(spark):
    shared, rare = "Made-up licence line.", "A line of four sites."
    texts = [f"{prose(i, 20)}\n{shared} \n{rare if i < 4 else ''}" for i in range(12)]
    docs = documents(spark, texts, {i: f"site{i}" for i in range(12)})
    cleaned = {r.doc_id: r.text for r in lines.without_boilerplate(docs, min_sites=5).collect()}
    assert [i for i, text in cleaned.items() if shared in text] == [0]
    assert sorted(i for i, text in cleaned.items() if rare in text) == [0, 1, 2, 3]
    assert all(prose(i, 20) in text for i, text in cleaned.items())


def test_threshold_is_exact(spark):
    texts = [f"{prose(i, 20)}\nnine\nten" for i in range(9)] + ["ten"]
    docs = documents(spark, texts, {i: f"site{i}" for i in range(10)})
    removed = {r.row.doc_id: r.n_removed for r in lines.remove_boilerplate(docs, min_sites=10).collect()}
    assert removed == {0: 0, **{i: 1 for i in range(1, 10)}}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    cleaned = lines.without_boilerplate(docs, min_sites=2)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert lines.without_boilerplate(docs.limit(0)).count() == 0
