"""Small document tables for the tests. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, fingerprint string"


def prose(seed: int, words: int) -> str:
    """Made-up English-like text: function words between invented ones, in lines of ten words."""
    draw = random.Random(seed)
    common = "the of and to a in is it that was for on are as with he be at by this".split()
    chosen = [draw.choice(common) if draw.random() < 0.45 else "".join(draw.choice(
        ["ta", "ren", "mo", "lis", "ver", "dan", "ko", "sul", "pe", "nor"]) for _ in range(draw.randint(2, 4))) for _ in range(words)]
    return "\n".join(" ".join(chosen[i:i + 10]) for i in range(0, words, 10))


def documents(spark, texts, sources=None):
    """A documents table, with two columns more whose names the operators use themselves."""
    rows = [(i, text, "en", (sources or {}).get(i, f"site{i % 3}"), len(text or ""), "own row", "own fingerprint")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: NULL, empty, blank, tiny and repeated texts, and one very long one.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", None, "a" * 5000, prose(99, 30_000), prose(98, 80), prose(98, 80)]


def odd_documents(spark):
    """Odd texts, with a repeated row and rows without an id or any other value."""
    docs = documents(spark, ODD_TEXTS)
    return docs.union(docs.limit(1)).union(spark.createDataFrame([(None,) * 7, (None, "one", None, None, None, None, None)], SCHEMA))
