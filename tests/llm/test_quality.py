import random

from starload.llm import quality
from tests.llm.rows import documents, odd_documents, prose


def brute_repeated(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_measures_match_plain_counts():
    for text in ["", "a b c a b c", "a b c d", "x # y\n\nx # y\n", "é ß  a|b <c>", "a a a a", prose(1, 120)]:
        words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text) if w]
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        measured = quality.measure_text(text.encode())
        assert measured[:5] == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                                len(lines) - len(set(lines)), brute_repeated(words)), text


def test_debris_is_rejected_and_prose_kept(spark):
    good = [prose(i, 200) for i in range(30)]
    shouting = " ".join(word.upper() + "!!" for word in prose(50, 200).split())
    debris = "### ".join(prose(51, 200).split())
    verdicts = {r.row.doc_id: r.kept for r in quality.judge(documents(spark, [*good, shouting, debris])).collect()}
    assert verdicts == {i: i < 30 for i in range(32)}


def in_languages(spark, texts):
    """A documents table of (text, lang) pairs."""
    return spark.createDataFrame([(i, text, lang) for i, (text, lang) in enumerate(texts)], "doc_id long, text string, lang string")


def made_up_text(seed, letters, words=200):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 9))) for _ in range(words))


def test_each_language_has_its_own_reference(spark):
    cyrillic, hangul = "абвгдежзиклмнопрстуя", "가나다라마바사아자차카타파하"
    texts = [(made_up_text(i, cyrillic), "ru") for i in range(20)] + [(made_up_text(i, hangul), "ko") for i in range(20)]
    debris = "### ".join(made_up_text(50, cyrillic).split())
    verdicts = {r.row.doc_id: r.kept for r in quality.judge(in_languages(spark, [*texts, (debris, "ru")])).collect()}
    assert verdicts == {i: i < 40 for i in range(41)}


def test_debris_alone_in_its_language_is_rejected(spark):
    swahili_like = "abdeghijklmnopstuwyz"
    clean = [(prose(i, 200), "en") for i in range(30)] + [(made_up_text(i, swahili_like), "sw") for i in range(3)]
    debris = "### ".join(prose(51, 200).split())
    verdicts = {r.row.doc_id: r.kept for r in quality.judge(in_languages(spark, [*clean, (debris, "xx")])).collect()}
    assert verdicts == {i: i < 33 for i in range(34)}


def test_unnamed_languages_are_held_against_every_reference(spark):
    cyrillic = "абвгдежзиклмнопрстуя"
    german = [" ".join(random.Random(i).choices([*quality.COMMON_WORDS["de"].split(), "haus", "garten", "wasser", "stein"], k=200)) for i in range(25)]
    named = [(prose(i, 200), "en") for i in range(20)] + [(text, "de") for text in german[:20]]
    unnamed = [prose(90, 200), prose(91, 200), *german[20:], *(made_up_text(i, cyrillic) for i in range(5))]
    debris = "### ".join(prose(51, 200).split())
    for known in (named, []):  # without any named language, the unnamed documents are the references
        more = [] if known else [text for text, _ in named]
        texts = [*known, *((text, (None, " ")[i % 2]) for i, text in enumerate([*unnamed, *more, debris]))]
        verdicts = {r.row.doc_id: r.kept for r in quality.judge(in_languages(spark, texts)).collect()}
        assert verdicts == {i: i < len(texts) - 1 for i in range(len(texts))}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    judged = quality.judge(docs).collect()
    assert len(judged) == docs.count()
    assert all(r.base_failed and not r.kept for r in judged if not (r.row.text or "").strip())
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0
