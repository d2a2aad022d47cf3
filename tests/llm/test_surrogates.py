import re

from starload.llm import surrogates
from tests.llm.rows import documents, odd_documents

# All persons and numbers here are made up for the tests.
TEXTS = [
    "Mail ann.lee@mail.example.com or call +1 (743) 555-3824. Mr John Tarrow agreed.",
    "ann.lee@mail.example.com again, from 233.233.171.252, card 4785380592391139",
    "Frau Erika Tarrow met Mr. Tarrow and г-жа Анна Сорокина.",
    "nothing personal in version 1.2 of 2024",
]


def test_surrogates_are_consistent_and_keep_format(spark):
    new = {r.row.doc_id: r.new_text for r in surrogates.replace_personal_data(documents(spark, TEXTS), "key").collect()}
    assert new[3] == TEXTS[3]
    for value in ("ann.lee", "555-3824", "Tarrow", "John", "Erika", "233.233", "4785380592391139", "Анна", "Сорокина"):
        assert not any(value in text for text in new.values())
    mail = re.search(r"\S+@\S+\.org", new[0])[0]
    assert new[1].startswith(mail + " again, from 10.")
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\. Mr \w+ \w+ agreed", new[0])
    surname = re.search(r"Mr \w+ (\w+)", new[0])[1]
    assert re.fullmatch(rf"Frau (\w+) {surname} met Mr\. {surname} and г-жа [а-яА-Яё]+ [а-яА-Яё]+\.", new[2])
    assert re.match(r"Frau (\w+)", new[2])[1] in surrogates.FIRST_NAMES["female", "latin"].split()


def test_later_mentions_of_a_name_are_replaced_too(spark):
    texts = ["Mr John Tarrow spoke. Tarrow left; John's brother, Tarrow-Hill, and Johnson stayed.", "Tarrow is a town.", "Frau Ελένη Σκούρα, Σκούρα."]
    rows = {r.row.doc_id: r for r in surrogates.replace_personal_data(documents(spark, texts), "key").collect()}
    first, last = re.match(r"Mr (\S+) (\S+) spoke", rows[0].new_text).groups()
    assert rows[0].new_text == f"Mr {first} {last} spoke. {last} left; {first}'s brother, {last}-Hill, and Johnson stayed."
    assert rows[0].n_replaced == 4 and rows[1].new_text == texts[1]
    assert re.fullmatch(r"Frau [\u0370-\u03ff\u1f00-\u1fff]+ (\S+), \1\.", rows[2].new_text)


def test_long_texts_do_not_exhaust_the_stack(spark):
    texts = [f"x@{'a.' * 500_000}", f"x@{'a.' * 4000}com", "Mr " + "Ab" * 500_000, "1." * 500_000, "+1 " + "22 " * 300_000, "a@" * 300_000, "'" * 500_000]
    rows = surrogates.replace_personal_data(documents(spark, texts), "key").collect()
    assert len(rows) == len(texts)


def test_many_names_stay_distinct(spark):
    values = spark.createDataFrame([("surname", f"Name{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(120)], "kind string, value string")
    table = surrogates.surrogate_table(values, "key").collect()
    assert len(table) == len({r.surrogate for r in table}) == 120


def test_short_formats_never_run_out(spark):
    """More one-letter mail addresses than the format has surrogates for."""
    mails = [("mail", f"{a}@{b}.{end}") for a in "0123456789" for b in "0123456789" for end in ("com", "net", "org")]
    table = surrogates.surrogate_table(spark.createDataFrame(mails, "kind string, value string"), "key").collect()
    assert len(table) == len({r.surrogate for r in table}) == 300


def test_card_numbers_stay_valid(spark):
    def passes(card: str) -> bool:
        digits = [int(d) for d in card if d.isdigit()][::-1]
        return (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0

    cards = ["4539 1488 0343 6467", "4539148803436467", "4539148803436468"]
    new = [r.new_text for r in surrogates.replace_personal_data(documents(spark, cards), "key").orderBy("row.doc_id").collect()]
    assert all(passes(card) for card in new[:2]) and not set(new) & set(cards)
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", new[0])


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert surrogates.replace_personal_data(docs, "key").count() == docs.count()
    assert surrogates.replace_personal_data(docs.limit(0), "key").count() == 0
