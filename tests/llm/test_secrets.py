import random

import numpy as np

from starload.llm import secrets
from tests.llm.rows import documents, odd_documents, prose

# All credentials here are random strings made up for the tests.
DRAW = random.Random(11)


def made_up(letters: str, size: int) -> str:
    return "".join(DRAW.choice(letters) for _ in range(size))


def test_patterns():
    key = "AKIA" + made_up("ABCDEFGH2345", 16)
    text = f'é PassWord: "abcdefghijkl" {key} token=short secret=secret=abcdefgh00112233aabbccdd'
    found = {kind: text[start:end] for kind, start, end in secrets.pattern_spans(text)}
    assert found["access"] == key and found["assign"] == "secret=secret=abcdefgh00112233aabbccdd"
    assert [text[s:e] for k, s, e in secrets.pattern_spans(text) if k == "assign"][0] == 'PassWord: "abcdefghijkl'
    assert secrets.pattern_spans("AKIA" + "A" * 13) == [] and secrets.pattern_spans("token=abc") == []


def test_candidates_lie_outside_the_patterns_findings():
    text = " ".join(f"{made_up('0123456789abcdef', 20)} x{i}y{made_up('GHJKMN', 14)} token={made_up('abcXYZ019', 13)}" for i in range(50))
    spans = secrets.pattern_spans(text)
    outside = [m.span() for m in secrets.CANDIDATE.finditer(text) if not any(m.start() < end and start < m.end() for _, start, end in spans)]
    found = secrets.scan_texts([text])[0]
    assert [(s["start"], s["end"]) for s in found if s["kind"] is None] == outside and len(outside) == 50


def test_network_finds_held_out_secrets():
    def example(secret: bool) -> bytes:
        word = made_up("0123456789abcdefGHJKMN", 32) if secret else made_up("aeiourstln", 24)
        return secrets.window(f"some words {word} more", 11, 11 + len(word))

    network = secrets.train([example(True) for _ in range(300)], [example(False) for _ in range(300)])
    unseen = network.scores([example(i < 100) for i in range(200)]) >= network.threshold
    assert unseen[:100].mean() >= 0.9 and unseen[100:].mean() <= 0.05


def test_spans_keep_the_patterns_findings(spark):
    texts = [f'{prose(i, 30)} token = "{made_up("0123456789abcdef", 40)}" {made_up("aeiourstln", 24)}' for i in range(20)]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in found[i] if s.kind != "model"] == secrets.pattern_spans(text)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert secrets.find_secrets(docs).count() == docs.count()
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_network_finds_secrets_of_an_unknown_kind_in_documents(spark):
    """Keys of a kind that no pattern knows, alone and at the end of a long path; all are made up."""
    letters = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
    keys = [f"live_{made_up(letters, 32)}" for _ in range(100)]
    ordinary = [f"{made_up('aeiourstln', 14)} /{'/'.join(made_up('aeiourstln', 7) for _ in range(9))}" for _ in range(300)]
    path = "/".join(["some", "folder", "with", "many", "parts"] * 3)
    texts = [f"{prose(i, 40)} {ordinary[i]} {prose(i + 900, 5)} {path + '/' if i % 2 else ''}{keys[i] if i < 100 else ''}" for i in range(300)]
    rows = secrets.find_secrets(documents(spark, texts)).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in rows}
    assert sum(any(keys[i] in span for span in found[i]) for i in range(100)) >= 90
    false = sum(not (i < 100 and keys[i] in span) for i, spans in found.items() for span in spans)
    assert false <= 0.05 * 800


def test_strings_around_a_pattern_finding_are_candidates():
    key = "Zk" + "0123456789abcdef" + "QwX"
    text = f"see {key} or my_token=abcdefghijklm"
    found = [(s["kind"], text[s["start"]:s["end"]]) for s in secrets.scan_texts([text])[0]]
    assert found == [("assign", "token=abcdefghijklm"), ("hex", "0123456789abcdef"), (None, key)]


def test_windows_cover_a_long_string():
    text = made_up("abcdefgh", 1000)
    for size in (12, 40, 41, 64, 65, 999):
        seen = secrets.window(text, 1, 1 + size)
        parts = [seen[i + secrets.BEFORE + 1:i + secrets.BEFORE + 1 + secrets.INSIDE].rstrip(b"\0").decode() for i in range(0, len(seen), secrets.WINDOW)]
        joined = parts[0] + "".join(part[secrets.INSIDE - secrets.STEP:] for part in parts[1:])
        assert joined == text[1:1 + size]


def test_network_learns_from_every_string(spark, monkeypatch):
    """Many small tasks together show the network each string once, but for those that calibrate it."""
    monkeypatch.setattr(secrets, "STRINGS_PER_TASK", 50)
    monkeypatch.setattr(secrets, "STEPS", 80)
    monkeypatch.setattr(secrets, "FIRST_STEPS", 5)
    taught, teach = [], secrets.taught_copies

    def noted(examples, tasks, network, first, *rest):
        if first:
            taught.extend(bytes(row.window) for row in examples.collect())
        return teach(examples, tasks, network, first, *rest)

    monkeypatch.setattr(secrets, "taught_copies", noted)
    strings = [secrets.window(f"see {word} here", 4, 4 + len(word)) for word in {made_up("aeiourstln", 20) for _ in range(5000)}]
    network = secrets.learned_network(spark.createDataFrame([(i % 50 == 0, bytearray(w)) for i, w in enumerate(strings)], "secret boolean, window binary"))
    assert len(taught) == len(set(taught)) and 0.7 * len(strings) < len(taught) < 0.8 * len(strings)
    assert network.threshold < 1


def test_a_network_that_is_certain_can_be_calibrated():
    network = secrets.CharacterNetwork.untrained(np.random.default_rng(1))
    network.weights *= 1000
    windows = [secrets.window(made_up("abcXYZ019", 30), 0, 30) for _ in range(100)]
    raw = secrets.evidence(network, windows)
    assert np.isfinite(raw).all()
    assert 0 < secrets.calibrated(network, raw, np.arange(100) < 50, np.ones(100), 0.98).threshold <= 1
