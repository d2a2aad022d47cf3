"""Secrets in documents: fixed patterns, and a character network for what they miss.

A small convolutional network learns what secrets and their surroundings look
like from the patterns' findings, from random strings of formats that the
patterns lack, and from ordinary long strings; then it scores every long string
that the patterns leave. It learns from all strings of the table: each task teaches
a copy of the network its own part of them, and the copies are averaged."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import tables
from starload.llm.tables import saved

KINDS = ("assign", "access", "hex", "model")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")

#: Characters seen before, inside and after a string. A longer string is seen in several
#: windows, each ``STEP`` characters further.
BEFORE, INSIDE, AFTER, STEP = 24, 40, 8, 24
WINDOW = BEFORE + INSIDE + AFTER + 2
#: Steps of training after which doubtful examples are left out, and steps at least in all.
FIRST_STEPS, STEPS = 100, 2000
#: An example is doubtful if it is a secret with this probability. A missing example costs less than a wrong one.
DOUBTFUL = 0.2
#: A step shows so many secrets and as many other strings. A quarter of the secrets are
#: findings of the patterns, the others are made up.
SHOWN = 32
#: The copies of the network are averaged up to ``ROUNDS`` times. In between, each learns
#: from about ``STRINGS_PER_TASK`` strings; a larger table takes more tasks.
ROUNDS, STRINGS_PER_TASK = 8, 12_000
#: One in so many strings is not learned from, but calibrates the network.
HELD = 4
#: Characters of the random strings that stand for keys of unknown services.
KEY_LETTERS = [more + string.digits for more in (
    string.ascii_letters, string.ascii_letters + "+/", string.ascii_letters + "-_", string.ascii_lowercase, string.ascii_uppercase)]
SPAN = "kind string, start int, end int, window binary"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every match of the patterns, in code points."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def window(text: str, start: int, end: int) -> bytes:
    """What the network sees: the string between marks, with its surroundings, in one byte a
    character. The windows of a long string follow each other and cover all of it."""
    before = text[max(0, start - BEFORE):start].rjust(BEFORE, "\0")
    after = text[end:end + AFTER].ljust(AFTER, "\0")
    parts = (text[at:min(end, at + INSIDE)] for at in range(start, max(start + 1, end - INSIDE + STEP), STEP))
    return "".join(f"{before}\1{part.ljust(INSIDE, chr(0))}\2{after}" for part in parts).encode("ascii", "replace")


def covered_before(spans: list[tuple], length: int) -> np.ndarray:
    """How many of a text's characters before each place lie in a span."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, [start for _, start, _ in spans], 1)
    np.add.at(edges, [end for _, _, end in spans], -1)
    return np.concatenate(([0], np.cumsum(np.cumsum(edges) > 0)))


def scan_texts(texts: pd.Series) -> pd.Series:
    """Findings of the patterns, and the candidates that they leave (without a kind), with their windows.

    An assignment's value is found whole, so no candidate reaches into one. Other findings may
    be part of a longer string, which is a candidate then."""
    found = []
    for text in texts:
        text = text or ""
        spans = pattern_spans(text)
        covered = covered_before(spans, len(text)) if spans else None
        pieces, at = [], 0
        for _, start, end in [span for span in spans if span[0] == "assign"]:
            pieces += [text[at:start], "\0" * (end - start)]
            at = end
        for match in CANDIDATE.finditer("".join([*pieces, text[at:]])):
            start, end = match.span()
            if covered is None or covered[end] - covered[start] < end - start:
                spans.append((None, start, end))
        found.append([{"kind": kind, "start": start, "end": end, "window": window(text, start, end)} for kind, start, end in spans])
    return pd.Series(found)


@dataclass
class CharacterNetwork:
    """Letter vectors, one convolution, the strongest response of each filter, and a weighted sum."""

    letters: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    width: int = 5
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    @classmethod
    def untrained(cls, rng: np.random.Generator, size: int = 8, filters: int = 24, width: int = 5) -> CharacterNetwork:
        return cls(rng.normal(0, 0.5, (128, size)).astype(np.float32),
                   rng.normal(0, 0.3, (width * size + 1, filters)).astype(np.float32),
                   rng.normal(0, 0.3, filters + 1).astype(np.float32), width)

    def values(self) -> np.ndarray:
        """All that the network has learned, in one row."""
        return np.concatenate([self.letters.ravel(), self.filters.ravel(), self.weights])

    def with_values(self, values: np.ndarray) -> CharacterNetwork:
        letters, filters, weights = np.split(np.array(values, np.float32), np.cumsum([self.letters.size, self.filters.size]))
        return replace(self, letters=letters.reshape(self.letters.shape), filters=filters.reshape(self.filters.shape), weights=weights)

    def _responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and outputs of the filters at every place."""
        vectors = self.letters[codes]
        places = codes.shape[1] - self.width + 1
        inputs = np.concatenate([vectors[:, i:i + places] for i in range(self.width)] + [np.ones((len(codes), places, 1), np.float32)], axis=2)
        return inputs, inputs @ self.filters

    def scores(self, windows: list[bytes]) -> np.ndarray:
        """Calibrated probabilities that the strings are secrets; of a long one, that of its
        likeliest window."""
        codes = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)
        first = np.cumsum([0] + [len(window) // WINDOW for window in windows[:-1]])
        raw = [np.maximum(self._responses(part)[1].max(axis=1), 0) @ self.weights[:-1] + self.weights[-1]
               for part in np.array_split(codes, len(codes) // 256 + 1)]
        return np.maximum.reduceat(1 / (1 + np.exp(-np.clip(self.slope * np.concatenate(raw) + self.shift, -30, 30))), first)

    def learn(self, codes: np.ndarray, secret: np.ndarray, rate: float) -> None:
        """One step down the gradient of the logistic loss."""
        inputs, outputs = self._responses(codes)
        best = outputs.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(outputs, best[:, None], axis=1)[:, 0], 0)
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.weights[:-1] + self.weights[-1], -30, 30))) - secret) / len(codes)
        back = error[:, None] * self.weights[:-1] * (pooled > 0)
        at_best = inputs[np.arange(len(codes))[:, None], best]
        to_letters = back[:, :, None] * self.filters.T[None, :, :-1]
        self.weights -= rate * np.append(error @ pooled, error.sum()).astype(np.float32)
        self.filters -= rate * np.einsum("nf,nfi->if", back, at_best).astype(np.float32)
        seen = codes[np.arange(len(codes))[:, None, None], best[:, :, None] + np.arange(self.width)].ravel()
        size = self.letters.shape[1]
        for i, part in enumerate(to_letters.reshape(-1, size).T):
            self.letters[:, i] -= rate * np.bincount(seen, part, len(self.letters))


def made_up_secrets(others: list[bytes], count: int) -> list[bytes]:
    """Windows of ordinary strings with random keys in their place: 16 to 64 characters, a third
    of them after a short word, as many services write them. Each string has one at least; if that
    gives less than ``count``, all have several."""
    made_up = []
    for other in others:
        draw = random.Random(other)  # equal windows get equal keys in every task
        for _ in range(-(-count // len(others)) or 1):
            key = "".join(draw.choices(draw.choice(KEY_LETTERS), k=draw.randint(16, 64)))
            if draw.random() < 1 / 3:
                key = "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 5))) + draw.choice("_-") + key
            made_up.append(other[:BEFORE + 1] + key[:INSIDE].encode().ljust(INSIDE, b"\0") + other[-AFTER - 1:])
    return made_up


def as_codes(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)


def practise(network: CharacterNetwork, found: list[bytes], made_up: list[bytes], others: list[bytes], steps: int,
             progress: tuple[float, float] = (0, 1)) -> None:
    """Teach the network secrets (found or made up) and other strings, which take turns, in ``steps`` steps.
    The steps get smaller with ``progress``, from its first value to its second. Half of the examples are shown without their surroundings, so that their own letters count too."""
    rng = np.random.default_rng(7)
    from_found = SHOWN // 4 if found and made_up else SHOWN if found else 0
    groups = [(as_codes(group), share) for group, share in ((found, from_found), (made_up, SHOWN - from_found), (others, SHOWN)) if share]
    turns = [np.concatenate([rng.permutation(len(codes)) for _ in range(-(-steps * share // len(codes)))]) for codes, share in groups]
    secret = np.repeat([1.0, 0.0], SHOWN)
    for step in range(steps):
        shown = np.concatenate([codes[turn[step * share:(step + 1) * share]] for (codes, share), turn in zip(groups, turns)])
        bare = rng.random(len(shown)) < 0.5
        shown[bare, :BEFORE] = 0
        shown[bare, -AFTER:] = 0
        done = progress[0] + (progress[1] - progress[0]) * step / steps
        network.learn(shown, secret, 0.3 * (1 - done) + 0.01)


def clear_examples(others: list[bytes], first: CharacterNetwork) -> list[bytes]:
    """The other strings may hold secrets of an unknown kind. Those that look like one to a network
    after its first steps are no examples, unless they have only letters."""
    scores = first.scores(others) if others else []
    return [other for other, score in zip(others, scores)
            if score < DOUBTFUL or other[BEFORE + 1:-AFTER - 1].rstrip(b"\0").isalpha()]


def evidence(network: CharacterNetwork, windows: list[bytes]) -> np.ndarray:
    """Log odds that the strings are secrets, rounded down to hundredths."""
    scores = np.clip(network.scores(windows).astype(float), 1e-12, 1 - 1e-12) if windows else np.zeros(0)
    return np.floor(100 * np.log(scores / (1 - scores))) / 100


def calibrated(network: CharacterNetwork, raw: np.ndarray, secret: np.ndarray, count: np.ndarray, min_recall: float) -> CharacterNetwork:
    """The network with true probabilities, and with the highest threshold that still finds ``min_recall`` of
    the secrets, by strings that it did not learn from: ``count`` strings each with the log odds ``raw``."""
    if not count[secret].sum():
        return network
    slope, shift = 1.0, 0.0
    for _ in range(200):
        error = (1 / (1 + np.exp(-np.clip(slope * raw + shift, -30, 30))) - secret) * count / count.sum()
        slope, shift = slope - 0.02 * np.sum(error * raw), shift - 0.2 * np.sum(error)
    order = np.argsort(raw[secret])
    missed = np.cumsum(count[secret][order])
    lowest = raw[secret][order][np.searchsorted(missed, int((1 - min_recall) * missed[-1]), side="right")]
    return replace(network, slope=slope, shift=shift, threshold=float(1 / (1 + np.exp(-np.clip(slope * lowest + shift, -30, 30)))))


def train(secrets: list[bytes], others: list[bytes], min_recall: float = 0.98) -> CharacterNetwork:
    """A network from examples in memory, such as strings labelled by hand."""
    network = CharacterNetwork.untrained(np.random.default_rng(7))
    learned, held = ([[w for i, w in enumerate(group) if (i % HELD == 0) == side] for group in (secrets, others)] for side in (False, True))
    if not all(learned):
        return network
    practise(network, learned[0], [], learned[1], FIRST_STEPS, (0, FIRST_STEPS / STEPS))
    others = clear_examples(learned[1], network)
    if others:
        practise(network, learned[0], [], others, STEPS - FIRST_STEPS, (FIRST_STEPS / STEPS, 1))
    raw = evidence(network, held[0] + held[1])
    return calibrated(network, raw, np.arange(len(raw)) < len(held[0]), np.ones(len(raw)), min_recall)


def taught_copies(examples: DataFrame, tasks: int, network: CharacterNetwork, first: CharacterNetwork | None, times: int,
                  progress: tuple[float, float]) -> DataFrame:
    """(strings, values): copies of the network, each taught by one task, and of how many ``examples``
    (secret, window). Each example is shown ``times`` times at least, but for those that look doubtful to
    ``first``. Without it, only the first steps are taken."""
    def teach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"secret": [], "window": []}), *batches])
        found, others = (sorted(bytes(w) for w in rows["window"][rows["secret"] == side]) for side in (True, False))
        steps = max(-(-len(others) * times // SHOWN), -(-len(found) * 4 // SHOWN)) if first else FIRST_STEPS
        made_up = made_up_secrets(others, steps * SHOWN)
        others = clear_examples(others, first) if first else others
        if others:
            copy = network.with_values(network.values())
            practise(copy, found, made_up, others, steps, progress)
            yield pd.DataFrame({"strings": [len(rows)], "values": [copy.values()]})

    return examples.repartition(tasks, "window").mapInPandas(teach, "strings long, values array<float>")


def learned_network(examples: DataFrame, min_recall: float = 0.98) -> CharacterNetwork | None:
    """A network that has learned from all ``examples`` (secret, window), but for those held back to calibrate it."""
    strings = examples.where("not secret").count()
    if not strings:
        return None
    number = F.xxhash64("window")
    held = F.pmod(number, F.lit(HELD)) == 0
    rounds = min(ROUNDS, -(-strings // STRINGS_PER_TASK))
    tasks = -(-strings // (rounds * STRINGS_PER_TASK))
    times = -(-STEPS * SHOWN * tasks // strings)

    def taught(turn: int, network: CharacterNetwork, first: CharacterNetwork | None, progress: tuple[float, float]) -> CharacterNetwork:
        part = examples.where(~held & (F.pmod(F.shiftright(number, 8), F.lit(rounds)) == turn))
        copies = taught_copies(part, tasks, network, first, times, progress).collect()
        return network.with_values(np.average([c["values"] for c in copies], axis=0, weights=[c["strings"] for c in copies])) if copies else network

    first = taught(0, CharacterNetwork.untrained(np.random.default_rng(7)), None, (0, FIRST_STEPS / STEPS))
    network = first
    for turn in range(rounds):
        network = taught(turn, network, first, (turn / rounds, (turn + 1) / rounds))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found, others = ([bytes(w) for w in rows["window"][rows["secret"] == side]] for side in (True, False))
            secrets = found + made_up_secrets(others, len(others) * -(-STEPS // strings))
            raw = evidence(network, secrets + clear_examples(others, first))
            yield pd.DataFrame({"secret": np.arange(len(raw)) < len(secrets), "raw": raw})

    counts = examples.where(held).mapInPandas(weigh, "secret boolean, raw double").groupBy("raw", "secret").count().orderBy("raw", "secret").toPandas()
    return calibrated(network, counts["raw"].to_numpy(float), counts["secret"].to_numpy(bool), counts["count"].to_numpy(float), min_recall)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans) for every row; a span is (kind, start, end) in code points.

    The network learns from all distinct findings and other strings, and from made-up secrets
    in the places of the latter; it scores every candidate over its whole length. NULL and empty texts have no spans."""
    scan = F.pandas_udf(scan_texts, f"array<struct<{SPAN}>>").asNondeterministic()
    found = saved(docs.select(F.col(doc_id).alias("doc_id"), scan(text).alias("spans")), "secret-candidates")
    examples = found.select(F.explode("spans").alias("s")).select(F.col("s.kind").isNotNull().alias("secret"), F.substring("s.window", 1, WINDOW).alias("window")).distinct()
    network = learned_network(saved(examples, "secret-examples"))

    def judge(windows: pd.Series) -> pd.Series:
        sizes = [len(row) for row in windows]
        everything = [bytes(w) for row in windows for w in row]
        secret = network.scores(everything) >= network.threshold if everything and network else np.zeros(len(everything), bool)
        return pd.Series(np.split(secret, np.cumsum(sizes)[:-1]))

    others = F.filter("spans", lambda span: span.kind.isNull())
    added = F.filter(F.zip_with(others, "secret", lambda span, secret: F.when(
        secret, F.struct(F.lit("model").alias("kind"), span.start.alias("start"), span.end.alias("end")))), lambda span: span.isNotNull())
    base = F.transform(F.filter("spans", lambda span: span.kind.isNotNull()), lambda span: F.struct(
        span.kind.alias("kind"), span.start.alias("start"), span.end.alias("end")))
    return (found.withColumn("secret", F.pandas_udf(judge, "array<boolean>")(F.transform(others, lambda span: span.window)))
            .select("doc_id", F.concat(base, added).alias("spans")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Findings per document by kind, with their places."""
    found = find_secrets(tables.read(spark, folder, "documents"))
    base = F.filter("spans", lambda span: span.kind != "model")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        rank = F.transform(spans, lambda s: F.struct(s.start, F.array_position(F.array(*map(F.lit, KINDS)), s.kind), s.end, s.kind.alias("kind")))
        return F.array_join(F.transform(F.array_sort(rank), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
