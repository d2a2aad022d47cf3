"""Document quality from counting rules and divergence from language references.

Each document gets two histograms: the classes of its characters and its use
of common function words. The reference of a language is the mean histogram of
its documents that pass the counting rules. A document whose Jensen-Shannon
distance to its reference is too large (markup debris, shouting, tables of
words) is rejected; short documents, whose histograms are noise, are not judged
that way."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import tables
from starload.llm.tables import saved

# The most frequent function words of some languages; their shares are part of every reference.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to a in is it that was for on are as with he be at by this",
    "es": "de la que el en y a los se del las un por con no una su para es lo",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au",
}
WORDS = sorted({word for words in COMMON_WORDS.values() for word in words.split()})
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"
CHARACTER_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", BLANKS,
    b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0xC2, 0xE0)),  # first byte of two: accented Latin, Greek, Cyrillic, Hebrew, Arabic
    bytes(range(0xE0, 0xF0)),  # first byte of three: most other scripts
    bytes(range(0xF0, 0xF5)),  # first byte of four: emoji and rare scripts
]

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "characters array<float>, words array<float>")


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.15
    max_word_distance: float = 0.17
    #: Short texts stray further by chance: these over the root of the word count are added to the limits.
    character_allowance: float = 0.8
    word_allowance: float = 1.6
    #: A language with fewer documents that pass the counting rules may be debris altogether.
    min_language_documents: int = 30


def _class_of_bytes() -> np.ndarray:
    classes = np.full(256, len(CHARACTER_CLASSES), np.uint8)  # control and continuation bytes
    for number, members in enumerate(CHARACTER_CLASSES):
        classes[list(members)] = number
    return classes


_CLASSES = _class_of_bytes()
_WORD_NUMBERS = {word.encode(): number for number, word in enumerate(WORDS)}
_WINDOW_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs more than once."""
    if len(words) <= size:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        windows = windows * _WINDOW_FACTOR + hashes[i:i + len(windows)]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(windows, repeated))
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[starts + i] = True
    return int(covered.sum())


def measure_text(text: bytes | None) -> tuple:
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    data = np.frombuffer(text, np.uint8)
    classes = np.bincount(_CLASSES[data], minlength=len(CHARACTER_CLASSES) + 1)[:-1]
    code_points = len(data) - int(((data & 0xC0) == 0x80).sum())
    common = np.bincount(np.fromiter(map(_WORD_NUMBERS.get, text.lower().split(), repeat(len(WORDS))), np.int64, len(words)),
                         minlength=len(WORDS) + 1)
    return (len(words), code_points - int(classes[3]), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            (classes / max(1, classes.sum())).astype(np.float32),
            (common / max(1, len(words))).astype(np.float32))


def measure_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(text) for text in texts],
                        columns=[field.split()[0] for field in MEASURES.split(", ")])


def _js_distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(left, right, lambda p, q: part(p, q) + part(q, p))
    total = F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _mean_histogram(column: str, bins: int) -> Column:
    return F.array(*(F.avg(F.col(column)[i]) for i in range(bins)))


def _script(characters: Column) -> Column:
    """The kind of letters that a histogram of characters holds most of."""
    ascii_letters, two_bytes, three_bytes = characters[0] + characters[1], characters[6], characters[7]
    return (F.when(three_bytes > F.greatest(ascii_letters, two_bytes), "three bytes")
            .when(two_bytes > ascii_letters, "two bytes").otherwise("ascii"))


def _most_common_list(words: Column) -> Column:
    """The language of ``COMMON_WORDS`` whose words a histogram holds most of; NULL if they are under a tenth."""
    shares = []
    for language, listed in COMMON_WORDS.items():
        members = F.array(*(F.lit(float(word in listed.split())) for word in WORDS), F.lit(0.0))
        share = F.aggregate(F.zip_with(words, members, lambda x, member: x * member), F.lit(0.0), lambda total, x: total + x)
        shares.append(F.struct(share.alias("share"), F.lit(language).alias("language")))
    most = F.array_max(F.array(*shares))
    return F.when(most.share >= 0.1, most.language)


def _usual_histograms(passed: DataFrame, min_documents: int) -> DataFrame:
    """(language, usual): the references that the documents of a language are held against.

    A named language has one, its own. One with fewer than ``min_documents`` documents
    keeps its own words, but takes the characters of each larger language of its
    script, if there is any. The row without a language has all references but those;
    it also has references from the documents without a language (grouped by
    script and common words) in scripts that no named language is written in.
    ASCII texts with few common words are no reference: most of them are debris."""
    unnamed = F.col("language").isNull()
    groups = saved(passed.select("language", "characters", "words", F.when(unnamed, _script(F.col("characters"))).alias("script"),
                                 F.when(unnamed, _most_common_list(F.col("words"))).alias("listed"))
                   .groupBy("language", "script", "listed")
                   .agg(F.count("*").alias("n"), F.struct(_mean_histogram("characters", len(CHARACTER_CLASSES)).alias("characters"),
                                                          _mean_histogram("words", len(WORDS) + 1).alias("words")).alias("usual")),
                   "language-references")
    named = groups.where(~unnamed).select("language", "n", "usual", _script(F.col("usual.characters")).alias("script"))
    larger = named.where(F.col("n") >= min_documents).groupBy("script").agg(F.collect_list("usual.characters").alias("known"))
    named = named.join(larger, "script", "left").withColumn("known", F.when(F.col("n") < min_documents, F.col("known")))
    others = groups.where(unnamed & ((F.col("script") != "ascii") | F.col("listed").isNotNull())).join(named.select("script").distinct(), "script", "left_anti")
    everything = named.where("known IS NULL").select("usual").union(others.select("usual")).agg(F.collect_list("usual").alias("usual"))
    borrowed = F.transform("known", lambda known: F.struct(known.alias("characters"), F.col("usual.words").alias("words")))
    return named.select("language", F.coalesce(borrowed, F.array("usual")).alias("usual")).union(
        everything.select(F.lit(None).cast("string").alias("language"), "usual"))


def judge(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text", lang: str = "lang",
          columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """One row per document: ``row`` (its ``columns``), the measures, ``base_failed``,
    ``character_distance``, ``word_distance`` and ``kept``.

    Every value of ``lang`` has a reference of its own, though a small language is held to
    the characters of larger ones. A document whose language
    is NULL or blank is held against all references and rejected only if it is far
    from each; its distances are those to the nearest.
    NULL text counts as empty and fails the word minimum."""
    language = F.when(F.trim(lang) != "", F.col(lang))
    measure = F.pandas_udf(measure_texts, MEASURES).asNondeterministic()  # so that filters don't run it again
    measured = saved(docs.select(F.struct(*columns).alias("row"), language.alias("language"), measure(F.col(text).cast("binary")).alias("m"))
                     .select("row", "language", "m.*")
                     .withColumn("base_failed", (F.col("n_words") < rules.min_words)
                                 | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words"))), "measured-documents")
    references = _usual_histograms(measured.where(~F.col("base_failed")), rules.min_language_documents).withColumnRenamed("language", "usual_of")
    root = F.sqrt(F.greatest("n_words", F.lit(1)))

    def compare(usual: Column) -> Column:
        characters, words = _js_distance(F.col("characters"), usual.characters), _js_distance(F.col("words"), usual.words)
        unusual = ((characters > rules.max_character_distance + rules.character_allowance / root)
                   | (words > rules.max_word_distance + rules.word_allowance / root))
        return F.struct(unusual.alias("unusual"), (characters + words).alias("total"),
                        characters.alias("character_distance"), words.alias("word_distance"))

    return (measured.join(references, F.col("language").eqNullSafe(F.col("usual_of")), "left")
            .withColumn("nearest", F.array_min(F.transform("usual", compare)))
            .withColumn("character_distance", F.col("nearest.character_distance"))
            .withColumn("word_distance", F.col("nearest.word_distance"))
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("nearest.unusual", F.lit(False)))
            .drop("language", "characters", "words", "usual_of", "usual", "nearest"))


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs, rules).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(tables.read(spark, folder, "documents"), columns=("doc_id",)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance")
