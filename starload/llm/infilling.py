"""Fill-in-the-middle: documents rearranged so that a model learns to write a middle.

A text is cut at two code points into prefix, middle and suffix, and the middle
is moved to the end, behind markers. Texts are handled as UTF-8. To find the byte
at which a code point starts, only the multibyte characters are recorded: their
positions, and the bytes they hold beyond one. A binary search there turns any
cut into bytes, so stretches of ASCII cost nothing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import tables

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ARRANGED = "n long, form string, prefix_chars long, middle_chars long, output binary"


class CodePoints:
    """Converts between code points and bytes of one UTF-8 text."""

    def __init__(self, text: bytes) -> None:
        if text.isascii():
            at = np.empty(0, np.int64)
            excess = at
        else:
            data = np.frombuffer(text, np.uint8)
            at = np.flatnonzero(data >= 0xC0)
            leads = data[at]
            excess = 1 + (leads >= 0xE0) + (leads >= 0xF0)
        self.excess_before = np.concatenate([[0], np.cumsum(excess)])
        #: Code-point positions of the multibyte characters.
        self.positions = at - self.excess_before[:-1]
        self.count = len(text) - int(self.excess_before[-1])

    def byte(self, code_point: int) -> int:
        """The byte at which a code point starts (the length of the text for its end)."""
        return code_point + int(self.excess_before[np.searchsorted(self.positions, code_point)])


def arrange(text: bytes, draws: tuple[int, int, int, int], moved_percent: int, suffix_first_percent: int) -> tuple:
    """One row of ``ARRANGED``; the four draws decide both cuts, whether to move, and the order."""
    points = CodePoints(text)
    if not text or draws[2] % 100 >= moved_percent or any(marker.encode() in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return points.count, "plain", None, None, text
    first, second = sorted(draw % (points.count + 1) for draw in draws[:2])
    start, end = points.byte(first), points.byte(second)
    prefix, middle, suffix = PREFIX.encode() + text[:start], MIDDLE.encode() + text[start:end], SUFFIX.encode() + text[end:]
    if draws[3] % 100 < suffix_first_percent:
        return points.count, "spm", first, second - first, suffix + prefix + middle
    return points.count, "psm", first, second - first, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id with its code points, form, cuts and rearranged text (``output``).

    Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and
    ``plain``: a share of the texts, empty and NULL ones, and those that hold a
    marker, stay as they are, with NULL cuts. Cuts and form are drawn from a hash of
    seed and id, so a document is arranged alike in every run; repeated ids draw
    alike, and so do all documents without one. Texts of any length are cut in
    whole; other columns are left out."""
    def arranged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in ARRANGED.split(", ")]
        for texts, hashes in batches:
            rows = [arrange(content or b"", tuple(int(digest[i:i + 8], 16) for i in range(0, 32, 8)), moved_percent, suffix_first_percent)
                    for content, digest in zip(texts, hashes)]
            yield pd.DataFrame(rows, columns=columns).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    arrangement = F.pandas_udf(arranged, ARRANGED)
    return (docs.select(F.col(doc_id), arrangement(F.col(text).cast("binary"), draws).alias("arranged"))
            .select(doc_id, "arranged.*").withColumn("output", F.col("output").cast("string")))


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one. Each marker occurs once in it."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cuts, with digests of its rearranged text and of the text rebuilt from that."""
    arranged = fill_in_middle(tables.read(spark, folder, "documents"))
    rebuilt = restored(F.col("output"), F.col("form"))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                           F.sha2(rebuilt.cast("binary"), 256).alias("restored_sha256"))
