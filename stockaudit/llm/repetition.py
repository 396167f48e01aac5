"""Quality rules on repetition: how much of a text lies inside repeated
passages.

Every window of n words gets a rolling hash; a word is covered when one of
its windows occurs twice or more in the same text (the first occurrence
included). Coverage is measured in characters for several n, and for lines
that repeat an earlier line. Texts are handled whole, one at a time, so memory
follows the longest text.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

# Window length in words -> largest share of word characters that repeated
# windows of this length may cover in a kept text. Good texts that say a sentence
# twice stay below it: 999 of 1,000 cover less than 0.23 with five words, 0.12 with ten.
MAX_COVERED = {5: 0.30, 7: 0.28, 10: 0.20}
# Largest share of word characters in lines equal to an earlier line.
MAX_IN_REPEATED_LINES = 0.20
# Most symbols for each word character of a readable text. Good texts have hardly any.
MAX_SYMBOLS = 0.1
# A text needs this many words, and at most this percentage of them inside
# repeated three-word windows.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("line_share", T.DoubleType())]
    + [T.StructField(f"share_{n}", T.DoubleType()) for n in MAX_COVERED]
)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def covered(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a window of ``n`` words that occurs twice or more."""
    windows = len(word_hashes) - n + 1
    inside = np.zeros(len(word_hashes), dtype=bool)
    if windows < 2:
        return inside
    rolling = word_hashes[:windows].copy()
    for k in range(1, n):
        rolling *= _BASE
        rolling += word_hashes[k : k + windows]
    order = np.argsort(rolling)
    equal = rolling[order][1:] == rolling[order][:-1]
    starts = np.concatenate([order[1:][equal], order[:-1][equal]])
    for k in range(n):
        inside[starts + k] = True
    return inside


def text_stats(text: str | None) -> tuple:
    """The fields of ``STATS`` for one text; null and wordless texts give zeros."""
    words = WORD.findall(text or "")
    if not words:
        return (0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0, 0.0, *(0.0 for _ in MAX_COVERED))
    ids: dict[str, int] = {}
    hashes = np.array([ids.setdefault(w, len(ids)) for w in words], dtype=np.uint64) + np.uint64(1)
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    hashes *= _BASE
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    chars = int(lengths.sum())
    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_chars += sum(map(len, WORD.findall(line)))
        elif WORD.search(line):
            seen.add(line)
    shares = (float(lengths[covered(hashes, n)].sum()) / chars for n in MAX_COVERED)
    return (
        len(words), chars, sum(map(text.count, SYMBOLS)), dup_lines,
        int(covered(hashes, 3).sum()), dup_chars / chars, *shares,
    )


@F.pandas_udf(STATS)
def repetition_stats(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(text_stats, text), columns=STATS.names)


def judged(stats: Column) -> tuple[Column, Column]:
    """``base_failed`` and ``kept`` for a column of ``repetition_stats``."""
    failed = (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )
    varied = stats["line_share"] <= MAX_IN_REPEATED_LINES
    for n, most in MAX_COVERED.items():
        varied &= stats[f"share_{n}"] <= most
    return failed, ~failed & varied


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the measured counts
    and shares, ``base_failed`` and ``kept``. Null and empty texts have zero
    counts and fail. Other columns are ignored; an empty table gives none."""
    measured = docs.select("doc_id", repetition_stats("text").alias("stats"))
    failed, kept = judged(F.col("stats"))
    return measured.select("doc_id", "stats.*", failed.alias("base_failed"), kept.alias("kept"))


def keep_varied(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules and is not full of symbols,
    with all columns. Repeated rows are judged alike."""
    stats = repetition_stats(docs["text"])
    return docs.filter(judged(stats)[1] & (stats["n_symbols"] <= MAX_SYMBOLS * stats["word_chars"]))
