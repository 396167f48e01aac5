"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts up to three bytes long, with the
counts of the bytes that follow them. A byte's probability comes from the
longest context that was seen; if the byte never followed it, an escape
probability (distinct followers over occurrences plus distinct followers)
leads to the next shorter context, and in the end to a uniform choice. The
counts are frozen after training. A text belongs to the language that encodes
it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds of the training sample: rows per language, and characters of a text
# that may enter it (longer texts are left out of training, not cut). A language
# with longer texts only is learned from those, up to as many characters in total.
TRAINING_ROWS = 2_000
TRAINING_CHARS = 20_000
ORDER = 3
# Bytes scored at once.
WINDOW = 1 << 18
UNKNOWN = "und"


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes, each text after ``ORDER`` zero bytes, and the texts' starts."""
    lengths = np.array([len(t) + ORDER for t in texts])
    return np.frombuffer(b"".join(bytes(ORDER) + t for t in texts), np.uint8), np.cumsum(lengths) - lengths


class LanguageModel:
    """Context trees of several languages, built from the counts of each byte
    after the three bytes before it."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        self.languages, self.counts = languages, counts

    @cached_property
    def tables(self) -> tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]:
        """Byte classes; their number; code lengths by two bytes of context; the
        number of each context of three; and code lengths by that number."""
        quads = np.concatenate([g for g, _ in self.counts])
        used = np.unique([(quads >> s) & 255 for s in (0, 8, 16, 24)])
        used = used[used > 0]
        classes = np.zeros(256, np.int64)
        classes[used] = np.arange(1, len(used) + 1)
        width = len(used) + 1

        def recoded(grams: np.ndarray) -> list[np.ndarray]:
            return [classes[(grams >> s) & 255] for s in (24, 16, 8, 0)]

        a, b, c, _ = recoded(quads)
        contexts, numbers = np.unique((a * width + b) * width + c), np.zeros(width**3, np.int32)
        numbers[contexts] = np.arange(1, len(contexts) + 1)
        short = np.empty((width**3, len(self.languages)), np.float32)
        long = np.zeros(((len(contexts) + 1) * width, len(self.languages)), np.float32)
        for k, (grams, times) in enumerate(self.counts):
            a, b, c, d = recoded(grams)
            chances = np.full(width, 1 / 256)
            for places in ((), (c,), (b, c), (a, b, c)):
                at = np.zeros(len(grams), np.int64)
                for place in places:
                    at = at * width + place
                rows = width ** len(places)
                if len(places) == ORDER:
                    at, rows = numbers[at].astype(np.int64), len(contexts) + 1
                    below = np.zeros((rows, width))
                    below[1:] = chances.reshape(-1, width)[contexts % width**2]
                else:
                    below = np.tile(chances.reshape(-1, width), (rows // max(1, chances.size // width), 1))
                seen = np.bincount(at * width + d, times, rows * width).reshape(rows, width)
                total, distinct = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
                known = np.maximum(total + distinct, 1)
                chances = np.where(seen > 0, seen / known, np.where(total > 0, distinct / known, 1) * below)
                if len(places) == 2:
                    short[:, k] = -np.log2(chances.ravel())
            long[:, k] = -np.log2(np.maximum(chances.ravel(), 1e-30))
        return classes, width, short, numbers, long

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes in each language."""
        classes, width, short, numbers, long = self.tables
        data, starts = _joined(texts)
        symbols = classes[data]
        bits = np.zeros((len(texts), len(self.languages)))
        owner = np.searchsorted(starts, np.arange(0, len(data), WINDOW), side="right") - 1
        for at, first in zip(range(0, len(data), WINDOW), owner, strict=True):
            part = symbols[max(0, at - ORDER) : at + WINDOW]
            lead = min(at, ORDER)
            part = np.concatenate([np.zeros(ORDER - lead, np.int64), part])
            a, b, c, d = (part[k : len(part) - ORDER + k] for k in range(4))
            pair = b * width + c
            number = numbers[a * width * width + pair]
            cost = np.where((number > 0)[:, None], long[number * width + d], short[pair * width + d])
            last = np.searchsorted(starts, at + len(cost), side="left")
            edges = np.maximum(starts[first:last] - at, 0)
            # The zero bytes before a text are no part of it.
            for k in range(ORDER):
                pads = starts[first:last] + k - at
                cost[pads[(pads >= 0) & (pads < len(cost))]] = 0
            bits[first:last] += np.add.reduceat(cost.astype(np.float64), edges)
        return bits

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its posterior probability; ``und`` for a text without letters."""
        worded = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        found = [(UNKNOWN, 0.0)] * len(texts)
        if worded and self.languages:
            bits = self.code_lengths([texts[i].encode("utf-8", "replace") for i in worded])
            best = bits.argmin(1)
            shares = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            for i, k, share in zip(worded, best, shares, strict=True):
                found[i] = (self.languages[k], float(share))
        return found


def _count_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, group in batch.groupby("lang"):
            data, starts = _joined([t.encode("utf-8", "replace") for t in group["text"]])
            data = data.astype(np.int64)
            grams = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
            grams, times = np.unique(grams[grams & 255 > 0], return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": grams, "times": times})


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``rows`` texts of each ``lang`` of ``labelled`` (``text``,
    ``lang``), chosen by a hash of the text. Rows with a null take no part."""
    size, place = F.length("text"), F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    usable = labelled.filter(F.col("lang").isNotNull() & (size > 0)).select("lang", "text", place.alias("place"))
    short = size <= TRAINING_CHARS
    sizes = usable.groupBy(F.col("lang").alias("of")).agg(
        F.count_if(short).alias("short"), F.sum(size).alias("chars"), F.min("place").alias("least")
    )
    few = F.col("place") * F.col("chars") < rows * TRAINING_CHARS
    chosen = F.when(F.col("short") > 0, short & (F.col("place") * F.col("short") < rows)).otherwise(
        few | (F.col("place") == F.col("least"))
    )
    sample = usable.join(F.broadcast(sizes), F.col("lang") == F.col("of")).filter(chosen)
    counted = (
        sample.select("lang", "text").mapInPandas(_count_contexts, "lang string, gram long, times long")
        .groupBy("lang", "gram").agg(F.sum("times").alias("times")).toPandas()
    )
    groups = [(lang, g.sort_values("gram")) for lang, g in counted.groupby("lang")]
    return LanguageModel(
        [lang for lang, _ in groups],
        [(g["gram"].to_numpy(np.int64), g["times"].to_numpy(np.float64)) for _, g in groups],
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``lang_pred`` and ``score``,
    the posterior probability of that language. Whole texts are scored. A text
    that is null or has no letter gets ``und`` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(text.tolist()), columns=["lang_pred", "score"])

    return docs.select("doc_id", predicted("text").alias("found")).select("doc_id", "found.*")


def held_out_report(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled ``docs``, by a checksum of
    ``doc_id``, and predict all of them; ``held_out`` marks the last quarter,
    on which accuracy can be measured."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.filter(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
