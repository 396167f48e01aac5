"""Passages that documents share, exactly or with small changes, by collinear
chaining.

Every place in a text gives a seed, a hash of some of the words that follow, and
half of the seeds are kept. A seed that several documents hold links each of them to the first one, so the
links grow with the documents, not with their pairs. Two linked
documents are then read side by side: equal stretches that follow each other in
both texts are chained, with a cost for gaps and a Fenwick tree for the best
chain to continue, and each chain is extended and aligned word by word. A chain
that bridges too much different text is split at its widest gaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockaudit.functions.joins import materialize
from stockaudit.llm.words import mixed, runs, word_hashes

# A seed is made of the words at these places from its start. With gaps between
# them, passages with changed words keep more of their seeds than with as many
# words in a row, and common phrases make fewer.
SEED_PLACES = (0, 1, 3, 6, 7, 10)
# Equal words in a row that a comparison of two texts starts from. Among 50 words
# with every fifth one changed there are no more.
LEAST_MATCH = 4
MIN_WORDS = 50
MIN_EQUAL = 0.8
# What a word of gap in one of the texts costs, in equal words.
GAP_COST = 1 / 4
# What a different word costs an extension. The first is for passages that end in
# changed words. Where it extends too far, the second keeps the share of equal words.
MISMATCHES = (1 / 2, 4)
# An extension ends when it has lost so much from its best point.
DROP = 12
# Shorter passages from this length on show which later documents may share a longer
# one with each other.
PARTIAL_WORDS = 40
# Pairs that are found late, whose ids are sent to all tasks to pick their texts; more
# of them are shuffled.
BROADCAST_PAIRS = 1_000_000
# Later documents that are compared with a first one at once.
PORTION = 16

PASSAGES = T.ArrayType(
    T.StructType(
        [T.StructField("doc_id", T.LongType())]
        + [T.StructField(c, T.IntegerType()) for c in ("start", "end", "first_start", "first_end", "equal_words")]
    )
)
# The fields of ``PASSAGES`` after the document.
Passage = tuple[int, int, int, int, int]


class Match(NamedTuple):
    """``size`` equal words at ``x`` in one text and ``y`` in the other."""

    x: int
    y: int
    size: int


def distinct_seeds(words: np.ndarray) -> np.ndarray:
    """Each seed of a text once. Every second seed is left out, by its value, so that
    texts with a common passage keep the same ones."""
    if len(words) < MIN_WORDS:
        return np.empty(0, np.uint64)
    size = len(words) - SEED_PLACES[-1]
    found = np.zeros(size, np.uint64)
    for place in SEED_PLACES:
        found = mixed(found + words[place : place + size])
    return np.unique(found[found % np.uint64(2) == 0])


class Sorted:
    """The words of a text, with its runs in order of their hashes: first those of
    ``LEAST_MATCH`` words, then each time twice as many. Made when first needed."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._hashes = runs(words, LEAST_MATCH) if len(words) >= LEAST_MATCH else words[:0]
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []

    def level(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of the runs, and their hashes."""
        while len(self._levels) <= k:
            if self._levels:
                self._hashes = doubled(self._hashes, LEAST_MATCH << len(self._levels) - 1)
            order = np.argsort(self._hashes, kind="stable")
            self._levels.append((order, self._hashes[order]))
        return self._levels[k]


def doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of runs of twice ``size`` words, from those of ``size``."""
    return mixed(hashes[:-size] * np.uint64(3) + hashes[size:])


def equal_stretches(a: np.ndarray, first: Sorted) -> list[Match]:
    """Stretches of at least ``LEAST_MATCH`` words of ``a`` that ``first`` holds too,
    from left to right. Each is matched where ``first`` agrees with it longest, and of
    several such places with the one nearest to the previous match's continuation.
    So every occurrence in ``a`` has a match, however often ``first`` holds it."""
    b, size, offset = first.words, LEAST_MATCH, 0
    if min(len(a), len(b)) < size:
        return []
    own = runs(a, size)
    low, high, longest = (np.zeros(len(own), dtype=np.int64) for _ in range(3))
    places = []
    while True:
        order, ranked = first.level(len(places))
        left, right = np.searchsorted(ranked, own), np.searchsorted(ranked, own, side="right")
        held = np.flatnonzero(left < right)
        low[held], high[held], longest[held] = left[held] + offset, right[held] + offset, size
        places.append(order)
        offset += len(order)
        if not len(held) or min(len(own), len(order)) <= size:
            break
        own = doubled(own, size)
        size *= 2
    place = np.concatenate(places)
    found, free, shift = [], 0, 0
    for x in np.flatnonzero(longest).tolist():
        if x < free:
            continue
        options = place[low[x] : high[x]]
        k = int(np.searchsorted(options, x + shift))
        y = min(map(int, options[max(0, k - 1) : k + 1]), key=lambda o: abs(o - x - shift))
        most = min(2 * int(longest[x]), len(a) - x, len(b) - y)
        differs = a[x : x + most] != b[y : y + most]
        length = int(differs.argmax()) if differs.any() else most
        found.append(Match(x, y, length))
        free, shift = x + length, y - x
    return found


def chains(matches: list[Match]) -> list[list[Match]]:
    """The best chain from each start, of ``matches`` sorted by ``x``. A chain's
    score is its number of words less the cost of its gaps. That cost is a
    difference of sums of positions, so the best predecessor is the highest score
    plus own position among matches further left in both texts: a prefix maximum."""
    ranks = np.unique([m.y for m in matches], return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (int(ranks.max(initial=0)) + 1)
    score, root, before = [0.0] * len(matches), list(range(len(matches))), [-1] * len(matches)
    ends: dict[int, int] = {}
    for i, (x, y, size) in enumerate(matches):
        best, k = (-np.inf, -1), int(ranks[i]) - 1
        while k > 0:
            best = max(best, tree[k])
            k -= k & -k
        gained = best[0] - GAP_COST * (x + y)
        score[i] = size + max(0.0, gained)
        if gained > 0:
            before[i], root[i] = best[1], root[best[1]]
        entry, k = (score[i] + GAP_COST * (x + y + 2 * size), i), int(ranks[i])
        while k < len(tree):
            tree[k] = max(tree[k], entry)
            k += k & -k
        if score[i] >= score[ends.get(root[i], i)]:
            ends[root[i]] = i
    result = []
    for i in ends.values():
        chain = []
        while i >= 0:
            chain.append(matches[i])
            i = before[i]
        result.append(chain[::-1])
    return result


def reach(equal: np.ndarray, mismatch: float) -> int:
    """How far words that are equal or not extend a passage."""
    size = 64
    while True:
        gains = np.cumsum(np.where(equal[:size], 1, -mismatch))
        lost = np.maximum.accumulate(np.maximum(gains, 0)) - gains >= DROP
        if lost.any() or size >= len(equal):
            break
        size *= 4
    stop = int(np.argmax(lost)) if lost.any() else len(gains)
    return int(np.argmax(gains[:stop])) + 1 if stop and gains[:stop].max() > 0 else 0


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, all of one row's cells at once
    as the bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    whole = (1 << len(a)) - 1
    row = whole
    for word in b.tolist():
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & whole
    return len(a) - row.bit_count()


def dense_parts(
    a: np.ndarray, b: np.ndarray, chain: list[Match], free: int, least: int
) -> Iterator[Passage]:
    """The passages of a chain with at least ``least`` words. A part with too few equal words is split at its
    widest gap, and both sides are tried again. None starts before ``free``."""
    parts = [(chain, (free, 0), (len(a), len(b)))]
    while parts:
        part, low, high = parts.pop()
        (x, y, _), last = part[0], part[-1]
        end_x, end_y = last.x + last.size, last.y + last.size
        before = max(0, min(x - low[0], y - low[1]))
        after = max(0, min(high[0] - end_x, high[1] - end_y))
        tried = 0
        for mismatch in MISMATCHES:
            left = reach(a[x - before : x][::-1] == b[y - before : y][::-1], mismatch)
            right = reach(a[end_x : end_x + after] == b[end_y : end_y + after], mismatch)
            span = (x - left, end_x + right, y - left, end_y + right)
            length = max(span[1] - span[0], span[3] - span[2])
            if length < least or length == tried:
                continue
            equal = equal_words(a[span[0] : span[1]], b[span[2] : span[3]])
            if equal >= MIN_EQUAL * length:
                yield (*span, equal)
                break
            tried = length
        else:
            if len(part) > 1:
                gaps = [max(n.x - m.x - m.size, n.y - m.y - m.size) for m, n in pairwise(part)]
                cut = gaps.index(max(gaps)) + 1
                one, two = part[cut - 1], part[cut]
                parts.append((part[cut:], (one.x + one.size, one.y + one.size), high))
                parts.append((part[:cut], low, (two.x, two.y)))


def common_passages(text: str, first: str) -> list[Passage]:
    """Word ranges (end exclusive) of ``text`` and ``first`` that hold the same
    passage, with the number of equal words."""
    return common_ranges(word_hashes(text), Sorted(word_hashes(first)), (MIN_WORDS,))


def common_ranges(a: np.ndarray, first: Sorted, lengths: tuple[int, ...]) -> list[Passage]:
    """The same for word hashes, and for the first of ``lengths`` of which there are
    passages."""
    b = first.words
    if len(a) == len(b) and (a == b).all():
        return [(0, len(a), 0, len(b), len(a))] if len(a) >= lengths[-1] else []
    whole = equal_stretches(a, first)
    for least in lengths:
        found: list[Passage] = []
        matches = whole if sum(m.size for m in whole) >= least / 4 else []
        while matches:
            new: list[Passage] = []
            for chain in chains(matches):
                free = max((f[1] for f in found + new if f[1] <= chain[0].x), default=0)
                new += dense_parts(a, b, chain, free, least)
            found += new
            covered = np.zeros(len(a) + 1, dtype=bool)
            for start, end, *_ in new:
                covered[start:end] = True
            matches = [m for m in matches if not covered[m.x]] if new else []
        if found:
            return sorted(found)
    return []


@F.pandas_udf(PASSAGES)
def _compared(ids: pd.Series, texts: pd.Series) -> pd.Series:
    """The passages of a first document with each later one, or what is nearly one."""
    result = []
    for own, held in zip(ids, texts, strict=True):
        first, found = Sorted(word_hashes(held[0])), []
        for doc_id, text in zip(own[1:], held[1:], strict=True):
            if doc_id > own[0]:
                ranges = common_ranges(word_hashes(text), first, (MIN_WORDS, PARTIAL_WORDS))
                found += [(doc_id, *r) for r in ranges]
        result.append(found)
    return pd.Series(result, dtype=object)


def _passages(pairs: DataFrame, named: DataFrame) -> DataFrame:
    """Compare the documents of ``pairs`` (``doc_id``, ``first_doc_id``). The later ones
    are brought to the first one in portions, each with its text once."""
    portions = pairs.groupBy("first_doc_id").agg(F.ceil(F.count("*") / PORTION).alias("portions"))
    portion = F.struct("first_doc_id", F.pmod(F.xxhash64("doc_id"), "portions").alias("number")).alias("portion")
    dealt = pairs.join(portions, "first_doc_id").select(portion, "doc_id")
    sides = dealt.union(dealt.select("portion", "portion.first_doc_id").distinct())
    together = (
        named.join(sides, "doc_id").groupBy("portion")
        .agg(F.array_sort(F.collect_list(F.struct("doc_id", "text"))).alias("texts"))
    )
    found = together.select("portion.first_doc_id", F.explode(_compared("texts.doc_id", "texts.text")).alias("found"))
    return materialize(found.select(
        "found.doc_id", "found.start", "found.end", "first_doc_id", "found.first_start", "found.first_end", "found.equal_words"
    ))


def shared_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of at least 50 words that a document of ``docs``
    (``doc_id``, ``text``) shares with an earlier one, four words in five equal:
    ``doc_id``, ``start`` and ``end`` in words, ``first_doc_id``, ``first_start``,
    ``first_end``, ``equal_words``. Earlier means a smaller ``doc_id``.

    Null, empty and shorter texts share none, and rows without ``doc_id`` take no
    part. Rows with the same ``doc_id`` are not compared with each other."""

    @F.pandas_udf("array<long>")
    def seed_set(text: pd.Series) -> pd.Series:
        return text.map(lambda t: distinct_seeds(word_hashes(t)).view(np.int64))

    named = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    held = named.select("doc_id", F.explode(seed_set("text")).alias("seed"))
    # One shared seed is enough: where a still earlier document holds most of a
    # passage, few of its seeds lead to the first one that holds it whole.
    holders = Window.partitionBy("seed").orderBy("doc_id")
    pairs = materialize(
        held.select("doc_id", F.first("doc_id").over(holders).alias("first_doc_id"))
        .filter("doc_id > first_doc_id").distinct()
    )
    found = _passages(pairs, named)
    whole = F.greatest(F.col("end") - F.col("start"), F.col("first_end") - F.col("first_start")) >= MIN_WORDS

    # Two documents may share a passage of which a still earlier one holds a little
    # less than counts. They meet at their place in that one.
    places = F.explode(F.array_distinct(F.array(*(F.floor(c / MIN_WORDS) for c in (F.col("first_start"), F.col("first_end") - 1)))))
    siblings = Window.partitionBy("first_doc_id", "place").orderBy("doc_id")
    more = (
        found.filter(~whole).select("doc_id", "first_doc_id", places.alias("place"))
        .select("doc_id", F.first("doc_id").over(siblings).alias("first_doc_id"))
        .filter("doc_id > first_doc_id").distinct().join(pairs, ["doc_id", "first_doc_id"], "left_anti")
    )
    more = materialize(more)
    if more.isEmpty():
        return found.filter(whole)
    either = more.select("doc_id").union(more.select("first_doc_id")).distinct()
    if more.count() <= BROADCAST_PAIRS:
        either = F.broadcast(either)
    return found.unionByName(_passages(more, named.join(either, "doc_id", "left_semi"))).filter(whole)
