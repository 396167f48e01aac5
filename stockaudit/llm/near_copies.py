"""Similarity join of documents on the Jaccard similarity of their five-word
runs, with Bayesian pruning of MinHash candidates.

1. Texts with equal sets of runs form one class, so copies are compared once.
2. MinHash values in bands bring similar classes into common buckets. Within a
   bucket the values of two classes are compared portion by portion. A pair is
   dropped as soon as the posterior probability that its similarity reaches the
   threshold falls below a tolerance. Of the pairs that stay, a bucket passes on
   no more than a spanning tree.
3. Classes that hang together are compared exactly, on their sets of runs.

Large buckets and groups are cut into blocks, and the blocks are compared in
pairs, each in a task of bounded size that returns one row per class. No list of
pairs is ever written.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockaudit.functions.joins import materialize
from stockaudit.llm.components import components
from stockaudit.llm.words import runs, word_hashes

RUN = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
# MinHash values compared at once, and the posterior probability of reaching
# the threshold below which a pair is dropped.
PORTION = 20
TOLERANCE = 1e-6
# Classes in a block of a bucket or group, and runs in a block of a group.
BLOCK_CLASSES = 1_000
BLOCK_RUNS = 1_000_000

SKETCH = T.StructType(
    [T.StructField("copies", T.StringType()), T.StructField("hashes", T.BinaryType()), T.StructField("n_runs", T.LongType())]
)
EDGES = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("a", "b")]))
LINKS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("id", "least", "links")]))

_PLACES = np.random.default_rng(7).integers(1, 2**63, (2, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)


def run_set(text: str | None) -> np.ndarray:
    return np.unique(runs(word_hashes(text), RUN))


def min_hashes(values: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` under each of the hash functions, as 16 bits."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(values), 4096):
        part = values[at : at + 4096, None] * _PLACES[0] + _PLACES[1]
        np.minimum(least, part.min(0), out=least)
    return (least >> np.uint64(20)).astype(np.uint16)


def least_matches() -> list[int]:
    """For each number of compared values, the matches a pair needs to stay. With
    a uniform prior the similarity follows a beta distribution, whose tail is a
    sum of binomial terms."""
    needed = []
    for seen in range(PORTION, BANDS * ROWS + 1, PORTION):
        chances = [math.comb(seen + 1, m) * SIMILARITY**m * (1 - SIMILARITY) ** (seen + 1 - m) for m in range(seen + 2)]
        needed.append(next(m for m in range(seen + 1) if sum(chances[: m + 1]) >= TOLERANCE))
    return needed


def trees(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``size`` positions is linked with."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


@F.pandas_udf(SKETCH)
def sketch(text: pd.Series) -> pd.DataFrame:
    rows = []
    for t in text:
        values = run_set(t)
        name = xxhash.xxh3_128_hexdigest(values.tobytes()) if len(values) else None
        rows.append((name, min_hashes(values).tobytes() if len(values) else None, len(values)))
    return pd.DataFrame(rows, columns=SKETCH.names)


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_keys(hashes: pd.Series) -> pd.Series:
    """One key per band, for its number and its MinHash values."""
    width = 2 * ROWS
    return hashes.map(
        lambda h: [xxhash.xxh3_64_intdigest(h[k * width : (k + 1) * width], seed=k) - 2**63 for k in range(BANDS)]
    )


@F.pandas_udf(EDGES)
def surviving(ids: pd.Series, hashes: pd.Series, sides: pd.Series, two_blocks: pd.Series) -> pd.Series:
    """A spanning tree of the pairs in each bucket that are not dropped."""
    needed, result = least_matches(), []
    for own, packed, side, two in zip(ids, hashes, sides, two_blocks, strict=True):
        values = np.frombuffer(b"".join(packed), np.uint16).reshape(len(own), -1).T.copy()
        a, b = np.triu_indices(len(own), 1)
        if two:
            side = np.asarray(side)
            across = side[a] != side[b]
            a, b = a[across], b[across]
        matches = np.zeros(len(a), dtype=np.int64)
        for at, least in zip(range(0, BANDS * ROWS, PORTION), needed, strict=True):
            for value in values[at : at + PORTION]:
                matches += value[a] == value[b]
            stay = matches >= least
            a, b, matches = a[stay], b[stay], matches[stay]
        label = trees(len(own), a, b)
        result.append([(int(own[i]), int(own[j])) for i, j in enumerate(label) if i != j])
    return pd.Series(result)


def shared_runs(sets: list[np.ndarray]) -> np.ndarray:
    """How many runs each two of ``sets`` have in common."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    last = column[-1] + 1 if len(column) else 0
    for low, high in pairwise([*range(0, last, 2048), last]) if last else ():
        part = slice(*np.searchsorted(column, (low, high)))
        held = np.zeros((len(sets), high - low), dtype=np.float32)
        held[owner[part], column[part] - low] = 1
        shared += held @ held.T
    return shared


@F.pandas_udf(LINKS)
def verified(
    ids: pd.Series, sets: pd.Series, counts: pd.Series, sides: pd.Series, two_blocks: pd.Series
) -> pd.Series:
    """Per class of a block its exact links: how many documents it is similar to,
    and the smallest class it hangs together with."""
    result = []
    for own, packed, documents, side, two in zip(ids, sets, counts, sides, two_blocks, strict=True):
        values = [np.frombuffer(p, np.uint64) for p in packed]
        sizes = np.array(list(map(len, values)), dtype=np.float64)
        shared = shared_runs(values).astype(np.float64)
        similar = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
        np.fill_diagonal(similar, False)
        if two:
            side = np.asarray(side)
            similar &= side[:, None] != side[None, :]
        label = trees(len(own), *np.nonzero(similar))
        links = similar @ np.asarray(documents, dtype=np.int64)
        result.append([(int(i), int(own[k]), int(n)) for i, k, n in zip(own, label, links, strict=True)])
    return pd.Series(result)


def _blocks(rows: DataFrame, group: str, blocks: Column, *columns: str) -> DataFrame:
    """``rows`` brought together by ``group`` as lists of ``columns``. A group of
    several blocks gives a row for each block and each two blocks; ``two_blocks``
    marks the latter, in which ``side`` tells the two apart. One may be empty."""
    cut = rows.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("long"))
    dealt = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    side = ((F.col("low") != F.col("high")) & (F.col("own") == F.col("high"))).alias("side")
    return (
        dealt.groupBy(group, "low", "high")
        .agg(F.collect_list(F.struct(*columns, side)).alias("all"))
        .filter(F.size("all") > 1)
        .select(*(F.col(f"all.{c}").alias(c) for c in (*columns, "side")), (F.col("low") != F.col("high")).alias("two_blocks"))
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every row of ``docs`` (``doc_id``, ``text``) with ``class_id``,
    the smallest ``doc_id`` of the documents that it hangs together with, and
    ``n_links``, the number of documents whose similarity with it is at least
    0.8. Copies count as links.

    A text of fewer than five words has one run of all its words. Texts without
    words, null ones included, are similar to none. Rows that share a ``doc_id``
    are taken as one document; rows without one have no class and no links."""
    named = docs.filter(F.col("doc_id").isNotNull())
    sketched = materialize(named.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"))
    classes = materialize(
        sketched.filter("n_runs > 0").groupBy("copies")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("documents"),
             F.any_value("hashes").alias("hashes"), F.any_value("n_runs").alias("n_runs"))
    )
    banded = classes.select("id", F.explode(band_keys("hashes")).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    found = banded.join(shared, "bucket").join(classes.select("id", "hashes"), "id")
    kept = _blocks(found, "bucket", F.ceil(F.col("size") / BLOCK_CLASSES), "id", "hashes").select(
        F.explode(surviving("id", "hashes", "side", "two_blocks")).alias("edge")
    )
    groups = components(kept.select("edge.a", "edge.b"))

    @F.pandas_udf("binary")
    def packed_runs(text: pd.Series) -> pd.Series:
        return text.map(lambda t: run_set(t).tobytes())

    members = groups.join(classes.drop("hashes"), F.col("node") == F.col("id"))
    needed = F.greatest(F.ceil(F.sum("n_runs") / BLOCK_RUNS), F.ceil(F.count("*") / BLOCK_CLASSES))
    sizes = members.groupBy("component").agg(needed.alias("group_blocks"))
    compared = members.join(sizes, "component").join(
        named.select(F.col("doc_id").alias("id"), "text"), "id"
    ).withColumn("runs", packed_runs("text"))
    blocks = _blocks(compared, "component", F.col("group_blocks"), "id", "runs", "documents")
    links = materialize(
        blocks.select(F.explode(verified("id", "runs", "documents", "side", "two_blocks")).alias("link")).select("link.*")
    )
    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    named_classes = (
        classes.join(linked, "id", "left").join(joined, F.col("id") == F.col("node"), "left")
        .select("copies", F.coalesce("component", "id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("documents") - 1).alias("n_links"))
    )
    alone = docs.filter(F.col("doc_id").isNull())
    return (
        sketched.join(named_classes, "copies", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
        .unionByName(alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each class the document with the smallest
    ``doc_id`` stays, once, with all its columns. Rows without ``doc_id`` stay."""
    first = similar_documents(docs).filter("doc_id = class_id").select(F.col("doc_id").alias("class_id")).distinct()
    with_id = docs.filter(docs["doc_id"].isNotNull())
    stay = with_id.join(first, with_id["doc_id"] == first["class_id"], "left_semi").dropDuplicates(["doc_id"])
    return stay.unionByName(docs.filter(docs["doc_id"].isNull()))
