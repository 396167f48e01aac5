"""Exact top-k search by inner product, in three phases with one uniform
threshold.

A vector's dimensions are cut into slices, and a query's score is the sum of
its slices' partial scores. Vectors and queries are dealt over a grid of
blocks of bounded size.

1. Every block sends, for each query, the best scores among the heads of its
   slices' score lists. The k-th best of them is a safe cutoff.
2. The cutoff goes back to every block with the queries. A vector whose
   partial scores all lie below cutoff / slices can't reach it; every other
   one has an entry at or above that threshold in some slice's list.
3. The remaining slices of those entries are added, and those that reach the
   cutoff are ranked.

Scores are integers, exact at any size: floating point is used only where all
sums stay below 2^53.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 10
SLICES = 2
# Vector components in a block; the grid grows with the table, the blocks don't.
BLOCK_VALUES = 1 << 20
# Scores held at once while a block is worked through.
SCORES_AT_ONCE = 1 << 21
SCALE = 1024
LONG = 2**63 - 1


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.floor(np.stack(vectors).astype(np.float64) * SCALE)


def _partials(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Each slice's partial scores, one row per query."""
    most = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1]
    if not most < 2**53:
        queries, vectors = (np.vectorize(int, otypes=[object])(m) for m in (queries, vectors))
    cuts = np.array_split(np.arange(queries.shape[1]), SLICES)
    return [queries[:, c] @ vectors[:, c].T for c in cuts if len(c)]


def _blocks(queries: pd.DataFrame, vectors: pd.DataFrame):
    """The queries of a grid cell in portions, with the partial scores and a
    mask of each query's own vector."""
    if queries.empty or vectors.empty:
        return
    step = max(1, SCORES_AT_ONCE // len(vectors))
    matrix, ids = _matrix(vectors["vector"]), vectors["vec_id"].to_numpy()
    for at in range(0, len(queries), step):
        part = queries.iloc[at : at + step]
        own = part["query_id"].to_numpy()[:, None] == ids[None, :]
        yield part, ids, _partials(_matrix(part["query"]), matrix), own


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    return np.array(sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:k], dtype=np.int64)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names)


def _local_heads(k: int):
    def heads(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for part, ids, partials, own in _blocks(queries, vectors):
            total = sum(partials)
            for i, query in enumerate(part["query_id"]):
                allowed = np.flatnonzero(~own[i])
                heads = [allowed[np.argsort(-p[i][allowed], kind="stable")[:k]] for p in partials]
                listed = np.unique(np.concatenate(heads))
                best = sorted((int(total[i][j]) for j in listed), reverse=True)[:k]
                rows += [(query, max(-LONG, min(LONG, s))) for s in best]
        return _frame(rows, ["query_id", "score"])

    return heads


def _sufficient(k: int):
    def entries(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for part, ids, partials, own in _blocks(queries, vectors):
            for i, (query, cutoff) in enumerate(zip(part["query_id"], part["cutoff"], strict=True)):
                enough = ~own[i]
                if not pd.isna(cutoff) and abs(int(cutoff)) < LONG:
                    enough &= np.logical_or.reduce([p[i] * len(partials) >= int(cutoff) for p in partials]).astype(bool)
                listed = np.flatnonzero(enough)
                total = sum(p[i][listed] for p in partials)
                best = _best(total, ids[listed], k)
                rows += [(query, ids[listed[j]], max(-LONG, min(LONG, int(total[j])))) for j in best]
        return _frame(rows, ["query_id", "vec_id", "score"])

    return entries


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """For each row of ``queries`` its ``k`` highest-scoring rows of
    ``vectors`` (both ``vec_id``, ``embedding``), its own id excluded:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``. Ties go to the smaller
    ``vec_id``; fewer rows than ``k`` are all returned.

    Vectors that are null or empty, or that hold a null or non-finite
    component, take no part, nor do rows without an id. Only vectors of equal
    length are compared. An id that occurs more than once counts once, with its
    greatest vector. Scores beyond the range of a long are set to its end."""
    clean = [
        df.filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("vector"))
        for df in (vectors, queries)
    ]
    counts = [df.select("vec_id").distinct().count() for df in (vectors, queries)]
    width = F.size("vector")
    rows, columns = (F.greatest(F.ceil(width * F.lit(n) / BLOCK_VALUES), F.lit(1)).cast("int") for n in counts)
    place = F.xxhash64("vec_id")

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    cells = ["width", "row", "column"]
    all_vectors = (
        clean[0].withColumns({"width": width, "row": F.pmod(place, rows).cast("int")})
        .withColumn("column", every(columns)).groupBy(*cells)
    )
    dealt = clean[1].withColumns({"width": width, "column": F.pmod(place, columns).cast("int")})
    asked = dealt.withColumn("row", every(rows)).withColumnsRenamed({"vec_id": "query_id", "vector": "query"})

    heads = asked.groupBy(*cells).cogroup(all_vectors).applyInPandas(_local_heads(k), "query_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (
        heads.withColumn("at", F.row_number().over(by_score))
        .filter(F.col("at") == k)
        .select("query_id", F.col("score").alias("cutoff"))
    )
    found = (
        asked.join(cutoffs, "query_id", "left").groupBy(*cells).cogroup(all_vectors)
        .applyInPandas(_sufficient(k), "query_id long, vec_id long, score long")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
