"""Exact near-duplicate join of vectors by cosine, as a metric range join.

On unit vectors a least cosine is a greatest distance, so the triangle inequality
holds. Each vector lives in the cell of its nearest pivot. It also visits every
later cell that may hold a vector within the distance:

* such a vector is nearer to that cell's pivot than to the home pivot, so the
  visitor is at most twice the distance farther from it than from its home pivot;
* and the visitor's distance from that pivot is within the range that the cell's
  vectors have, give or take the distance.

Then the cells are joined independently. Large cells are cut into blocks and their
visitors into portions, so a task's size is bounded. Equal vectors are compared
once. Where vectors show no clusters at all, most of them visit most cells, and the
join costs as much as comparing all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockaudit.functions.joins import materialize
from stockaudit.llm.components import components
from stockaudit.llm.near_copies import trees

SIMILARITY = 0.95
# Vectors for each pivot, and the most pivots that are sent to all tasks.
PER_PIVOT = 4_096
MAX_PIVOTS = 1_024
# Vectors in a block of a cell and visitors in a portion.
BLOCK = 8_192
PORTION = 32_768
# Similarities held at once.
AT_ONCE = 1 << 22
# Far above the rounding of distances between unit vectors.
SLACK = 1e-6

LINKS = "key string, id long, least long, links long"


def unit(vector: np.ndarray | None) -> np.ndarray | None:
    """``vector`` with length 1 in double precision, None where it has no direction."""
    if vector is None or not len(vector):
        return None
    values = np.array(vector, dtype=np.float64)
    most = np.abs(values).max()
    if not 0 < most < math.inf:
        return None
    values = values / most
    return values / np.linalg.norm(values)


@F.pandas_udf(T.StringType())
def copies_key(vectors: pd.Series) -> pd.Series:
    """The same for equal vectors, null for those that link with nothing."""
    units = vectors.map(unit)
    return units.map(lambda u: None if u is None else xxhash.xxh3_128_hexdigest((u + 0.0).tobytes()))


class Pivots:
    """Pivots by number of components, each with its cell's number."""

    def __init__(self, vectors: list):
        self.cells: dict[int, np.ndarray] = {}
        self.units: dict[int, np.ndarray] = {}
        for width in {len(v) for v in vectors}:
            self.cells[width] = np.array([i for i, v in enumerate(vectors) if len(v) == width])
            self.units[width] = np.stack([unit(v) for v in vectors if len(v) == width])

    def distances(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cells whose pivots have as many components, and the distances."""
        if len(vector) not in self.cells:
            return np.empty(0, np.int64), np.empty(0)
        cosines = self.units[len(vector)] @ unit(vector)
        return self.cells[len(vector)], np.sqrt(np.maximum(0, 2 - 2 * cosines))


def _home(pivots: Pivots):
    @F.pandas_udf("cell long, distance double")
    def home(vectors: pd.Series) -> pd.DataFrame:
        rows = []
        for vector in vectors:
            cells, away = pivots.distances(vector)
            # Vectors of a length that no pivot has share a cell of their own.
            rows.append((cells[away.argmin()], away.min()) if len(cells) else (-len(vector), 0.0))
        return pd.DataFrame(rows, columns=["cell", "distance"])

    return home


def _visited(pivots: Pivots, nearest: np.ndarray, farthest: np.ndarray, reach: float):
    @F.pandas_udf("array<long>")
    def visited(vectors: pd.Series, homes: pd.Series, distances: pd.Series) -> pd.Series:
        result = []
        for vector, home, distance in zip(vectors, homes, distances, strict=True):
            cells, away = pivots.distances(vector)
            near = (cells > home) & (away <= distance + 2 * reach)
            near &= (away >= nearest[cells] - reach) & (away <= farthest[cells] + reach)
            result.append(np.append(cells[near], home))
        return pd.Series(result)

    return visited


def _linked(similarity: float):
    def linked(group: pd.DataFrame) -> pd.DataFrame:
        """Links within a block, and between it and one portion of its visitors."""
        group = group.sort_values("visitor", kind="stable")
        n_own, size = int((~group["visitor"]).sum()), len(group)
        vectors = np.stack([unit(v) for v in group["vector"]])
        copies = group["copies"].to_numpy(np.int64)
        own, own_copies = vectors[:n_own].T, copies[:n_own]
        links, label = np.zeros(size, np.int64), np.arange(size)
        step = max(1, AT_ONCE // max(1, n_own))
        # A block's own pairs are counted with its first portion.
        bounds = [(at, min(at + step, n_own)) for at in range(0, n_own, step)] if group["portion"].iloc[0] == 0 else []
        bounds += [(at, min(at + step, size)) for at in range(n_own, size, step)]
        for low, high in bounds:
            similar = vectors[low:high] @ own >= similarity
            if low < n_own:
                similar[np.arange(high - low), np.arange(low, high)] = False
            else:
                links[:n_own] += copies[low:high] @ similar
            links[low:high] += similar @ own_copies
            a, b = np.nonzero(similar)
            if len(a):
                label = trees(size, np.append(a + low, np.arange(size)), np.append(b, label))
        ids, found = group["id"].to_numpy(), links > 0
        return pd.DataFrame(
            {"key": group["key"].to_numpy()[found], "id": ids[found], "least": ids[label[found]], "links": links[found]}
        )

    return linked


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every row of ``vectors`` (``vec_id``, ``embedding``) with ``n_links``, the number
    of other rows whose cosine with it is at least ``similarity``, ``component_id``,
    the smallest ``vec_id`` that links lead to, and ``kept``, true for the row that
    stands for its component.

    Only vectors of equal length are compared. Vectors that are null, empty or zero
    or hold a null or non-finite component link with nothing. Rows that share a
    ``vec_id`` are vectors of their own. Rows without one have no links and no
    component, and are kept."""
    given = vectors.select("vec_id", F.col("embedding").alias("vector"))
    keyed = given.withColumn("key", F.when(F.col("vec_id").isNotNull(), copies_key("vector")))
    classes = materialize(
        keyed.filter(F.col("key").isNotNull()).groupBy("key")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    )
    wanted = min(MAX_PIVOTS, -(-classes.count() // PER_PIVOT))
    pivots = Pivots([r["vector"] for r in classes.orderBy("key").limit(wanted).select("vector").collect()])

    homes = classes.withColumn("home", _home(pivots)("vector")).select("key", "id", "copies", "vector", "home.*")
    cells = materialize(
        homes.groupBy("cell")
        .agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("distance").alias("nearest"), F.max("distance").alias("farthest"))
    )
    nearest, farthest = np.full(wanted, math.inf), np.full(wanted, -math.inf)
    for cell in cells.filter("cell >= 0").collect():  # no more than there are pivots
        nearest[cell["cell"]], farthest[cell["cell"]] = cell["nearest"], cell["farthest"]

    reach = math.sqrt(max(0.0, 2 - 2 * similarity)) + SLACK
    place = F.xxhash64("key")
    visits = _visited(pivots, nearest, farthest, reach)("vector", "cell", "distance")
    blocks = cells.select("cell", "blocks")
    placed = (
        homes.join(blocks, "cell").withColumn("block", F.pmod(place, "blocks"))
        .select("key", F.struct("cell", "block").alias("home"), F.explode(visits).alias("cell"))
        .join(blocks, "cell")
        .select("key", "home", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
        .withColumn("visitor", F.struct("cell", "block") != F.col("home"))
        .filter((F.col("cell") != F.col("home.cell")) | (F.col("block") >= F.col("home.block")))
    )
    placed = materialize(placed.drop("home"))
    portions = placed.groupBy("cell", "block").agg(
        F.greatest(F.ceil(F.count_if("visitor") / PORTION), F.lit(1)).alias("portions")
    )
    every = F.sequence(F.lit(0).cast("long"), F.col("portions") - 1)
    dealt = placed.join(portions, ["cell", "block"]).withColumn(
        "portion", F.explode(F.when(F.col("visitor"), F.array(F.pmod(place, "portions"))).otherwise(every))
    )
    links = materialize(
        dealt.join(classes, "key").select("cell", "block", "portion", "visitor", "key", "id", "copies", "vector")
        .groupBy("cell", "block", "portion").applyInPandas(_linked(similarity), LINKS)
    )
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    joined = components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    found = (
        classes.join(counted, "key", "left").join(joined, F.col("id") == F.col("node"), "left")
        .select("key", F.coalesce("component", "id").alias("component_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "key").join(found, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
