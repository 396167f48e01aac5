"""Mix sources to target weights along a time-varying curriculum.

``source_targets`` shares a token budget over the sources by weight, with a cap
on repeats. ``mix`` picks whole documents so that every source comes near its
target, and gives each copy a training position in [0, 1): a source's weight
schedule is integrated over training time, and a copy stands where that
integral reaches the tokens its source has used before it.

All per-document work is on (doc_id, source, size), never on texts. A source
is cut into chunks by hash, so one dominant source spreads over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MAX_REPEATS = 2.0
CHUNK_ROWS = 50_000

# A source's share per unit of training time changes linearly from 1 - slope
# at the start to 1 + slope at the end; sources take these slopes in turn, so
# some fade in while others fade out.
SLOPES = (-0.5, 0.0, 0.5)


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source of ``sizes`` (``source``, ``size``): its size and its target.

    Sources in code-point order, null last, take ``WEIGHTS`` in turn and share
    ``BUDGET`` times all sizes. No target exceeds ``MAX_REPEATS`` times its
    source's size; the excess goes to the others by weight. In order of
    capacity per weight, the sources up to some point are full, and the rest
    share what remains, which running sums find in one pass. The windows run
    over one row per source."""
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod("rank", F.lit(len(WEIGHTS))) + 1)
    slope = F.element_at(F.array(*map(F.lit, SLOPES)), F.pmod("rank", F.lit(len(SLOPES))) + 1)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn("rank", (F.row_number().over(ranked) - 1).cast("int"))
        .select("source", "source_size", "source_rows", weight.alias("weight"), slope.alias("slope"))
        .withColumn("most", F.col("source_size") * MAX_REPEATS)
        .withColumn("fill", F.col("most") / F.col("weight"))
    )
    whole = Window.partitionBy()
    later = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    left = BUDGET * F.sum("source_size").over(whole) - (F.sum("most").over(whole) - F.sum("most").over(later))
    return (
        sources.withColumn("level", left / F.sum("weight").over(later))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(whole))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", "source_rows", "slope", "target")
    )


def _copies(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies of each document of one chunk, so that the running total
    follows its share of the target. Long documents come first and the short
    ones even out what they leave."""
    group = group.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable")
    units = (group["size"] * group["rows"]).to_numpy(np.float64)
    ratio = group["ratio"].to_numpy(np.float64)
    copies = np.floor(ratio).astype(np.int64)
    owed = 0.0
    for i, more in enumerate((ratio - copies) * units):
        owed += more
        if more > 0 and owed >= units[i] / 2:
            copies[i] += 1
            owed -= units[i]
    group["copies"] = copies
    return group.drop(columns=["ratio"])


def _position(share: Column, slope: Column) -> Column:
    """The time t at which the integral (1 - s) t + s t^2 of the schedule
    reaches ``share``."""
    root = F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share)
    return F.when(slope == 0, share).otherwise((root - (1 - slope)) / (2 * F.when(slope != 0, slope)))


def mix(sizes: DataFrame) -> DataFrame:
    """One row per distinct (``doc_id``, ``source``, ``size``) of ``sizes``:
    ``rows`` that are equal in it, ``copies`` to take of each, ``source_size``,
    ``target``, and ``positions``, the training time of each copy. Copies of a
    document stand evenly apart in their source's demand.

    Nulls group together. Documents without words get the same treatment and
    take no tokens. An empty table gives an empty result. The choice depends
    on the values alone, so reruns agree."""
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    order = F.xxhash64("doc_id", "size")
    chunks = F.ceil(F.col("source_rows") / CHUNK_ROWS)
    targets = source_targets(sizes).withColumnRenamed("source", "of_source")
    keyed = (
        units.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("order", order)
        .withColumn("chunk", F.floor((F.col("order") / math.pow(2, 64) + 0.5) * chunks))
        .withColumn("ratio", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
        .drop("of_source", "source_rows")
    )
    schema = keyed.drop("ratio").schema.add("copies", "long")
    chosen = keyed.groupBy("source", "chunk").applyInPandas(_copies, schema)
    return _positions(chosen)


def _positions(chosen: DataFrame) -> DataFrame:
    """Training positions from cumulative token demand: sums per chunk give
    each chunk's start, a window inside the chunk the rest."""
    tokens = F.col("size") * F.col("rows") * F.col("copies")
    sums = chosen.groupBy("source", "chunk").agg(F.sum(tokens).alias("chunk_tokens"))
    before = Window.partitionBy("source").orderBy("chunk")
    starts = sums.select(
        F.col("source").alias("of_source"),
        F.col("chunk").alias("of_chunk"),
        (F.sum("chunk_tokens").over(before) - F.col("chunk_tokens")).alias("start"),
        F.sum("chunk_tokens").over(Window.partitionBy("source")).alias("source_taken"),
    )
    inside = Window.partitionBy("source", "chunk").orderBy("order", "doc_id", "size")
    used = F.col("start") + F.sum(tokens).over(inside) - tokens
    share = F.coalesce(used / F.nullif("source_taken", F.lit(0)), F.lit(0.0))
    each = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<long>"))
    return (
        chosen.join(
            starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("chunk") == F.col("of_chunk"))
        )
        .withColumn("share", share)
        .withColumn(
            "positions",
            F.transform(each, lambda k: _position((F.col("share") + k / F.col("copies")) % 1, F.col("slope"))),
        )
        .select("doc_id", "source", "size", "rows", "copies", "source_size", "target", "positions")
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``source``, ``text``), sorted by
    first training position, those not taken first: its size in words, its
    source's size and target, and the words taken from it, repeats counted."""
    mixed = mix(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    each = F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")
    return (
        mixed.select("doc_id", "size", "source_size", "target", taken, "positions", each)
        .drop("row")
        .orderBy(F.get("positions", F.lit(0)), "doc_id")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The chosen copies of ``docs`` in training order: every column of
    ``docs``, one row per copy, range-sorted by position. Rows equal in
    ``doc_id``, ``source`` and size are taken equally often."""
    size = count_words(docs["text"])
    mixed = mix(docs.select("doc_id", "source", size.alias("size"))).filter("copies > 0").alias("mixed")
    same = (
        docs["doc_id"].eqNullSafe(F.col("mixed.doc_id"))
        & docs["source"].eqNullSafe(F.col("mixed.source"))
        & (size == F.col("mixed.size"))
    )
    placed = docs.join(mixed, same).select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.explode("mixed.positions").alias("position")
    )
    return placed.orderBy("position", "row.doc_id").select("row.*")
