"""Incremental maintenance of a stored stock snapshot.

A stored snapshot holds line sums and each line's latest extraction time. A run adds
the line sums of the postings that no earlier run added, and rewrites only the
buckets of the materials that these postings belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockaudit.functions.joins import stored
from stockaudit.operators.snapshot import by_line, sum_buckets
from stockaudit.schema import DIMS, QTYS, SUM_TYPE
from stockaudit.sources.buckets import TICK, Store

LINES = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in DIMS],
        *[T.StructField(q, SUM_TYPE) for q in QTYS],
        T.StructField("last_extracted_at", T.TimestampNTZType()),
    ]
)


def line_sums(rows: DataFrame, latest: str) -> DataFrame:
    return (
        by_line(rows).groupBy(*DIMS).agg(*sum_buckets(), F.max(latest).alias("last_extracted_at"))
        .select(*DIMS, *[F.col(q).cast(SUM_TYPE).alias(q) for q in QTYS], "last_extracted_at")
    )


def merge_interval(
    spark: SparkSession,
    stock: DataFrame,
    name: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    root: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Add the postings extracted in [start, end) that the stored snapshot
    ``name`` does not hold yet, and return it: line sums and ``last_extracted_at``.
    ``None`` leaves an end open, so without an interval a run adds whatever has
    arrived since the last one. A run that finds nothing new changes nothing.

    An interval counts as added up to its latest posting. Rows that arrive later
    with an earlier extraction time are not seen, so the feed has to deliver in
    order of extraction. Readers find the snapshot under ``name`` in the catalog."""
    store = Store(spark, name, root, buckets)
    fresh = store.not_added(stock, start, end)
    latest = fresh.agg(F.max("extracted_at")).first()[0]
    if latest is not None or not store.runs:
        changes = stored(line_sums(fresh, "extracted_at"))
        touched = store.touched(changes, "material")
        lines = store.read("lines", LINES, touched).unionByName(changes)
        store.write("lines", line_sums(lines, "last_extracted_at"), "material", touched)
        store.commit(start, latest and latest + TICK)
    return store.publish("lines", LINES, name)


def snapshot_increment_merge(
    spark: SparkSession, stock: DataFrame, name: str, cutoff: dt.datetime, root: str | None = None
) -> DataFrame:
    """Build the stored snapshot from postings extracted before ``cutoff``,
    then add the postings extracted from ``cutoff`` on; returns the line sums."""
    merge_interval(spark, stock, name, None, cutoff, root)
    return merge_interval(spark, stock, name, cutoff, None, root).drop("last_extracted_at")
