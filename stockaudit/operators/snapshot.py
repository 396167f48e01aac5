"""Stock line sums and feed de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockaudit.functions.checks import has_no_stock, has_stock
from stockaudit.schema import DIMS, QTYS

# Least number of partitions that postings are brought together in. Spark writes up to
# this many without holding rows in memory to sort them.
LINE_PARTITIONS = 200


def sum_buckets(cols: list[str] = QTYS) -> list:
    """Exact decimal sums of each bucket; NULLs ignored, all NULL gives NULL.
    Buckets are never added to each other."""
    return [F.sum(c).alias(c) for c in cols]


def by_line(rows: DataFrame) -> DataFrame:
    """``rows`` with those of a stock line in one partition, so that sums per line
    need no further shuffle.

    A feed in order of extraction rarely repeats a line within the part that one task
    reads. Summing there would hold nearly every row of the part in memory and send no
    fewer of them.

    Rows go to many partitions, which adaptive execution joins up to its advisory size.
    So what a task sums stays the same when the feed grows, even in a session with few
    shuffle partitions. Streams, whose state has a fixed number of partitions, and
    sessions without adaptive execution keep the session's number."""
    conf = rows.sparkSession.conf
    if rows.isStreaming or conf.get("spark.sql.adaptive.enabled") != "true":
        return rows.repartition(*DIMS)
    partitions = max(LINE_PARTITIONS, int(conf.get("spark.sql.shuffle.partitions")))
    return rows.hint("rebalance", partitions, *[F.col(c) for c in DIMS])


def stock_snapshot(stock: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per stock line (the thirteen text columns, NULLs grouping
    together) with the thirteen bucket sums. Every posting counts, exact
    repeats included.

    ``keys`` adds leading grouping columns (for example a cutoff time) so that
    several snapshots are computed in one job.

    The line key spans all thirteen columns, so a dominant material still spreads
    over many partitions.
    """
    keys = list(keys or [])
    return by_line(stock).groupBy(*keys, *DIMS).agg(*sum_buckets())


def stock_redelivery_dedup(stock: DataFrame) -> DataFrame:
    """One row per posting record: rows sharing an ``entry_id`` are copies,
    so any one of them is kept."""
    return stock.dropDuplicates(["entry_id"])


def stock_snapshot_dedup(stock: DataFrame) -> DataFrame:
    """Line sums counting each posting record once."""
    return stock_snapshot(stock_redelivery_dedup(stock))


def zero_sum_lines(stock: DataFrame) -> DataFrame:
    """Lines whose bucket sums are all 0 although some posting holds a
    non-zero quantity: postings that cancel out, which the audit sees as
    empty. ``postings`` counts the line's rows, repeats included."""
    nonzero = F.max(F.when(has_stock(QTYS), 1).otherwise(0))
    agg = by_line(stock).groupBy(*DIMS).agg(
        *sum_buckets(),
        nonzero.alias("_nonzero"),
        F.count(F.lit(1)).alias("postings"),
    )
    return agg.where(has_no_stock(QTYS) & (F.col("_nonzero") == 1)).select(*DIMS, "postings")


def stock_totals_per_plant(stock: DataFrame) -> DataFrame:
    """Bucket totals and posting counts per sales organisation, plant and
    material type."""
    return stock.groupBy("sales_org", "plant", "material_type").agg(
        F.count(F.lit(1)).alias("posting_rows"), *sum_buckets()
    )


# Reference SQL (DuckDB dialect, tables registered under their own names),
# used by the tests as an independent statement of each result.

_DIMS_SQL = ", ".join(DIMS)
_SUMS_SQL = ", ".join(f"SUM({q}) AS {q}" for q in QTYS)


def snapshot_sql(source: str = "batch_stock") -> str:
    """SQL for the line sums over ``source`` (a table name or subquery)."""
    return f"SELECT {_DIMS_SQL}, {_SUMS_SQL} FROM {source} GROUP BY {_DIMS_SQL}"


STOCK_SNAPSHOT_SQL = snapshot_sql()

STOCK_REDELIVERY_DEDUP_SQL = "SELECT DISTINCT * FROM batch_stock"

STOCK_SNAPSHOT_DEDUP_SQL = snapshot_sql("(SELECT DISTINCT * FROM batch_stock)")

ZERO_SUM_LINES_SQL = f"""
SELECT {_DIMS_SQL}, COUNT(*) AS postings
FROM batch_stock
GROUP BY {_DIMS_SQL}
HAVING {" AND ".join(f"SUM({q}) = 0" for q in QTYS)}
   AND bool_or({" OR ".join(f"{q} <> 0" for q in QTYS)})
"""

STOCK_TOTALS_PER_PLANT_SQL = f"""
SELECT sales_org, plant, material_type, COUNT(*) AS posting_rows, {_SUMS_SQL}
FROM batch_stock
GROUP BY sales_org, plant, material_type
"""
