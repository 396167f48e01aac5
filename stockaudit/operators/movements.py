"""What the single postings of stock lines tell: which ones cancel each other, since
when stock has been lying there, and when a line was below zero.

Rows that share an ``entry_id`` are copies of one posting and count once. A missing
quantity counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions.checks import has_stock, is_true
from stockaudit.operators.snapshot import sum_buckets
from stockaudit.schema import DIMS, QTYS, SUM_TYPE


def posting_reversals(stock: DataFrame) -> DataFrame:
    """Pairs of opposite postings of one line: all thirteen quantities of one are the
    negative of the other's. ``entry_id`` and ``posted_at`` belong to the earlier one,
    ``reversal_id`` and ``reversed_at`` to the later one.

    Postings of a line with equal quantities are numbered in order of time and
    ``entry_id``, and each is paired with the opposite one of the same number. So no
    posting is in two pairs, and those that stay alone have no opposite left.

    With the sign of the first quantity taken out, opposite postings are equal, and
    one shuffle brings them together. Copies meet there too."""
    quantities = [F.coalesce(q, F.lit(0)) for q in QTYS]
    sign = F.coalesce(*(F.when(F.col(q) != 0, F.signum(q)) for q in QTYS))
    same = [*DIMS, *QTYS]
    in_time = Window.partitionBy(*same).orderBy("posted_at", "entry_id")
    up, new = F.col("sign") > 0, ~F.col("entry_id").eqNullSafe(F.lag("entry_id").over(in_time))
    numbered = (
        stock.where(is_true(has_stock(QTYS)))
        .withColumn("sign", sign)
        .select("entry_id", "posted_at", "sign", *DIMS,
                *[F.when(up, q).otherwise(-q).alias(n) for n, q in zip(QTYS, quantities, strict=True)])
        .withColumn("new", new)
        .where("new")
        .withColumn("number", F.when(up, F.count_if(up).over(in_time)).otherwise(F.count_if(~up).over(in_time)))
    )

    def of(side: Column, column: str) -> Column:
        return F.max(F.when(side, F.col(column)))

    pairs = numbered.groupBy(*same, "number").agg(
        of(up, "entry_id").alias("a"), of(up, "posted_at").alias("a_at"),
        of(~up, "entry_id").alias("b"), of(~up, "posted_at").alias("b_at"),
    ).where("a IS NOT NULL AND b IS NOT NULL")
    first = F.struct("a_at", "a") < F.struct("b_at", "b")
    return pairs.select(
        F.when(first, F.col("a")).otherwise(F.col("b")).alias("entry_id"),
        F.least("a_at", "b_at").alias("posted_at"),
        F.when(first, F.col("b")).otherwise(F.col("a")).alias("reversal_id"),
        F.greatest("a_at", "b_at").alias("reversed_at"),
    )


def _postings_by_line(stock: DataFrame) -> DataFrame:
    """Every posting once, with those of a line in one place. Copies are equal in all
    columns and meet there too, so all that is asked of a line needs one shuffle."""
    return stock.repartition(*DIMS).dropDuplicates([*DIMS, "entry_id"])


def _per_bucket(values: list[Column]) -> Column:
    """One row per stock bucket from a struct for each of them."""
    return F.explode(F.array_compact(F.array(*values)))


def stock_age_fifo(stock: DataFrame) -> DataFrame:
    """For every line and bucket with stock, what is left of the receipts of each
    date, first in, first out: ``bucket`` from 1, ``received_on`` and ``remaining``.

    All issues together use up the oldest receipts, even later ones. On the axis of
    cumulative receipts a date covers an interval, and the issues cover it from 0 on;
    what they leave of the interval remains. Postings are summed per line and date
    before they are put in order, so a busy line stays small."""
    day = F.to_date("posted_at").alias("received_on")
    sums = [F.sum(F.when(F.col(q) > 0, F.col(q))).alias(f"in_{q}") for q in QTYS]
    sums += [F.sum(F.when(F.col(q) < 0, -F.col(q))).alias(f"out_{q}") for q in QTYS]
    daily = _postings_by_line(stock).groupBy(*DIMS, day).agg(*sums)
    line = Window.partitionBy(*DIMS).orderBy("received_on")
    so_far, whole = (line.rowsBetween(Window.unboundedPreceding, end) for end in (0, Window.unboundedFollowing))
    left = []
    for number, q in enumerate(QTYS, 1):
        unused = F.sum(f"in_{q}").over(so_far) - F.coalesce(F.sum(f"out_{q}").over(whole), F.lit(0))
        remaining = F.least(unused, F.col(f"in_{q}")).cast(SUM_TYPE).alias("remaining")
        left.append((number, remaining, q))
    held = daily.select(*DIMS, "received_on", *[F.when(F.col(f"in_{q}") > 0, r).alias(q) for _, r, q in left])
    rows = [
        F.when(F.col(q) > 0, F.struct(F.lit(n).alias("bucket"), F.col("received_on"), F.col(q).alias("remaining")))
        for n, _, q in left
    ]
    return held.select(*DIMS, _per_bucket(rows).alias("row")).select(*DIMS, "row.*")


def negative_stock_periods(stock: DataFrame) -> DataFrame:
    """The unbroken periods in which a line's bucket was below zero: ``bucket`` from
    1, ``below_from``, ``below_until`` (NULL while it lasts) and ``lowest``, the lowest
    balance. Postings of one moment take effect together; extraction plays no part.

    A running total per line gives all thirteen balances at once. Only what is below
    zero, or has just left it, becomes a row per bucket."""
    moments = _postings_by_line(stock).groupBy(*DIMS, "posted_at").agg(*sum_buckets())
    line = Window.partitionBy(*DIMS).orderBy("posted_at")
    balances = moments.select(
        *DIMS, "posted_at", *[F.coalesce(F.sum(q).over(line), F.lit(0)).cast(SUM_TYPE).alias(q) for q in QTYS]
    )
    before = balances.select("*", *[(F.coalesce(F.lag(q).over(line), F.lit(0)) < 0).alias(f"was_{q}") for q in QTYS])
    rows = [
        F.when(
            (F.col(q) < 0) | F.col(f"was_{q}"),
            F.struct(F.lit(n).alias("bucket"), F.col(q).alias("balance"), (~F.col(f"was_{q}")).alias("begins")),
        )
        for n, q in enumerate(QTYS, 1)
    ]
    bucket = Window.partitionBy(*DIMS, "bucket").orderBy("posted_at")
    return (
        before.select(*DIMS, "posted_at", _per_bucket(rows).alias("row")).select(*DIMS, "posted_at", "row.*")
        .withColumn("period", F.count_if("begins").over(bucket))
        .groupBy(*DIMS, "bucket", "period")
        .agg(F.min("posted_at").alias("below_from"),
             F.max(F.when(F.col("balance") >= 0, F.col("posted_at"))).alias("below_until"),
             F.min("balance").alias("lowest"))
        .drop("period")
    )


# Reference SQL (DuckDB dialect), used by the tests.

_DIMS = ", ".join(DIMS)
_LINE = f"to_json([{_DIMS}])"
_POSTINGS = f"""
postings AS (SELECT {_LINE} AS line, * FROM (SELECT DISTINCT ON (entry_id) * FROM batch_stock)),
moves AS (
    SELECT line, {_DIMS}, posted_at, entry_id, unnest(range(1, 14))::INT AS bucket,
           unnest([{', '.join(f'coalesce({q}, 0)' for q in QTYS)}]) AS quantity
    FROM postings)"""

POSTING_REVERSALS_SQL = f"""
WITH {_POSTINGS},
listed AS (SELECT line, entry_id, any_value(posted_at) AS posted_at, list(quantity ORDER BY bucket) AS q,
                  list(-quantity ORDER BY bucket) AS opposite
           FROM moves GROUP BY line, entry_id HAVING bool_or(quantity <> 0)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY line, q ORDER BY posted_at, entry_id) AS k FROM listed)
SELECT a.entry_id, a.posted_at, b.entry_id AS reversal_id, b.posted_at AS reversed_at
FROM numbered a JOIN numbered b ON a.line = b.line AND a.q = b.opposite AND a.k = b.k
WHERE (a.posted_at, a.entry_id) < (b.posted_at, b.entry_id)
"""

STOCK_AGE_FIFO_SQL = f"""
WITH {_POSTINGS},
receipts AS (SELECT line, {_DIMS}, bucket, posted_at::DATE AS received_on, sum(quantity) AS received
             FROM moves WHERE quantity > 0 GROUP BY ALL),
aged AS (
    SELECT r.*, sum(later.received) AS newer, any_value(total.stock) AS stock
    FROM receipts r
    LEFT JOIN receipts later ON later.line = r.line AND later.bucket = r.bucket AND later.received_on > r.received_on
    JOIN (SELECT line, bucket, sum(quantity) AS stock FROM moves GROUP BY ALL) total
      ON total.line = r.line AND total.bucket = r.bucket
    GROUP BY ALL)
SELECT {_DIMS}, bucket, received_on, least(received, stock - coalesce(newer, 0)) AS remaining
FROM aged WHERE stock > coalesce(newer, 0)
"""

NEGATIVE_STOCK_PERIODS_SQL = f"""
WITH {_POSTINGS},
moments AS (SELECT line, {_DIMS}, bucket, posted_at, sum(quantity) AS quantity FROM moves GROUP BY ALL),
balances AS (SELECT *, sum(quantity) OVER (PARTITION BY line, bucket ORDER BY posted_at) AS balance FROM moments),
next AS (SELECT *, min(CASE WHEN balance >= 0 THEN posted_at END) OVER (
             PARTITION BY line, bucket ORDER BY posted_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS below_until
         FROM balances)
SELECT {_DIMS}, bucket, min(posted_at) AS below_from, below_until, min(balance) AS lowest
FROM next WHERE balance < 0 GROUP BY line, {_DIMS}, bucket, below_until
"""
