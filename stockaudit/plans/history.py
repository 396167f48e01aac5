"""The audit and the stock balances as they stood at earlier points in time.

Every line's postings are summed per month, and a running total per line gives
the line's sums at each later month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions.checks import ntz
from stockaudit.operators.classify import FORMAT_MODE
from stockaudit.plans.audit import batch_quality_report
from stockaudit.schema import DIMS, QTYS, SUM_TYPE


def stock_as_of(stock: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Feed rows extracted before ``cutoff`` (the feed as it stood then)."""
    return stock.where(F.col("extracted_at") < ntz(cutoff))


def batch_quality_report_as_of(
    stock: DataFrame, categories: DataFrame, catalogue: DataFrame, cutoff: dt.datetime,
    mode: str = FORMAT_MODE,
) -> DataFrame:
    """The audit over the feed as extracted before ``cutoff``."""
    return batch_quality_report(stock_as_of(stock, cutoff), categories, catalogue, mode=mode)


def _month_start(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def monthly_line_sums(
    stock: DataFrame,
    time_col: str,
    first: dt.date,
    last: dt.date,
    lag_months: int = 0,
    period: str = "period",
) -> DataFrame:
    """Line sums at each month ``period`` from ``first`` to ``last`` (month
    starts): the sums over rows whose month of ``time_col``, shifted by
    ``lag_months``, is at or before the period. Earlier rows count from
    ``first`` on; rows after ``last`` are ignored. A line appears from the
    first period that includes one of its rows.

    Output: ``period`` (date), DIMS and the thirteen sums (NULLs ignored, all
    NULL gives NULL).
    """
    first_lit, last_lit = F.lit(first), F.lit(last)
    start = F.greatest(F.add_months(_month_start(F.col(time_col)), lag_months), first_lit)
    monthly = (
        stock.withColumn("_p", start)
        .where(F.col("_p") <= last_lit)
        .groupBy(*DIMS, "_p")
        .agg(*[F.sum(q).alias(q) for q in QTYS])
    )
    w = Window.partitionBy(*DIMS).orderBy("_p")
    running = monthly.select(
        *DIMS,
        "_p",
        F.coalesce(F.add_months(F.lead("_p").over(w), -1), last_lit).alias("_until"),
        *[
            F.sum(q).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(SUM_TYPE).alias(q)
            for q in QTYS
        ],
    )
    months = F.sequence(F.col("_p"), F.col("_until"), F.expr("INTERVAL 1 MONTH"))
    return running.select(F.explode(months).alias(period), *DIMS, *QTYS)


def line_balance_month_end(
    stock: DataFrame, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2025, 12, 1)
) -> DataFrame:
    """Each line's running balance at every month end from ``first`` to
    ``last``, by posting time; ``month`` as 'YYYY-MM'."""
    sums = monthly_line_sums(stock, "posted_at", first, last, 0, "_month")
    return sums.select(*DIMS, *QTYS, F.date_format("_month", "yyyy-MM").alias("month"))


# Reference SQL (DuckDB dialect), used by the tests. Brute force: every
# posting joined to every month it counts in, and one full audit per cutoff.

def _report_at(cutoff: str) -> str:
    from stockaudit.plans.audit import report_sql

    return report_sql(f"extracted_at < TIMESTAMP '{cutoff}'")


LINE_BALANCE_MONTH_END_SQL = f"""
WITH months AS (
    SELECT CAST(m AS DATE) AS m
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(m))
SELECT {", ".join(DIMS)}, {", ".join(f"SUM({q}) AS {q}" for q in QTYS)}, strftime(m, '%Y-%m') AS month
FROM batch_stock JOIN months ON posted_at < m + INTERVAL 1 MONTH
GROUP BY ALL
"""

_TREND_CUTOFFS = [f"{2024 + (m // 12)}-{m % 12 + 1:02d}-01 00:00:00" for m in range(1, 25)]

FINDING_TREND_MONTHLY_SQL = "\nUNION ALL\n".join(
    f"""SELECT TIMESTAMP '{c}' AS cutoff, rule_label, SUM(finding_count) AS findings, COUNT(*) AS lines
FROM ({_report_at(c)}) GROUP BY rule_label"""
    for c in _TREND_CUTOFFS
)

_KEY = ", ".join([*DIMS, "rule_label"])

FINDING_CHANGES_BETWEEN_SQL = f"""
WITH a AS (SELECT {_KEY} FROM ({_report_at('2025-01-01 00:00:00')})),
b AS (SELECT {_KEY} FROM ({_report_at('2025-07-01 00:00:00')}))
SELECT *, 'new' AS change FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
UNION ALL
SELECT *, 'resolved' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
"""
