"""Published versions of stored tables that storage may drop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockaudit.functions.checks import ntz

RETENTION_DAYS = 90


def report_retention(versions: DataFrame, as_of: dt.datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """Versions published more than ``days`` before ``as_of``, except the one that
    readers of a table see: its latest published (of equals, the greatest
    ``version_id``). Never published versions are not listed. Rows equal in
    ``version_id`` count once. Nothing is removed."""
    published = versions.where(F.col("published_at").isNotNull()).dropDuplicates(["version_id"])
    current = published.groupBy(F.col("table_name").alias("of_table")).agg(
        F.max(F.struct("published_at", "version_id")).alias("current")
    )
    old = published.where(F.col("published_at") < ntz(as_of - dt.timedelta(days=days)))
    return old.join(
        current, (F.col("table_name") == F.col("of_table")) & (F.col("version_id") == F.col("current.version_id")), "left_anti"
    ).select("version_id", "table_name", "location", "published_at", "size_bytes")


# Reference SQL (DuckDB dialect), used by the tests.

REPORT_RETENTION_SQL = """
SELECT version_id, table_name, location, published_at, size_bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY published_at DESC, version_id DESC) AS place
    FROM (SELECT DISTINCT * FROM published_versions WHERE published_at IS NOT NULL))
WHERE place > 1 AND published_at < TIMESTAMP '2025-10-03 00:00:00'
"""
