"""Generic relational steps of the audit, usable on any table.

Each takes DataFrames and column names and returns a lazy DataFrame, so the
steps compose into one plan that Catalyst optimises as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockaudit.schema import BATCH_LEVEL_DIMS, DIMS


def project_dimensions(df: DataFrame, dims: list[str] = DIMS) -> DataFrame:
    """Keep the line's text columns, drop the measures."""
    return df.select(*dims)


def tag_findings(df: DataFrame, code: str | Column, dims: list[str] = DIMS) -> DataFrame:
    """Rows of one rule as findings: the line, its rule code and a measure
    of 1."""
    code = code if isinstance(code, Column) else F.lit(code)
    return df.select(*dims, code.alias("rule_code"), F.lit(1).alias("measure"))


def pad_dimensions(df: DataFrame, blank: list[str] = BATCH_LEVEL_DIMS, dims: list[str] = DIMS) -> DataFrame:
    """The line's text columns with the ``blank`` ones set to '' (not NULL)."""
    return df.select(*[F.lit("").alias(c) if c in blank else F.col(c) for c in dims])


def duplicate_keys(pairs: DataFrame, key: str, more_than: int = 1) -> DataFrame:
    """Values of ``key`` (non-NULL) occurring in more than ``more_than`` rows
    of ``pairs``, with their count ``n``."""
    return (
        pairs.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > more_than)
    )


def missing_combinations(expected: DataFrame, actual: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``expected`` with no row of ``actual`` equal on ``on`` (anti
    join; a NULL never matches, so such rows are always kept)."""
    return expected.join(actual.select(*on).distinct(), on, "left_anti")


def unmatched_reference(df: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` without a row of the (small, size-checked, broadcast)
    ``lookup`` equal on ``on``: a referential check."""
    return df.join(lookup.select(*on).distinct(), on, "left_anti")


def expected_categories(lines: DataFrame, allowed: DataFrame, per: list[str]) -> DataFrame:
    """Distinct ``per`` combinations of ``lines`` (which must include
    ``sales_org``), each with every category allowed for its organisation.
    De-duplicates before the fan-out over the broadcast allowed list."""
    return lines.select(*per).distinct().join(
        allowed.select("sales_org", "stock_category").distinct(), "sales_org"
    )


def label_findings(findings: DataFrame, labels: DataFrame) -> DataFrame:
    """Each finding paired with every catalogue row of its code; findings
    without one are dropped. The catalogue is broadcast after a size check."""
    return findings.join(labels.select("rule_code", "rule_label"), "rule_code")


def count_findings(labelled: DataFrame, dims: list[str] = DIMS) -> DataFrame:
    """Number of (finding, catalogue row) pairs per line and label; the label
    replaces the code."""
    return labelled.groupBy(*dims, "rule_label").agg(F.count(F.lit(1)).alias("finding_count"))


def first_rows(df: DataFrame, cols: list[str], n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of ``cols``: any ``n`` when unordered (a limit), else the
    first ``n`` by ``order_by`` (a top-n per partition merged, not a full
    sort)."""
    out = df.select(*cols)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)
