"""The batch data-quality audit as one Spark plan.

Stages::

    postings --filter--> --by line--> --sum per line--> lines
    postings --distinct (slot, batch) pairs--> counts per slot --+
    lines --classify--(left join: flagged slots only)------------+--> rules 1-5, 7
    lines --(left join, broadcast)-- allowed categories ------------> rule 8
    lines --array of rule codes--explode------------------------------------+
    postings --sets per (material, org, grid)--(broadcast allowed)--> rule 6 +--> findings
    findings --(join, broadcast)-- catalogue labels --count per line and label--> report

Seven rules are flags on one snapshot row, so the snapshot is scanned once
for them and exploded into one finding per code; only rule 6 makes new rows.
Each branch carries its own code and each snapshot row is unique, so the
union needs no de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockaudit.operators.classify import FORMAT_MODE, classify
from stockaudit.operators.relational import count_findings, label_findings, tag_findings
from stockaudit.operators.rules import (
    line_rule_conditions,
    mark_allowed,
    rule6_missing_allowed_category,
)
from stockaudit.operators.snapshot import stock_snapshot
from stockaudit.schema import DIMS, RULE_CODES
from stockaudit.sources.tables import (
    allowed_categories,
    filter_material,
    rule_labels,
    scan_stock,
)


def findings_of_lines(lines: DataFrame, allowed: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """The findings of classified ``lines`` that make up whole materials: DIMS and
    ``rule_code``, one row per (line, code)."""
    conds = line_rule_conditions()
    codes = F.array_compact(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in sorted(conds.items())])
    )
    per_line = mark_allowed(lines, allowed).select(*DIMS, F.explode(codes).alias("rule_code"))
    missing = rule6_missing_allowed_category(lines, allowed, rows).withColumn("rule_code", F.lit("6"))
    return per_line.unionByName(missing)


def audit_findings(
    snap: DataFrame, allowed: DataFrame, mode: str = FORMAT_MODE, rows: DataFrame | None = None
) -> DataFrame:
    """All findings of the eight rules. ``rows``, the raw postings behind ``snap``,
    lets the slot and coverage aggregates read postings directly."""
    return findings_of_lines(classify(snap, mode, rows), allowed, snap if rows is None else rows)


def tagged_findings(snap: DataFrame, allowed: DataFrame, mode: str = FORMAT_MODE) -> DataFrame:
    """Findings tagged with their rule code and a measure of 1."""
    return tag_findings(audit_findings(snap, allowed, mode), F.col("rule_code"))


def labels_one_to_one(labels: DataFrame, codes: list[str] = RULE_CODES) -> bool:
    """Whether every rule code has at most one catalogue row and no two codes
    share a label. Then each finding gets at most one label, different codes
    of a line get different labels, and every count is 1. Decided on the
    catalogue alone, in one job."""
    rows = labels.where(F.col("rule_code").isin(codes))
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("rule_code").alias("codes"),
        F.count_distinct("rule_label").alias("labels"),
        F.max(F.col("rule_label").isNull().cast("int")).alias("null_label"),
    ).first()
    return stats["n"] == stats["codes"] == stats["labels"] and not stats["null_label"]


def label_and_count(findings: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair each finding with every catalogue row of its code (findings
    without one are dropped) and count pairs per line and label: codes that
    share a label merge, a repeated catalogue row counts twice.

    When the catalogue maps codes to labels one to one, (line, label) pairs
    are already unique, so the count is the constant 1 and the findings are
    not shuffled again; otherwise they are aggregated per line and label.
    """
    labelled = label_findings(findings, labels)
    if labels_one_to_one(labels):
        return labelled.select(*DIMS, "rule_label", F.lit(1).cast("long").alias("finding_count"))
    return count_findings(labelled)


def report_from_snapshot(
    snap: DataFrame,
    categories: DataFrame,
    catalogue: DataFrame,
    mode: str = FORMAT_MODE,
    rows: DataFrame | None = None,
) -> DataFrame:
    """The labelled report for the lines of ``snap`` (``rows``: the raw
    postings behind it, if at hand)."""
    allowed = allowed_categories(categories)
    findings = audit_findings(snap, allowed, mode, rows)
    return label_and_count(findings, rule_labels(catalogue))


def batch_quality_report(
    stock: DataFrame,
    categories: DataFrame,
    catalogue: DataFrame,
    material_type: str | None = None,
    sales_org: str | None = None,
    material: str | None = None,
    mode: str = FORMAT_MODE,
) -> DataFrame:
    """The batch audit: labelled, counted findings per stock line.

    ``material_type`` and ``sales_org`` restrict the stock read, as the
    parameterised stock view does; ``material`` restricts it to one material.
    The filters apply before anything else, so slots and missing categories
    see only the kept rows. ``mode`` picks the classifier of malformed
    batches: ``'format'`` (numeric, spaced or wrong suffix) or
    ``'duplicate'`` (numeric or spaced in a slot with several batches).
    """
    rows = filter_material(scan_stock(stock, material_type, sales_org), material)
    return report_from_snapshot(stock_snapshot(rows), categories, catalogue, mode, rows=rows)


# Reference SQL (DuckDB dialect), used by the tests.

def report_sql(where: str = "TRUE", mode: str = FORMAT_MODE) -> str:
    """SQL of the labelled report over the batch_stock rows matching
    ``where``; defines the CTE ``report`` and selects it."""
    from stockaudit.operators.rules import rule_ctes

    dims = ", ".join(f"f.{c}" for c in DIMS)
    return (
        rule_ctes(where, mode)
        + f""",
labels AS (
    SELECT trim(rule_code, ' ') AS rule_code, trim(rule_label, ' ') AS rule_label
    FROM rule_catalogue WHERE rule_group = 'LOTE'),
report AS (
    SELECT {dims}, l.rule_label, COUNT(*) AS finding_count
    FROM findings f JOIN labels l ON f.rule_code = l.rule_code
    GROUP BY ALL)
SELECT * FROM report"""
    )


BATCH_QUALITY_REPORT_SQL = report_sql()
BATCH_QUALITY_REPORT_DUPLICATE_MODE_SQL = report_sql(mode="duplicate")
BATCH_QUALITY_REPORT_FILTERED_SQL = report_sql("material_type = 'PROD' AND sales_org = 'ES10'")
AUDIT_ONE_MATERIAL_SQL = report_sql("material = '000000000000771204'")
BATCH_QUALITY_REPORT_AS_OF_SQL = report_sql("extracted_at < TIMESTAMP '2025-07-01 00:00:00'")
