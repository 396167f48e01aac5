"""Hand-built audit cases: each checks one corner of the rules' semantics
(three-valued logic, sums that cancel, slot key collisions, coverage across
plants, the catalogue's effect on labels)."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import catalogue_df, categories_df, stock_df, stock_row
from stockaudit.operators.classify import DUPLICATE_MODE, FORMAT_MODE
from stockaudit.operators.snapshot import stock_snapshot
from stockaudit.operators.rules import rule6_missing_allowed_category
from stockaudit.plans.audit import audit_findings, batch_quality_report, report_from_snapshot
from stockaudit.sources.tables import allowed_categories

# case: (rows as lists of changes, codes in format mode, codes in duplicate mode)
CASES = {
    "G01": ([{}], "", ""),
    "G02": ([{"batch": "L1ZZ", "qty_01": Decimal(0)}], "1", ""),
    "G03": ([{"batch": "L 1N1", "deletion_flag": "X"}], "2", "4"),
    "G04": ([{"sales_org": "3000", "stock_category": "1003", "batch": "0013"}], "3", ""),
    "G05": ([{"deletion_flag": "X"}], "4", "4"),
    "G06": ([{"batch": "L1ZZ", "deletion_flag": "X", "qty_01": Decimal(0)}], "", ""),
    "G07": ([{}, {"batch": "L2N1"}, {"batch": "L1ZZ", "deletion_flag": "X", "qty_01": Decimal(0)}], "555", "555"),
    "G08": ([{}, {"storage_location": "0002"}], "", ""),
    "G09": ([{}, {"batch": "L2N1", "deletion_flag": "X", "qty_01": Decimal(0)}], "", ""),
    "G10": ([{"sales_org": "2000"}, {"sales_org": "2000", "plant": "P2"}], "66", "66"),
    "G11": (
        [{"sales_org": "2000"},
         {"sales_org": "2000", "plant": "P2", "stock_category": "EXP2", "batch": "L1E2"}],
        "", "",
    ),
    "G12": ([{"valuation_type": "32"}], "7", "7"),
    "G13": ([{"valuation_type": ""}], "", ""),
    "G14": ([{"stock_category": "OUT9", "batch": "L1O9"}], "68", "68"),
    "G15": ([{"sales_org": "9000"}], "8", "8"),
    "G16": ([{"batch": "L1ZZ"}, {"batch": "L1ZZ", "qty_01": Decimal(-5)}], "1", ""),
    "G17": ([{"batch": "L1ZZ", "qty_13": Decimal(-5)}], "3", ""),
    "G18": ([{"batch": "L1ZZ", "deletion_flag": None}], "", ""),
    "G19": ([{"batch": "L1ZZ", "qty_01": None}], "", ""),
    "G20": ([{"batch": "L1ZZ", "deletion_flag": "X", "grid_value": None}], "246", "46"),
    "G21": ([{}, {"batch": None}], "55", "55"),
    "G22": ([{}, {"material": "G22A", "grid_value": "Z30", "batch": "L2N1"}], "55", "55"),
    "G23": ([{"batch": "L1ZZ", "valuation_type": "32"}], "37", "7"),
    "G24": (
        [{"sales_org": "3000", "stock_category": "1003", "batch": "0013"},
         {"sales_org": "3000", "stock_category": "1003", "batch": "L113"}],
        "3", "3",
    ),
}


def golden_stock(spark, cases=CASES):
    rows = []
    for case, (changes, _, _) in cases.items():
        for ch in changes:
            ch = dict(ch)
            material = ch.pop("material", case)
            rows.append(stock_row(material, len(rows), **ch))
    return stock_df(spark, rows)


def codes_per_case(df):
    got = {case: Counter() for case in CASES}
    for r in df.select(F.substring("material", 1, 3).alias("case"), "rule_code").collect():
        got[r["case"]][r["rule_code"]] += 1
    return got


@pytest.mark.parametrize("mode,column", [(FORMAT_MODE, 1), (DUPLICATE_MODE, 2)])
def test_golden_codes(spark, mode, column):
    stock = golden_stock(spark)
    findings = audit_findings(stock_snapshot(stock), allowed_categories(categories_df(spark)), mode, rows=stock)
    got = codes_per_case(findings)
    want = {case: Counter(spec[column]) for case, spec in CASES.items()}
    assert got == want


def test_golden_report_counts_one_per_finding(spark):
    stock = golden_stock(spark)
    report = batch_quality_report(stock, categories_df(spark), catalogue_df(spark))
    assert report.count() == sum(len(spec[1]) for spec in CASES.values())
    assert report.agg(F.max("finding_count")).first()[0] == 1


def _g23_report(spark, catalogue):
    stock = golden_stock(spark, {"G23": CASES["G23"]})
    report = batch_quality_report(stock, categories_df(spark), catalogue_df(spark, catalogue))
    return sorted((r["rule_label"], r["finding_count"]) for r in report.collect())


def test_catalogue_code_without_row_drops_findings(spark):
    from builders import CATALOGUE

    rows = [r for r in CATALOGUE if r[1] != "7"]
    assert _g23_report(spark, rows) == [("Invalid batch, unblocked, with stock", 1)]


def test_catalogue_repeated_row_counts_twice(spark):
    from builders import CATALOGUE

    rows = CATALOGUE + [("LOTE", "7", "Grid value differs from valuation type")]
    assert _g23_report(spark, rows) == [
        ("Grid value differs from valuation type", 2),
        ("Invalid batch, unblocked, with stock", 1),
    ]


def test_catalogue_shared_label_merges_codes(spark):
    from builders import CATALOGUE

    rows = [(g, c, "Shared" if c.strip() in ("3", "7") else lab) for g, c, lab in CATALOGUE]
    assert _g23_report(spark, rows) == [("Shared", 2)]


def test_rule6_reports_null_category_of_an_organisation_with_stock(spark):
    snap = stock_snapshot(stock_df(spark, [stock_row("M1"), stock_row("M2", grid_value=None)]))
    allowed = spark.createDataFrame([("1000", "NAC1"), ("1000", None)], "sales_org string, stock_category string")
    found = {(r["material"], r["stock_category"]) for r in rule6_missing_allowed_category(snap, allowed).collect()}
    assert found == {("M1", None), ("M2", None), ("M2", "NAC1")}
    report = report_from_snapshot(snap, allowed, catalogue_df(spark)).where("rule_label like 'No batch%'")
    assert report.count() == 3
