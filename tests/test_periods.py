"""When findings held: hand-worked histories of single lines, and every point in
time of a made-up feed against a full audit."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from builders import CATALOGUE, catalogue_df, categories_df, stock_df, stock_row
from pyspark.sql import functions as F
from stockaudit.operators.impact import allowed_category_impact
from stockaudit.operators.snapshot import stock_snapshot
from stockaudit.plans import audit, periods
from stockaudit.schema import DIMS
from stockaudit.sources.tables import allowed_categories


def day(n):
    return dt.datetime(2025, 1, n)


def posting(material, on, quantity=1, **changes):
    return stock_row(material, extracted_at=day(on), qty_01=Decimal(quantity), **changes)


FEED = [
    # Malformed batch whose stock goes, comes back and stays.
    posting("A", 1, 5, batch="123"), posting("A", 3, -5, batch="123"), posting("A", 6, 2, batch="123"),
    # The slot's second batch comes on day 4, a late line of the slot on day 7.
    posting("B", 2), posting("B", 4, batch="L2N1"), posting("B", 7, plant="P2"),
    # The allowed category is missing until day 5; for D it stays missing.
    posting("C", 2, stock_category="EXP2", batch="L1E2"), posting("C", 5),
    posting("D", 3, stock_category="EXP2", batch="L1E2"),
    # A NULL grid value is never covered; two postings of one time cancel out.
    posting("E", 2, 4, grid_value=None, batch="77"), posting("E", 2, -4, grid_value=None, batch="77"),
]


def test_open_findings_of_single_lines(spark):
    found = periods.finding_open_since(stock_df(spark, FEED), categories_df(spark)).collect()
    dates = {(r["material"], r["plant"], r["batch"], r["rule_code"]): (r["first_seen"].day, r["open_since"].day) for r in found}
    assert dates == {
        ("A", "P1", "123", "3"): (1, 6),
        ("B", "P1", "L1N1", "5"): (4, 4),
        ("B", "P1", "L2N1", "5"): (4, 4),
        ("B", "P2", "L1N1", "5"): (7, 7),
        ("C", "P1", "L1E2", "8"): (2, 2),
        ("D", "P1", "", "6"): (3, 3),
        ("D", "P1", "L1E2", "8"): (3, 3),
        ("E", "P1", "77", "1"): (2, 2),
        ("E", "P1", "", "6"): (2, 2),
    }


def test_periods_equal_an_audit_at_every_time(spark):
    stock, categories = stock_df(spark, FEED), categories_df(spark)
    allowed = allowed_categories(categories)
    rows = periods.finding_periods(stock, allowed, F.col("extracted_at")).collect()
    for n in range(1, 8):
        held = sorted(str(r[:14]) for r in rows if r["since"] <= day(n) and (r["until"] is None or r["until"] > day(n)))
        snap = stock_snapshot(stock.where(F.col("extracted_at") <= F.lit(day(n)).cast("timestamp_ntz")))
        assert held == sorted(str(r[:]) for r in audit.audit_findings(snap, allowed).select(*DIMS, "rule_code").collect())


def test_trend_merges_codes_that_share_a_label(spark):
    # Rules 3 and 8 share a label, and rule 8 is in the catalogue twice.
    shared = [("LOTE", "3", "Check"), ("LOTE", "8", "Check"), ("LOTE", "8", "Check ")]
    feed = [
        stock_row("A", extracted_at=dt.datetime(2025, month, 1), qty_01=Decimal(q), batch="123", stock_category="EXP2")
        for month, q in ((1, 5), (2, -5), (4, 1))
    ]
    trend = periods.finding_trend_monthly(
        stock_df(spark, feed), categories_df(spark), catalogue_df(spark, shared), dt.date(2025, 1, 1), dt.date(2025, 6, 1)
    )
    months = defaultdict(list)
    for r in trend.collect():
        months[r["cutoff"].month].append((r["rule_label"], r["findings"], r["lines"]))
    assert months == {2: [("Check", 3, 1)], 3: [("Check", 2, 1)], 4: [("Check", 2, 1)], 5: [("Check", 3, 1)], 6: [("Check", 3, 1)]}


def test_changes_between_two_times(spark):
    changes = periods.finding_changes_between(
        stock_df(spark, FEED), categories_df(spark), catalogue_df(spark, CATALOGUE), day(3), day(6)
    )
    assert {(r["material"], r["batch"], r["change"]) for r in changes.collect()} == {
        ("A", "123", "resolved"), ("A", "123", "new"), ("B", "L1N1", "new"), ("B", "L2N1", "new"),
        ("C", "", "resolved"), ("D", "", "new"), ("D", "L1E2", "new"),
    }


def test_impact_of_allowing_a_category(spark):
    rows = [posting("A", 1), posting("A", 1, stock_category="EXP2", plant="P2"), posting("B", 1), posting("C", 1, grid_value=None),
            posting("D", 1, stock_category=" NAC1"), posting("D", 1, stock_category=None)]
    impact = allowed_category_impact(stock_snapshot(stock_df(spark, rows)), allowed_categories(categories_df(spark)))
    # EXP2: missing for B, C and D, present for A in both plants.
    assert {tuple(r) for r in impact.collect()} == {("1000", "EXP2", 1, 3), ("1000", " NAC1", 0, 0)}
