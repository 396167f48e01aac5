"""The stored audit report equals a full run after every increment, and only what
new postings touch is rewritten."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from builders import CATALOGUE, GOLDEN_CATEGORIES, catalogue_df, categories_df, stock_df, stock_row
from conftest import data_dir
from helpers import bag, spark_rows
from stockaudit import jobs
from stockaudit.plans.audit import batch_quality_report
from stockaudit.plans.history import stock_as_of
from stockaudit.plans.incremental_audit import add_to_report
from stockaudit.sources.buckets import Store

CUTS = [dt.datetime(2024, 9, 1), dt.datetime(2025, 7, 1), dt.datetime(2025, 10, 1), dt.datetime(2025, 12, 30)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_equals_full_run_after_every_increment(spark, folder):
    t = jobs.Tables(spark, data_dir(folder))
    name = f"audit_{uuid.uuid4().hex[:8]}"
    for start, end in zip([None, *CUTS], [*CUTS, None], strict=True):
        report = add_to_report(spark, t.stock, t.categories, t.catalogue, name, start, end, buckets=8)
        so_far = t.stock if end is None else stock_as_of(t.stock, end)
        assert bag(spark_rows(report)) == bag(spark_rows(batch_quality_report(so_far, t.categories, t.catalogue)))
    files = Store(spark, name).files
    again = add_to_report(spark, t.stock, t.categories, t.catalogue, name, CUTS[0], CUTS[2])
    assert Store(spark, name).files == files and bag(spark_rows(again)) == bag(spark_rows(report))
    assert bag(spark_rows(spark.table(name))) == bag(spark_rows(report))


class Feed:
    """A feed of made-up postings, one day after the other."""

    def __init__(self, spark):
        self.spark, self.rows, self.name = spark, [], f"audit_{uuid.uuid4().hex[:8]}"
        self.categories, self.catalogue = GOLDEN_CATEGORIES, CATALOGUE

    def add(self, *postings):
        """Findings after the postings of one more day, as (material, batch, label)."""
        day = dt.datetime(2025, 1, 1) + dt.timedelta(days=len(self.rows))
        self.rows.append([stock_row(m, **{"extracted_at": day, **changes}) for m, changes in postings])
        stock = stock_df(self.spark, [r for rows in self.rows for r in rows])
        configuration = categories_df(self.spark, self.categories), catalogue_df(self.spark, self.catalogue)
        self.before = Store(self.spark, self.name).files
        report = add_to_report(self.spark, stock, *configuration, self.name, buckets=16)
        self.after = Store(self.spark, self.name).files
        rows = spark_rows(report)
        assert bag(rows) == bag(spark_rows(batch_quality_report(stock, *configuration)))
        return {(r[0], r[4], r[13]) for r in rows}

    def rewritten(self, part):
        return {b for (of, b), path in self.after.items() if of == part and self.before.get((of, b)) != path}


def test_stock_that_cancels_withdraws_a_finding(spark):
    feed = Feed(spark)
    stocked = ("A", "123", "Invalid batch, unblocked, with stock")
    empty = ("A", "123", "Invalid batch, unblocked, no stock")
    assert stocked in feed.add(("A", {"batch": "123"}))
    found = feed.add(("A", {"batch": "123", "qty_01": Decimal("-5")}))
    assert stocked not in found and empty in found


def test_slot_gains_a_second_batch_through_another_material(spark):
    """M + 1AZ30 + NAC1 and M1 + AZ30 + NAC1 are the same slot."""
    feed = Feed(spark)
    several = "Several batches in one stock category"
    others = [(f"X{i}", {}) for i in range(40)]
    found = feed.add(("M", {"grid_value": "1AZ30", "plant": "P9"}), *others)
    assert not [f for f in found if f[2] == several]
    found = feed.add(("M1", {"batch": "L2N1"}))
    assert {f for f in found if f[2] == several} == {("M", "L1N1", several), ("M1", "L2N1", several)}
    assert len(feed.rewritten("lines")) <= 2
    found = feed.add(("M", {"grid_value": "1AZ30", "batch": "99", "deletion_flag": "X"}))
    assert ("M", "99", several) in found


def test_missing_category_gets_its_first_batch(spark):
    feed = Feed(spark)
    missing = ("A", "", "No batch in an allowed stock category")
    assert missing in feed.add(("A", {"sales_org": "2000"}))
    assert missing not in feed.add(("A", {"sales_org": "2000", "stock_category": "EXP2", "batch": "L1E2"}))


def test_changed_configuration_judges_everything_anew(spark):
    feed = Feed(spark)
    refused = ("A", "L1N1", "Stock category not allowed")
    assert refused in feed.add(("A", {"sales_org": "5000"}), ("B", {}))
    feed.categories = [*GOLDEN_CATEGORIES, ("5000", "NAC1")]
    assert refused not in feed.add()
