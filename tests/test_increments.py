"""Incremental snapshot merges: the result equals a full recomputation and
a repeated interval is not added twice."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal
from pathlib import Path

import pytest
from builders import stock_df, stock_row
from conftest import data_dir
from helpers import bag, spark_rows
from stockaudit import jobs
from stockaudit.operators.snapshot import stock_snapshot
from stockaudit.plans import increments as INC
from stockaudit.sources.buckets import Store

CUT = dt.datetime(2025, 7, 1)


def test_merge_equals_full_snapshot_and_is_idempotent(spark):
    t = jobs.Tables(spark, data_dir("sf0.001"))
    name = f"merged_{uuid.uuid4().hex[:8]}"
    want = bag(spark_rows(stock_snapshot(t.stock)))
    first = INC.snapshot_increment_merge(spark, t.stock, name, CUT)
    assert bag(spark_rows(first)) == want
    again = INC.merge_interval(spark, t.stock, name, CUT, None)
    assert bag(spark_rows(again.drop("last_extracted_at"))) == want
    assert len(Store(spark, name).runs) == 2


def test_partial_state_before_the_increment(spark):
    t = jobs.Tables(spark, data_dir("sf0.001"))
    name = f"merged_{uuid.uuid4().hex[:8]}"
    base = INC.merge_interval(spark, t.stock, name, None, CUT)
    want = bag(spark_rows(stock_snapshot(t.stock.where("extracted_at < TIMESTAMP_NTZ '2025-07-01 00:00:00'"))))
    assert bag(spark_rows(base.drop("last_extracted_at"))) == want


def posting(material, day, quantity=1):
    return stock_row(material, extracted_at=dt.datetime(2025, 1, day), qty_01=Decimal(quantity))


def stored(table):
    return {r["material"]: (int(r["qty_01"]), r["last_extracted_at"].day) for r in table.collect()}


def test_repeated_interval_keeps_later_ones(spark):
    feed = stock_df(spark, [posting("A", 1), posting("B", 2), posting("C", 3)])
    name = f"merged_{uuid.uuid4().hex[:8]}"
    for day in (1, 2, 3, 2):
        table = INC.merge_interval(spark, feed, name, dt.datetime(2025, 1, day), dt.datetime(2025, 1, day + 1))
    assert stored(table) == {"A": (1, 1), "B": (1, 2), "C": (1, 3)}


def test_open_run_adds_what_arrived_since(spark):
    name = f"merged_{uuid.uuid4().hex[:8]}"
    rows = [posting("A", 1), posting("B", 2)]
    assert stored(INC.merge_interval(spark, stock_df(spark, rows), name)) == {"A": (1, 1), "B": (1, 2)}
    rows += [posting("A", 5, 3), posting("C", 4)]
    for _ in range(2):
        table = INC.merge_interval(spark, stock_df(spark, rows), name)
        assert stored(table) == {"A": (4, 5), "B": (1, 2), "C": (1, 4)}
    assert len(Store(spark, name).runs) == 2


def test_unreadable_log_stops_the_run(spark, scratch):
    name = f"merged_{uuid.uuid4().hex[:8]}"
    folder = Path(scratch, "checkpoints", name, "_runs")
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("deliberately no Parquet file")
    with pytest.raises(Exception, match="part-0"):
        INC.merge_interval(spark, stock_df(spark, [posting("A", 1)]), name)


def test_catalog_shows_the_last_run(spark):
    name = f"merged_{uuid.uuid4().hex[:8]}"
    rows = [posting("A", 1)]
    INC.merge_interval(spark, stock_df(spark, rows), name)
    INC.merge_interval(spark, stock_df(spark, [*rows, posting("A", 2), posting("B", 3)]), name)
    assert stored(spark.table(name)) == {"A": (2, 2), "B": (1, 3)}


def test_small_increment_rewrites_one_bucket(spark):
    name = f"merged_{uuid.uuid4().hex[:8]}"
    rows = [posting(f"M{i}", 1) for i in range(200)]
    INC.merge_interval(spark, stock_df(spark, rows), name, buckets=16)
    before = Store(spark, name).files
    INC.merge_interval(spark, stock_df(spark, [*rows, posting("M7", 2)]), name)
    after = Store(spark, name).files
    assert before.keys() == after.keys() and len([k for k in before if before[k] != after[k]]) == 1
