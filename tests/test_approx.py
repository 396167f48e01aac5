"""Estimates stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest
from conftest import data_dir
from helpers import duck_connect, duck_rows
from pyspark.sql import functions as F
from stockaudit import jobs
from stockaudit.functions import checks as X


def test_distinct_batches_per_material(spark):
    t = jobs.Tables(spark, data_dir("sf0.01"))
    exact = {r[0]: r[1] for r in t.stock.groupBy("material").agg(F.count_distinct("batch")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_distinct_batches_per_material(spark, data_dir("sf0.01")).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= (1 if n < 20 else 0.05 * n), (m, n, est[m])


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_line_quantiles(spark):
    t = jobs.Tables(spark, data_dir("sf0.01"))
    per_plant = {}
    for r in t.snapshot.where("qty_01 IS NOT NULL").select("plant", "qty_01").collect():
        per_plant.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_line_quantiles(spark, data_dir("sf0.01")).collect():
        values = per_plant[r["plant"]]
        assert r["lines"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p95"], 0.95)


def test_posting_lag_quantiles(spark):
    t = jobs.Tables(spark, data_dir("sf0.01"))
    entries = t.stock.dropDuplicates(["entry_id"]).select(
        F.to_date("extracted_at").alias("d"), X.seconds_between("posted_at", "extracted_at").alias("lag")
    )
    per_day = {}
    for r in entries.collect():
        per_day.setdefault(r[0], []).append(r[1])
    out = jobs.posting_lag_quantiles(spark, data_dir("sf0.01")).collect()
    assert {r["arrival_date"] for r in out} == per_day.keys()
    for r in out:
        values = per_day[r["arrival_date"]]
        assert r["rows_in"] == len(values)
        assert _rank_ok(values, r["lag_p50"], 0.5) and _rank_ok(values, r["lag_p99"], 0.99)


def test_heavy_slots(spark):
    t = jobs.Tables(spark, data_dir("sf0.01"))
    counts = {
        r[0]: r[1]
        for r in t.snapshot.select(X.slot_key().alias("k")).where("k IS NOT NULL").groupBy("k").count().collect()
    }
    total = sum(counts.values())
    got = {r[0]: r[1] for r in jobs.approx_heavy_slots(spark, data_dir("sf0.01")).collect()}
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.005 * total


def test_sampled_rates_are_near_the_exact_ones(spark):
    folder = data_dir("sf0.01")
    lines = jobs.stock_snapshot(spark, folder).count()
    exact = {r[0]: r[1] / lines for r in jobs.batch_quality_report(spark, folder).groupBy("rule_label").count().collect()}
    out = {r["rule_label"]: r for r in jobs.sampled_finding_rates(spark, folder).collect()}
    assert len(out) >= 6
    for label, r in out.items():
        assert 0 < r["flagged_lines"] <= r["sample_lines"]
        error = 5 * (exact[label] * (1 - exact[label]) / r["sample_lines"]) ** 0.5 + 0.01
        assert abs(r["share"] - exact[label]) < error


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_batches_stay_within_the_stated_error(spark, folder):
    sql = """
    WITH months AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS m),
    moved AS (SELECT DISTINCT plant, material, batch, date_trunc('month', posted_at)::DATE AS month
              FROM batch_stock WHERE batch IS NOT NULL)
    SELECT plant, strftime(a.m, '%Y-%m'), strftime(b.m, '%Y-%m'), count(DISTINCT (material, batch))
    FROM months a JOIN months b ON a.m <= b.m JOIN moved ON month BETWEEN a.m AND b.m GROUP BY ALL
    """
    exact = {r[:3]: r[3] for r in duck_rows(duck_connect(data_dir(folder), ["batch_stock"]), sql)}
    found = {tuple(r)[:3]: r["batches"] for r in jobs.active_batches_per_period(spark, data_dir(folder)).collect()}
    assert found.keys() == exact.keys()
    for period, n in exact.items():
        assert abs(found[period] - n) <= (1 if n < 20 else 0.05 * n), period
