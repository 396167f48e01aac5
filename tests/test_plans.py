"""Physical plan checks: no Python evaluation and no cartesian products in
the audit, configuration lookups broadcast, filters pushed into the scan."""

from __future__ import annotations

from builders import stock_df, stock_row
from conftest import data_dir
from pyspark.sql import functions as F
from stockaudit import jobs
from stockaudit.operators.classify import valid_batches
from stockaudit.operators.movements import negative_stock_periods, stock_age_fifo
from stockaudit.operators.snapshot import stock_snapshot, zero_sum_lines
from stockaudit.plans.increments import line_sums
from stockaudit.plans.periods import stock_states
from stockaudit.schema import DIMS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_and_pairs_free(spark):
    plan = plan_of(jobs.batch_quality_report(spark, data_dir("sf0.01")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_filtered_report_pushes_filters_into_scan(spark):
    df = jobs.batch_quality_report_filtered(spark, data_dir("sf0.01"))
    plan = plan_of(df)
    stock_scans = [part for part in plan.split("FileScan parquet")[1:] if "batch_stock" in part.split("ReadSchema")[0]]
    assert stock_scans
    for scan in stock_scans:
        assert "EqualTo(material_type,PROD), EqualTo(sales_org,E" in scan


def test_snapshot_reads_only_needed_columns(spark):
    df = jobs.rule7_valuation_mismatch(spark, data_dir("sf0.01"))
    plan = plan_of(df)
    assert "qty_01" not in plan.split("ReadSchema:")[1].split("\n")[0]


def dealt_out(df) -> int:
    """How often the plan of ``df`` brings rows with equal keys together anew."""
    return plan_of(df).count("Exchange hashpartitioning")


def test_stock_age_brings_postings_together_by_line_once(spark):
    assert dealt_out(stock_age_fifo(stock_df(spark, [stock_row("M1")]))) == 1


def test_negative_periods_bring_postings_together_by_line_once(spark):
    assert dealt_out(negative_stock_periods(stock_df(spark, [stock_row("M1")]))) == 1


def test_stock_states_bring_postings_together_by_line_once(spark):
    assert dealt_out(stock_states(stock_df(spark, [stock_row("M1")]).withColumnRenamed("extracted_at", "at"))) == 1


def summed_before_shuffle(df) -> bool:
    """Whether tasks that read the postings already sum them."""
    return "Aggregate" in plan_of(df).rsplit("Exchange hashpartitioning", 1)[1]


def test_snapshot_keeps_no_sums_while_reading(spark):
    assert not summed_before_shuffle(stock_snapshot(stock_df(spark, [stock_row("M1")])))


def test_valid_batches_keep_no_sums_while_reading(spark):
    assert not summed_before_shuffle(valid_batches(stock_snapshot(stock_df(spark, [stock_row("M1")]))))


def test_zero_sum_lines_keep_no_sums_while_reading(spark):
    assert not summed_before_shuffle(zero_sum_lines(stock_df(spark, [stock_row("M1")])))


def test_stored_snapshot_keeps_no_sums_while_reading(spark):
    assert not summed_before_shuffle(line_sums(stock_df(spark, [stock_row("M1")]), "extracted_at"))


def test_stock_states_sort_postings_without_summing_them_first(spark):
    assert "Aggregate" not in plan_of(stock_states(stock_df(spark, [stock_row("M1")]).withColumnRenamed("extracted_at", "at")))


def test_adding_to_a_stored_snapshot_keeps_no_sums_while_reading(spark):
    rows = stock_df(spark, [stock_row("M1")])
    assert not summed_before_shuffle(line_sums(rows.unionByName(rows), "extracted_at"))


def test_tasks_sum_no_more_lines_when_there_are_more_postings(spark):
    small = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    }
    before = {key: spark.conf.get(key) for key in small}
    line = stock_df(spark, [stock_row("M1")]).drop("material")
    largest = []
    try:
        for key, size in small.items():
            spark.conf.set(key, size)
        for lines in (5_000, 50_000):
            postings = line.crossJoin(spark.range(2 * lines).select((F.col("id") % lines).cast("string").alias("material")))
            parts = (
                valid_batches(stock_snapshot(postings))
                .groupBy(F.spark_partition_id()).agg(F.count("material"), F.sum("qty_01")).collect()
            )
            assert (sum(p[1] for p in parts), sum(p[2] for p in parts)) == (lines, 10 * lines)
            largest.append(max(p[1] for p in parts))
    finally:
        for key, size in before.items():
            spark.conf.set(key, size)
    assert largest[1] < 2 * largest[0]
