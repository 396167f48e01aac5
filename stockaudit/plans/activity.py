"""Distinct batches that a plant moved in any period, from stored daily sketches.

A sketch estimates how many different values it has seen, and sketches can be merged.
One per plant and posting day is stored; a question about any period merges those of
its days and never reads the postings again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockaudit.sources.sinks import publish

# 2^14 registers keep the standard error at 0.8%. Small counts are exact.
REGISTERS_LOG2 = 14


def store_daily_batches(spark: SparkSession, stock: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Store a sketch of the distinct (material, batch) per ``plant`` and posting
    ``day`` as table ``name``. Postings without a batch don't count; repeated rows
    change nothing."""
    batch = F.to_json(F.array("material", "batch"))
    daily = (
        stock.where("batch IS NOT NULL")
        .groupBy("plant", F.to_date("posted_at").alias("day"))
        .agg(F.hll_sketch_agg(batch, REGISTERS_LOG2).alias("batches"))
    )
    return publish(spark, daily, name, root=root)


def batches_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``plant`` and its estimated number of ``batches`` from ``first`` to ``last``."""
    merged = daily.where(F.col("day").between(first, last)).groupBy("plant").agg(F.hll_union_agg("batches").alias("all"))
    return merged.select("plant", F.hll_sketch_estimate("all").alias("batches"))


def batches_per_period(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The same for every run of whole months from ``first`` to ``last`` (month
    starts): ``plant``, ``from_month`` and ``to_month`` as ``YYYY-MM``, ``batches``.
    Days are merged per month, and months per period."""
    month = F.to_date(F.trunc("day", "month"))
    monthly = (
        daily.where(F.col("day").between(first, F.last_day(F.lit(last))))
        .groupBy("plant", month.alias("month")).agg(F.hll_union_agg("batches").alias("batches"))
    )
    step = F.expr("INTERVAL 1 MONTH")
    periods = monthly.withColumn("from", F.explode(F.sequence(F.lit(first), F.col("month"), step))).withColumn(
        "to", F.explode(F.sequence(F.col("month"), F.lit(last), step))
    )
    merged = periods.groupBy("plant", "from", "to").agg(F.hll_union_agg("batches").alias("batches"))
    return merged.select(
        "plant", F.date_format("from", "yyyy-MM").alias("from_month"), F.date_format("to", "yyyy-MM").alias("to_month"),
        F.hll_sketch_estimate("batches").alias("batches"),
    )
