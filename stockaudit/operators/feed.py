"""Monitoring of the stock feed: extraction delays and estimates at feed
scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockaudit.functions import checks as X
from stockaudit.functions.joins import materialize
from stockaudit.operators.snapshot import stock_redelivery_dedup

# A posting is late when it reaches the feed more than this after posting.
LATE_AFTER_SECONDS = 48 * 3600


def with_delay(stock: DataFrame) -> DataFrame:
    return stock.withColumn("delay_seconds", X.seconds_between("posted_at", "extracted_at"))


def is_late(limit_seconds: int = LATE_AFTER_SECONDS):
    """Extracted more than ``limit_seconds`` after posting (exactly the limit
    is not late), compared to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", F.col("posted_at"), F.col("extracted_at"))
    return micros > F.lit(limit_seconds * 1_000_000)


def late_posting_report(stock: DataFrame, limit_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """One row per posting record that reached the feed late, with its delay
    in whole seconds. Late rows are filtered before de-duplication, so only
    they are shuffled."""
    late = stock.where(is_late(limit_seconds)).select(
        "entry_id", "material", "plant", "posted_at", "extracted_at"
    )
    return with_delay(late.dropDuplicates(["entry_id"]))


def posting_lag_quantiles(stock: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arrival day: number of posting records (exact) and approximate
    median and 99th percentile of the extraction delay in seconds. The
    quantile sketch keeps rank error below ``1/accuracy`` of the day's rows."""
    entries = stock_redelivery_dedup(stock.select("entry_id", "posted_at", "extracted_at"))
    q = F.percentile_approx("delay_seconds", [0.5, 0.99], accuracy)
    return (
        with_delay(entries)
        .groupBy(F.to_date("extracted_at").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("rows_in"), q.alias("q"))
        .select(
            "arrival_date",
            "rows_in",
            F.col("q")[0].cast("long").alias("lag_p50"),
            F.col("q")[1].cast("long").alias("lag_p99"),
        )
    )


def approx_distinct_batches_per_material(stock: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct non-NULL batch values per material.

    Uses mergeable HLL sketches (about 0.8 % standard error at the default
    size); a sketch stays a short exact list while its group is small, so the
    many small materials cost little and the estimate is exact for them.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg("batch", lg_config_k))
    return stock.groupBy("material").agg(F.coalesce(est, F.lit(0)).cast("long").alias("batches"))


def approx_line_quantiles(snap: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per plant: number of lines with a non-NULL unrestricted sum, and its
    approximate median and 95th percentile (values taken from the data)."""
    q = F.percentile_approx("qty_01", [0.5, 0.95], accuracy)
    return (
        snap.where(F.col("qty_01").isNotNull())
        .groupBy("plant")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select(
            "plant",
            "lines",
            F.col("q")[0].cast("decimal(23,3)").alias("p50"),
            F.col("q")[1].cast("decimal(23,3)").alias("p95"),
        )
    )


def heavy_slots(snap: DataFrame, share: float = 0.01) -> DataFrame:
    """Slot keys holding at least ``share`` of all lines with a slot key,
    with their line counts.

    Lines are counted per slot in one aggregate (partial counts per task, so
    a dominant slot costs one row per task). The slot counts, one row per
    slot, are checkpointed so that the grand total and the filter read them
    once; the total comes back to the driver as one number.
    """
    counts = materialize(
        snap.select(X.slot_key().alias("slot_key"))
        .where(F.col("slot_key").isNotNull())
        .groupBy("slot_key")
        .agg(F.count(F.lit(1)).alias("lines_est"))
    )
    total = counts.agg(F.sum("lines_est")).first()[0] or 0
    return counts.where(F.col("lines_est") >= F.lit(share * total))


# Reference SQL (DuckDB dialect), used by the tests.

LATE_POSTING_REPORT_SQL = """
SELECT DISTINCT entry_id, material, plant, posted_at, extracted_at,
       CAST(floor(epoch_us(extracted_at - posted_at) / 1000000) AS BIGINT) AS delay_seconds
FROM batch_stock
WHERE extracted_at > posted_at + INTERVAL 48 HOUR
"""
