"""Spark settings the jobs are designed for.

The jobs leave physical choices to Catalyst and adaptive query execution.
These settings size shuffles for the input and keep adaptive execution's
partition coalescing and skew splitting on.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Bytes that a scan task reads, and that a shuffle partition should hold.
SCAN_BYTES = 128 * 1024 * 1024
SHUFFLE_BYTES = 256 * 1024 * 1024
# Part of the input that reaches the largest shuffle: the line sums leave out
# most columns and repeats of a line before it.
SHUFFLED_SHARE = 0.05


def recommended_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for an audit over ``input_bytes`` of Parquet on ``cores``
    executor cores: shuffle partitions by shuffled bytes (at least two per
    core), adaptive coalescing of small ones, and skew splitting."""
    partitions = max(2 * cores, math.ceil(SHUFFLED_SHARE * input_bytes / SHUFFLE_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SCAN_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_BYTES),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
        "spark.sql.ansi.enabled": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply ``settings`` to the session (runtime SQL settings only)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
