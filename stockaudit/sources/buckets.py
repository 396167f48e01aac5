"""Stored tables that a run rewrites only where something changed.

A store has one or more parts, such as line sums and the report made from them.
Each part is cut into buckets by a hash of a key column, and a bucket is a folder of
Parquet files. A run writes new folders for the buckets that it touches and then one
log row that names the current folder of every bucket. That row is the commit:
readers see all parts as one run left them, and what a stopped run wrote never
counts. Untouched buckets keep their files. Folders that are no longer current stay
on storage for the retention policy.

Runs on one store follow each other; two at a time are not supported.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockaudit.functions.checks import ntz
from stockaudit.sources.sinks import quote_name, scratch_root

LOG_SCHEMA = (
    "run long, interval_start timestamp_ntz, interval_end timestamp_ntz, settings string, buckets int, "
    "files array<struct<part:string,bucket:int,path:string>>"
)
BUCKET = "_bucket"
TICK = dt.timedelta(microseconds=1)


def extracted_within(start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """Extracted in [start, end); ``None`` is open."""
    inside = F.lit(True)
    if start is not None:
        inside &= F.col("extracted_at") >= ntz(start)
    if end is not None:
        inside &= F.col("extracted_at") < ntz(end)
    return inside


def joined_intervals(intervals: list[tuple]) -> list[tuple]:
    """Intervals with those that touch or overlap put together."""
    result: list[tuple] = []
    for start, end in sorted(intervals, key=lambda i: (i[0] is not None, i[0])):
        if result and (start is None or start <= result[-1][1]):
            result[-1] = (result[-1][0], max(result[-1][1], end))
        else:
            result.append((start, end))
    return result


class Store:
    """The store ``name`` under ``root`` (by default the session's checkpoint
    folder), as its last run left it. ``buckets`` counts for a new store only; an
    existing one keeps its own."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None, buckets: int = 64):
        self.spark = spark
        self.folder = f"{scratch_root(spark, root)}/{name}"
        self.runs = self.log().drop("files").orderBy("run").collect()
        self.files: dict[tuple[str, int], str] = {}
        self.buckets = buckets
        if self.runs:
            self.buckets = self.runs[-1]["buckets"]
            current = self.log().where(F.col("run") == self.runs[-1]["run"]).first()
            self.files = {(f["part"], f["bucket"]): f["path"] for f in current["files"]}

    def log(self) -> DataFrame:
        """One row per run, none before the first."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/_runs")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    @property
    def last_run(self) -> Row | None:
        return self.runs[-1] if self.runs else None

    def not_added(self, rows: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
        """The ``rows`` extracted in [start, end) that no earlier run added."""
        fresh = rows.where(extracted_within(start, end))
        for added in joined_intervals([(r["interval_start"], r["interval_end"]) for r in self.runs if r["interval_end"]]):
            fresh = fresh.where(~extracted_within(*added))
        return fresh

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame, key: str) -> list[int]:
        """The buckets that the values of ``key`` fall into."""
        return sorted(r[0] for r in keys.select(self.bucket(key)).distinct().collect())

    def read(self, part: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
        """The current rows of ``part``, of some ``buckets`` or of all."""
        paths = [p for (of, bucket), p in sorted(self.files.items()) if of == part and (buckets is None or bucket in buckets)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, part: str, rows: DataFrame, key: str, buckets: list[int]) -> DataFrame:
        """Write ``rows`` as the new contents of ``buckets`` and return them as
        stored. They count from the next ``commit`` on."""
        path = f"{self.folder}/{part}-{uuid.uuid4().hex}"
        rows.withColumn(BUCKET, self.bucket(key)).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
        stored = self.spark.read.schema(T.StructType([*rows.schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(path)
        filled = {r[0] for r in stored.select(BUCKET).distinct().collect()}
        if not filled <= set(buckets):
            raise ValueError(f"rows of {part} outside the buckets to rewrite")
        for bucket in buckets:
            self.files.pop((part, bucket), None)
        self.files |= {(part, bucket): f"{path}/{BUCKET}={bucket}" for bucket in filled}
        return stored.drop(BUCKET)

    def commit(self, start: dt.datetime | None = None, end: dt.datetime | None = None, settings: str | None = None) -> None:
        """Make everything written since the last commit current. ``start`` and
        ``end`` say which extraction interval it added, if any."""
        files = [(part, bucket, path) for (part, bucket), path in sorted(self.files.items())]
        row = (len(self.runs), start, end, settings, self.buckets, files)
        log = self.spark.createDataFrame([row], LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{self.folder}/_runs")
        self.runs.append(log.drop("files").first())

    def publish(self, part: str, schema: T.StructType, view: str) -> DataFrame:
        """Point the catalog's ``view`` at the current files of ``part``, in one
        update, and return its rows."""
        paths = sorted(path.removeprefix(f"{self.folder}/") for (of, _), path in self.files.items() if of == part)
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        if paths:
            source = f"SELECT {columns} FROM parquet.`{self.folder}/{{{','.join(paths)}}}`"
        else:
            source = f"SELECT {columns} FROM VALUES ({', '.join(['NULL'] * len(schema))}) AS t({', '.join(schema.names)}) WHERE FALSE"
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote_name(view)} AS {source}")
        return self.read(part, schema)
