"""The stored batch audit report, brought up to date by what new postings touch.

Besides the report a store holds what the next run needs: the line sums, and the
batches of every slot. A run

1. sums its postings per line and adds them to the slots that they fall into;
2. finds the slots that now hold several batches for the first time. Their lines
   gain a finding of rule 5, whatever material and plant they belong to;
3. applies all rules anew to the materials of the new postings and of those slots.
   No rule but 5 looks beyond a material;
4. rewrites the buckets of these materials, in which other materials keep their
   rows. All other buckets keep their files.

Lines and batches never leave the feed, so a slot with several batches stays one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockaudit.functions import checks as X
from stockaudit.functions.joins import stored
from stockaudit.operators.classify import line_checks
from stockaudit.operators.rules import slot_population
from stockaudit.operators.snapshot import stock_snapshot, sum_buckets
from stockaudit.plans.audit import findings_of_lines, label_and_count
from stockaudit.schema import DIMS, QTYS, SUM_TYPE
from stockaudit.sources.buckets import TICK, Store
from stockaudit.sources.tables import allowed_categories, rule_labels

TEXTS = [T.StructField(c, T.StringType()) for c in DIMS]
LINES = T.StructType([*TEXTS, *[T.StructField(q, SUM_TYPE) for q in QTYS], T.StructField("multi_batch_slot", T.BooleanType())])
# Which materials and batches a slot holds; ``counts`` marks the batches that rule 5 counts.
SLOTS = T.StructType(
    [*[T.StructField(c, T.StringType()) for c in ("slot_key", "material", "batch")], T.StructField("counts", T.BooleanType())]
)
REPORT = T.StructType([*TEXTS, T.StructField("rule_label", T.StringType()), T.StructField("finding_count", T.LongType())])


def _settings(*tables: DataFrame) -> str:
    """The same for equal configuration tables, whatever their rows' order."""
    sums = [t.agg(F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)")), F.count("*")).first() for t in tables]
    return " ".join(str(value) for row in sums for value in row)


def _slot_rows(lines: DataFrame) -> DataFrame:
    checked = line_checks(lines).where(F.col("slot_key").isNotNull())
    return checked.select("slot_key", "material", "batch", slot_population().alias("counts")).distinct()


def _of_materials(rows: DataFrame, materials: DataFrame, how: str) -> DataFrame:
    return rows.join(materials, rows["material"].eqNullSafe(materials["touched"]), how)


def add_to_report(
    spark: SparkSession,
    stock: DataFrame,
    categories: DataFrame,
    catalogue: DataFrame,
    name: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    root: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Add the postings of ``stock`` extracted in [start, end) to the stored report
    ``name`` and return the report. Open ends are ``None``. Postings in an interval
    that an earlier run added are left out, so a repeated run changes nothing.

    The report equals ``batch_quality_report`` over all postings added so far. When
    the allowed categories or the rule catalogue have changed since the last run,
    all materials are judged anew. An interval counts as added up to its latest
    posting; rows that arrive afterwards with an earlier extraction time are not
    seen. A run that fails leaves the report as it was. Readers find the report under
    ``name`` in the catalog."""
    store = Store(spark, name, root, buckets)
    allowed, labels = allowed_categories(categories), rule_labels(catalogue)
    settings = _settings(allowed, labels)
    fresh = store.not_added(stock, start, end)
    latest = fresh.agg(F.max("extracted_at")).first()[0]
    same_settings = store.last_run is not None and store.last_run["settings"] == settings
    if latest is None and same_settings:
        return store.publish("report", REPORT, name)

    changes = stored(stock_snapshot(fresh))
    added = stored(_slot_rows(changes))
    slot_buckets = store.touched(added, "slot_key")
    before = store.read("slots", SLOTS, slot_buckets).withColumn("old", F.lit(True))
    slots = before.unionByName(added.withColumn("old", F.lit(False)))
    batch = F.when(F.col("counts"), F.struct("batch"))
    crowded = stored(
        slots.groupBy("slot_key")
        .agg(F.count_distinct(batch).alias("now"), F.count_distinct(F.when(F.col("old"), batch)).alias("earlier"))
        .where("now > 1").select("slot_key", (F.col("earlier") < 2).alias("newly"))
    )
    slots = store.write("slots", slots.drop("old").distinct(), "slot_key", slot_buckets)

    touched = changes.select("material").union(
        slots.join(crowded.where("newly"), "slot_key", "left_semi").select("material")
    )
    if not same_settings:
        touched = touched.union(store.read("lines", LINES).select("material"))
    touched = stored(touched.distinct().withColumnRenamed("material", "touched"))
    line_buckets = store.touched(touched, "touched")

    sums = store.read("lines", LINES, line_buckets).unionByName(changes.withColumn("multi_batch_slot", F.lit(False)))
    lines = (
        sums.groupBy(*DIMS).agg(*sum_buckets(), F.max("multi_batch_slot").alias("known"))
        .withColumn("slot_key", X.slot_key())
        .join(crowded.select("slot_key", F.lit(True).alias("crowded")), "slot_key", "left")
        .select(*DIMS, *[F.col(q).cast(SUM_TYPE).alias(q) for q in QTYS],
                (F.col("known") | F.col("crowded").isNotNull()).alias("multi_batch_slot"))
    )
    lines = store.write("lines", lines, "material", line_buckets)

    findings = findings_of_lines(line_checks(_of_materials(lines, touched, "left_semi")), allowed)
    report = label_and_count(findings, labels).select(*REPORT.names)
    kept = _of_materials(store.read("report", REPORT, line_buckets), touched, "left_anti")
    store.write("report", kept.unionByName(report), "material", line_buckets)
    store.commit(start, latest and latest + TICK, settings)
    return store.publish("report", REPORT, name)
