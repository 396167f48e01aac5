"""When each audit finding held, from one pass over the feed.

A posting counts from some point in time on, ``at``. What the audit asks of text
columns never changes for a line, a slot only gains batches and a material only
gains categories, so each of these needs one point in time. Only the sums of a
line go up and down; a running total per line tells when they were zero. So the
work follows the number of changes, not the number of points in time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions import checks as X
from stockaudit.functions.checks import ntz
from stockaudit.operators.classify import check_columns
from stockaudit.operators.relational import label_findings
from stockaudit.operators.rules import distinct_allowed, line_rule_conditions, mark_allowed
from stockaudit.operators.snapshot import by_line
from stockaudit.schema import BATCH_KEY, BATCH_LEVEL_DIMS, COVERAGE_KEY, DIMS, QTYS, SUM_TYPE
from stockaudit.sources.tables import allowed_categories, rule_labels

# Rules that depend on a line's sums; the others hold from some time on.
STOCK_RULES = {"1", "2", "3", "4"}


def _malformed() -> Column:
    return X.is_true(check_columns()["invalid"])


def _well_formed() -> Column:
    return ~(_malformed() & X.all_not_null(BATCH_KEY))


def stock_states(rows: DataFrame) -> DataFrame:
    """Per line the periods in which it held stock, held none, or neither is
    known: ``at``, ``until`` (NULL for the last one), ``has_stock``, ``no_stock``,
    and ``first`` on the line's first period.

    The running totals are taken over single postings, and the last of those that share
    a point in time has the sums that held from then on. So rows are sorted once, as
    narrow as they are stored."""
    line = Window.partitionBy(*DIMS).orderBy("at")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct("has_stock", "no_stock")
    return (
        by_line(rows)
        .select(
            "at", *DIMS,
            *[F.sum(q).over(so_far).cast(SUM_TYPE).alias(q) for q in QTYS],
            F.lead("at").over(line).alias("next_at"),
        )
        .where(~F.col("next_at").eqNullSafe(F.col("at")))
        .select(
            "at", *DIMS,
            X.is_true(X.has_stock(QTYS)).alias("has_stock"),
            X.is_true(X.has_no_stock(QTYS)).alias("no_stock"),
        )
        .withColumn("before", F.lag(state).over(line))
        .where(~F.col("before").eqNullSafe(state))
        .withColumn("until", F.lead("at").over(line))
        .withColumn("first", F.col("before").isNull())
        .drop("before")
    )


def crowded_slots(rows: DataFrame) -> DataFrame:
    """``slot_key`` and ``crowded_at``, when the slot got its second well-formed,
    unblocked batch. A NULL batch is a value of its own."""
    batches = (
        rows.where(_well_formed() & X.is_true(X.is_unblocked("deletion_flag")))
        .select(X.slot_key().alias("slot_key"), "batch", "at")
        .where(F.col("slot_key").isNotNull())
        .groupBy("slot_key", "batch")
        .agg(F.min("at").alias("crowded_at"))
    )
    order = F.row_number().over(Window.partitionBy("slot_key").orderBy("crowded_at"))
    return batches.withColumn("order", order).where("order = 2").select("slot_key", "crowded_at")


def line_periods(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    """The periods of all rules that report stock lines."""
    lines = (
        stock_states(rows)
        .withColumn("slot_key", X.slot_key())
        .join(crowded_slots(rows), "slot_key", "left")
        .withColumns(
            {
                "invalid_line": _malformed(),
                "valid_line": _well_formed(),
                "blocked": X.is_blocked("deletion_flag"),
                "unblocked": X.is_unblocked("deletion_flag"),
                "multi_batch_slot": F.col("crowded_at").isNotNull(),
            }
        )
    )
    never = F.lit(None).cast(rows.schema["at"].dataType)

    def period(code: str, holds: Column) -> Column:
        since, until = F.col("at"), F.col("until")
        if code not in STOCK_RULES:
            holds, until = holds & F.col("first"), never
        if code == "5":
            since = F.greatest("at", "crowded_at")
        return F.when(holds, F.struct(F.lit(code).alias("rule_code"), since.alias("since"), until.alias("until")))

    periods = F.array_compact(F.array(*[period(*rule) for rule in line_rule_conditions().items()]))
    return mark_allowed(lines, allowed).select(*DIMS, F.explode(periods).alias("period")).select(*DIMS, "period.*")


def missing_category_periods(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    """The periods of rule 6: from a material's first posting at a place until its
    first posting in the missing category."""
    place = ["material", "material_type", "sales_org", "plant", "grid_value"]
    places = rows.groupBy(*place).agg(F.min("at").alias("since"))
    covered = rows.groupBy(*COVERAGE_KEY).agg(F.min("at").alias("until"))
    missing = (
        places.join(distinct_allowed(allowed), "sales_org")
        .join(covered, COVERAGE_KEY, "left")
        .where(F.col("until").isNull() | (F.col("until") > F.col("since")))
    )
    dims = [F.lit("").alias(c) if c in BATCH_LEVEL_DIMS else F.col(c) for c in DIMS]
    return missing.select(*dims, F.lit("6").alias("rule_code"), "since", "until")


def finding_periods(stock: DataFrame, allowed: DataFrame, at: Column) -> DataFrame:
    """Every finding (DIMS, ``rule_code``) with the periods in which it held:
    from ``since`` until before ``until``, NULL if it still holds.

    ``at`` is the time from which a row of ``stock`` counts; rows where it is NULL
    never do. Periods of one finding neither touch nor overlap."""
    rows = stock.select(at.alias("at"), *DIMS, *QTYS).where(F.col("at").isNotNull())
    return line_periods(rows, allowed).unionByName(missing_category_periods(rows, allowed))


def finding_open_since(stock: DataFrame, categories: DataFrame) -> DataFrame:
    """Every finding that holds now, with the extraction time at which it first
    appeared and the one since which it has held without a break."""
    periods = finding_periods(stock, allowed_categories(categories), F.col("extracted_at"))
    return (
        periods.groupBy(*DIMS, "rule_code")
        .agg(
            F.min("since").alias("first_seen"),
            F.max("since").alias("open_since"),
            F.max(F.col("until").isNull()).alias("open"),
        )
        .where("open")
        .drop("open")
    )


def finding_trend_monthly(
    stock: DataFrame,
    categories: DataFrame,
    catalogue: DataFrame,
    first: dt.date = dt.date(2024, 2, 1),
    last: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """Findings and report rows per rule label at every month start from
    ``first`` to ``last``, each from the feed as extracted by then.

    Every period adds one finding at its start and takes it away at its end, and
    running totals give the months. Codes of one line that share a label make one
    report row, so lines are counted where their number of findings leaves or
    reaches zero."""
    cutoff = F.greatest(F.add_months(F.trunc(F.to_date("extracted_at"), "month"), 1), F.lit(first))
    periods = finding_periods(stock, allowed_categories(categories), F.when(cutoff <= F.lit(last), cutoff))
    changes = F.array(
        F.struct(F.col("since").alias("month"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")),
    )
    line = Window.partitionBy(*DIMS, "rule_label").orderBy("month")
    held = F.sum("change").over(line)
    per_line = (
        label_findings(periods, rule_labels(catalogue))
        .select(*DIMS, "rule_label", F.explode(changes).alias("step"))
        .select(*DIMS, "rule_label", "step.*")
        .where(F.col("month").isNotNull())
        .repartition(*DIMS, "rule_label")
        .groupBy(*DIMS, "rule_label", "month")
        .agg(F.sum("change").alias("change"))
        .withColumn("line_change", (held > 0).cast("int") - (held > F.col("change")).cast("int"))
    )
    label = Window.partitionBy("rule_label").orderBy("month")
    totals = (
        per_line.groupBy("rule_label", "month")
        .agg(F.sum("change").alias("change"), F.sum("line_change").alias("line_change"))
        .select(
            "rule_label", "month",
            F.coalesce(F.add_months(F.lead("month").over(label), -1), F.lit(last)).alias("through"),
            F.sum("change").over(label).alias("findings"),
            F.sum("line_change").over(label).alias("lines"),
        )
        .where("lines > 0")
    )
    months = F.explode(F.sequence("month", "through", F.expr("INTERVAL 1 MONTH"))).alias("cutoff")
    return totals.select(months, "rule_label", "findings", "lines").withColumn(
        "cutoff", F.col("cutoff").cast("timestamp_ntz")
    )


def finding_changes_between(
    stock: DataFrame,
    categories: DataFrame,
    catalogue: DataFrame,
    before: dt.datetime,
    after: dt.datetime,
) -> DataFrame:
    """Report rows (line and label) present at only one of two cutoffs, ``before``
    being the earlier one: 'new' if only at ``after``, 'resolved' if only at
    ``before``."""
    extracted = F.col("extracted_at")
    at = F.when(extracted < ntz(before), ntz(before)).when(extracted < ntz(after), ntz(after))
    periods = finding_periods(stock, allowed_categories(categories), at)
    seen = (
        label_findings(periods, rule_labels(catalogue))
        .groupBy(*DIMS, "rule_label")
        .agg(F.max(F.col("since") == ntz(before)).alias("was"), F.max(F.col("until").isNull()).alias("is"))
    )
    change = F.when(F.col("is"), "new").otherwise("resolved").alias("change")
    return seen.where(F.col("was") != F.col("is")).select(*DIMS, "rule_label", change)
