"""Batch checks and the two classifiers of malformed batch numbers.

A line is *invalid* (malformed) when its batch number fails a format check.
It is *valid* when no invalid line has the same material, grid value, stock
category and batch, NULL never matching. Both classifiers decide invalidity
from columns that every line with the same batch key shares, so "no invalid
line with my key" reduces to a row-level test: a line is valid unless it is
itself invalid and all four key columns are non-NULL. No self join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockaudit.functions import checks as X
from stockaudit.schema import BATCH_KEY, DIMS, QTYS

FORMAT_MODE = "format"
DUPLICATE_MODE = "duplicate"
MODES = (FORMAT_MODE, DUPLICATE_MODE)

CHECK_COLUMNS = [
    "is_numeric",
    "has_space",
    "suffix_mismatch",
    "invalid",
    "blocked",
    "has_stock",
    "no_stock",
]


def check_columns() -> dict[str, Column]:
    """The per-line batch checks under three-valued logic."""
    numeric = X.is_numeric("batch")
    space = X.contains_space("batch")
    suffix = X.suffix_mismatch("batch", "stock_category")
    return {
        "is_numeric": numeric,
        "has_space": space,
        "suffix_mismatch": suffix,
        "invalid": numeric | space | suffix,
        "blocked": X.is_blocked("deletion_flag"),
        "has_stock": X.has_stock(QTYS),
        "no_stock": X.has_no_stock(QTYS),
    }


def batch_checks_per_row(snap: DataFrame) -> DataFrame:
    """Every line with the individual checks the audit applies."""
    cols = check_columns()
    return snap.select(*DIMS, *[cols[c].alias(c) for c in CHECK_COLUMNS])


def with_slot_key(df: DataFrame) -> DataFrame:
    return df.withColumn("slot_key", X.slot_key())


def _with_validity(lines: DataFrame, invalid: Column) -> DataFrame:
    return lines.withColumn("invalid_line", invalid).withColumn(
        "valid_line", ~(F.col("invalid_line") & X.all_not_null(BATCH_KEY))
    )


def line_checks(snap: DataFrame) -> DataFrame:
    """Add ``slot_key``, the checks and the flags ``invalid_line`` and
    ``valid_line`` (never NULL) of the format classifier, all of which depend on
    nothing but the line itself."""
    cols = check_columns()
    checked = (
        with_slot_key(snap)
        .withColumns({c: cols[c] for c in ("is_numeric", "has_space", "blocked", "has_stock", "no_stock")})
        .withColumn("unblocked", X.is_unblocked("deletion_flag"))
    )
    return _with_validity(checked, X.is_true(cols["invalid"]))


def slot_stats(rows: DataFrame) -> DataFrame:
    """Per non-NULL slot key: ``crowded`` (more than one distinct batch value
    over all lines) and, for each classifier, ``multi_<mode>`` (more than
    one distinct batch value among the slot's valid, unblocked lines). A
    NULL batch counts as a value of its own.

    ``rows`` may be raw postings or snapshot lines: every posting belongs to
    one line and all checks used here depend only on a line's text columns,
    so both give the same sets. Reading raw postings lets Spark pre-aggregate
    instead of building the line sums again.

    Two hash aggregates with map-side partial steps: distinct (slot, batch)
    pairs with a flag per population, then per slot the number of pairs in
    each population. Only distinct pairs are shuffled, so a slot holding a
    third of all rows still sends one row per batch value and task.
    """
    cols = check_columns()
    unblocked = X.is_true(X.is_unblocked("deletion_flag"))
    keyed = X.all_not_null(BATCH_KEY)
    format_valid = ~(X.is_true(cols["invalid"]) & keyed)
    spaced_or_numeric = X.is_true(cols["is_numeric"] | cols["has_space"]) & keyed
    populations = {
        "fmt": unblocked & format_valid,
        "unb": unblocked,
        "dup": unblocked & ~spaced_or_numeric,
    }
    pairs = (
        rows.select(X.slot_key().alias("slot_key"), *BATCH_KEY, "deletion_flag")
        .where(F.col("slot_key").isNotNull())
        .groupBy("slot_key", "batch")
        .agg(*[F.max(F.when(cond, 1).otherwise(0)).alias(f"_{n}") for n, cond in populations.items()])
    )
    counts = pairs.groupBy("slot_key").agg(
        F.count(F.lit(1)).alias("_all"), *[F.sum(f"_{n}").alias(f"_{n}") for n in populations]
    )
    crowded = F.col("_all") > 1
    return counts.select(
        "slot_key",
        crowded.alias("crowded"),
        (F.col("_fmt") > 1).alias(f"multi_{FORMAT_MODE}"),
        F.when(crowded, F.col("_dup") > 1).otherwise(F.col("_unb") > 1).alias(f"multi_{DUPLICATE_MODE}"),
    )


def classify(
    snap: DataFrame,
    mode: str = FORMAT_MODE,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Add ``slot_key``, the checks, the classifier's ``invalid_line`` and
    ``valid_line`` flags and the rule 5 mark ``multi_batch_slot`` (all never
    NULL) to every line of ``snap``.

    Slot facts come from ``rows`` (the raw postings behind ``snap``, or
    ``snap`` itself when not given) and are attached with one join on the
    slot key. Only flagged slots take part, so the joined side is small; the
    planner broadcasts it when it is small at run time and otherwise
    sort-merges, splitting skewed slots. In format mode ``crowded`` is only
    set for slots that are also flagged for rule 5, since it is not used
    there. Lines without a slot key stay in the join: splitting them off would
    push the filter below the line sums and scan the postings a second time,
    while adaptive execution already splits the one partition they share when
    it is large.
    """
    if mode not in MODES:
        raise ValueError(f"unknown classifier mode {mode!r}; expected one of {MODES}")
    # Only slots with a fact set are kept (a line whose slot is absent gets
    # FALSE), which shrinks the joined side to the few flagged slots.
    stats = (
        slot_stats(snap if rows is None else rows)
        .select("slot_key", "crowded", F.col(f"multi_{mode}").alias("multi_batch_slot"))
        .where(F.col("multi_batch_slot") | (F.col("crowded") & F.lit(mode == DUPLICATE_MODE)))
    )
    df = (
        line_checks(snap)
        .join(stats, "slot_key", "left")
        .withColumns({c: X.is_true(F.col(c)) for c in ("crowded", "multi_batch_slot")})
    )
    if mode == FORMAT_MODE:
        return df
    return _with_validity(df, F.col("crowded") & X.is_true(F.col("is_numeric") | F.col("has_space")))


def invalid_batches(snap: DataFrame) -> DataFrame:
    """Lines whose batch is numeric, holds a space, or has a suffix that does
    not match the stock category."""
    return snap.where(X.is_true(check_columns()["invalid"]))


def valid_batches(snap: DataFrame, mode: str = FORMAT_MODE) -> DataFrame:
    """Lines whose batch key matches no malformed line."""
    return classify(snap, mode).where("valid_line").select(*DIMS, *QTYS)


def invalid_duplicate_batches(snap: DataFrame) -> DataFrame:
    """Alternative classifier: numeric or spaced batches in a slot that holds
    more than one batch value across all lines."""
    return classify(snap, DUPLICATE_MODE).where("invalid_line").select(*DIMS, *QTYS)


def numeric_batches(snap: DataFrame) -> DataFrame:
    """Batch values made only of ASCII digits, with how many lines use each."""
    return (
        snap.where(X.is_true(X.is_numeric("batch")))
        .groupBy("batch")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def invalid_batch_reasons(snap: DataFrame) -> DataFrame:
    """Malformed lines per sales organisation and combination of failed
    format checks."""
    checked = batch_checks_per_row(snap).where(X.is_true(F.col("invalid")))
    return checked.groupBy("sales_org", "is_numeric", "has_space", "suffix_mismatch").agg(
        F.count(F.lit(1)).alias("lines")
    )


# Reference SQL (DuckDB dialect) for the checks, used by the tests.

_DIMS_SQL = ", ".join(DIMS)

CHECKS_SQL_COLUMNS = {
    "is_numeric": "regexp_full_match(batch, '[0-9]+')",
    "has_space": "(position(' ' IN batch) > 0)",
    "suffix_mismatch": "(right(batch, 2) <> left(stock_category, 1) || right(stock_category, 1))",
    "blocked": "(deletion_flag = 'X')",
    "has_stock": "(" + " OR ".join(f"{q} <> 0" for q in QTYS) + ")",
    "no_stock": "(" + " AND ".join(f"{q} = 0" for q in QTYS) + ")",
}
CHECKS_SQL_COLUMNS["invalid"] = (
    f"({CHECKS_SQL_COLUMNS['is_numeric']} OR {CHECKS_SQL_COLUMNS['has_space']}"
    f" OR {CHECKS_SQL_COLUMNS['suffix_mismatch']})"
)


def checks_sql(snap: str) -> str:
    """SQL adding the checks to every line of relation ``snap``."""
    cols = ", ".join(f"{CHECKS_SQL_COLUMNS[c]} AS {c}" for c in CHECK_COLUMNS)
    return f"SELECT {_DIMS_SQL}, {cols} FROM {snap}"

BATCH_CHECKS_PER_ROW_SQL = f"WITH snap AS ({{snapshot}}) {checks_sql('snap')}"

NUMERIC_BATCHES_SQL = """
WITH snap AS ({snapshot})
SELECT batch, COUNT(*) AS line_count FROM snap
WHERE regexp_full_match(batch, '[0-9]+') GROUP BY batch
"""

INVALID_BATCH_REASONS_SQL = f"""
WITH snap AS ({{snapshot}}), checked AS ({checks_sql('snap')})
SELECT sales_org, is_numeric, has_space, suffix_mismatch, COUNT(*) AS lines
FROM checked WHERE invalid GROUP BY ALL
"""


def _with_snapshot(sql: str) -> str:
    from stockaudit.operators.snapshot import STOCK_SNAPSHOT_SQL

    return sql.replace("{snapshot}", STOCK_SNAPSHOT_SQL)


BATCH_CHECKS_PER_ROW_SQL = _with_snapshot(BATCH_CHECKS_PER_ROW_SQL)
NUMERIC_BATCHES_SQL = _with_snapshot(NUMERIC_BATCHES_SQL)
INVALID_BATCH_REASONS_SQL = _with_snapshot(INVALID_BATCH_REASONS_SQL)
