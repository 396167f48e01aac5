"""Sales document feed: validation against the target's declared types,
latest versions, reconciliation with the loaded table and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.operators.relational import first_rows
from stockaudit.schema import TARGET_AMOUNT_TYPE, TARGET_WIDTHS

TARGET_COLUMNS = ["doc_id", "doc_date", "sales_org", "amount"]
DOC_COLUMNS = ["doc_id", "doc_date", "sales_org", "amount", "changed_at"]

# Smallest absolute amount that no longer fits DECIMAL(13,2).
AMOUNT_LIMIT = 10 ** (TARGET_AMOUNT_TYPE.precision - TARGET_AMOUNT_TYPE.scale)

def load_checks() -> list[tuple[str, Column]]:
    """Load problems and their conditions, in the order they are checked."""
    return [
        ("doc_id_too_long", F.length("doc_id") > TARGET_WIDTHS["doc_id"]),
        ("doc_date_too_long", F.length("doc_date") > TARGET_WIDTHS["doc_date"]),
        ("sales_org_too_long", F.length("sales_org") > TARGET_WIDTHS["sales_org"]),
        ("amount_overflow", F.abs(F.col("amount")) >= F.lit(AMOUNT_LIMIT)),
    ]


def load_problem() -> Column:
    """The first failing check of a row, NULL when the row fits the target.
    NULL values fit; lengths count characters; dates are not parsed."""
    expr = F.lit(None).cast("string")
    for name, failed in reversed(load_checks()):
        expr = F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def fits_target() -> Column:
    return load_problem().isNull()


def doc_feed_validation(docs: DataFrame) -> DataFrame:
    """Every feed row with ``problem``: why it cannot be loaded, or NULL."""
    return docs.select(*DOC_COLUMNS, load_problem().alias("problem"))


def as_target_rows(docs: DataFrame) -> DataFrame:
    """The four target columns, amount typed as the target declares."""
    return docs.select(
        "doc_id", "doc_date", "sales_org", F.col("amount").cast(TARGET_AMOUNT_TYPE).alias("amount")
    )


def fitting_rows(docs: DataFrame) -> DataFrame:
    """Rows that fit the target, as target rows; repeats kept."""
    return as_target_rows(docs.where(fits_target()))


def doc_versions_latest(docs: DataFrame) -> DataFrame:
    """The latest version (greatest ``changed_at``) of every document id.

    The maximum of a struct led by ``changed_at`` picks the latest row in a
    single aggregate with a map-side partial step; rows equal in id and time
    are identical, so there is no tie to break.
    """
    latest = F.max(F.struct("changed_at", "doc_date", "sales_org", "amount")).alias("v")
    return docs.groupBy("doc_id").agg(latest).select(
        "doc_id", "v.doc_date", "v.sales_org", "v.amount", "v.changed_at"
    )


def doc_amount_changes(docs: DataFrame) -> DataFrame:
    """Documents with at least two versions whose first and latest amount
    differ (NULL differs from a number and equals NULL)."""
    versions = docs.select("doc_id", "changed_at", "amount").dropDuplicates(["doc_id", "changed_at"])
    per_doc = versions.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("changed_at", "amount")).alias("first"),
        F.max(F.struct("changed_at", "amount")).alias("last"),
    )
    return per_doc.where(
        (F.col("versions") >= 2) & ~F.col("first.amount").eqNullSafe(F.col("last.amount"))
    ).select(
        "doc_id",
        "versions",
        F.col("first.amount").alias("first_amount"),
        F.col("last.amount").alias("latest_amount"),
    )


# A document date of exactly eight ASCII digits.
EIGHT_DIGITS = r"\A[0-9]{8}\z"


def doc_totals_per_org_month(docs: DataFrame) -> DataFrame:
    """Latest document values per sales organisation and document month."""
    latest = doc_versions_latest(docs)
    month = F.when(F.col("doc_date").rlike(EIGHT_DIGITS), F.substring("doc_date", 1, 6))
    return (
        latest.withColumn("doc_month", month)
        .groupBy("sales_org", "doc_month")
        .agg(F.count(F.lit(1)).alias("docs"), F.sum("amount").alias("amount_total"))
    )


def first_docs(docs: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by document id, then change time. Spark keeps a
    top-n per partition and merges them, so nothing is fully sorted."""
    return first_rows(docs, DOC_COLUMNS, n, ["doc_id", "changed_at"])


def doc_load_reconciliation(loaded: DataFrame, docs: DataFrame) -> DataFrame:
    """Per loaded document id: number of copies, and whether every copy
    equals the latest version ('current'), some does not ('outdated'), or the
    id is not in the feed ('unknown')."""
    latest = doc_versions_latest(docs).select(
        "doc_id",
        F.col("doc_date").alias("_date"),
        F.col("sales_org").alias("_org"),
        F.col("amount").alias("_amount"),
        F.lit(True).alias("_known"),
    )
    same = (
        F.col("doc_date").eqNullSafe(F.col("_date"))
        & F.col("sales_org").eqNullSafe(F.col("_org"))
        & F.col("amount").eqNullSafe(F.col("_amount"))
    )
    per_doc = (
        loaded.join(latest, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.bool_and(same).alias("_all_same"),
            F.max("_known").alias("_known"),
        )
    )
    status = (
        F.when(F.col("_known").isNull(), "unknown")
        .when(F.col("_all_same"), "current")
        .otherwise("outdated")
    )
    return per_doc.select("doc_id", "copies", status.alias("status"))


def doc_upsert_rows(loaded: DataFrame, docs: DataFrame) -> DataFrame:
    """Target contents after merging the latest fitting version of every
    document: one row per merged id, other rows kept as they are."""
    merged = fitting_rows(doc_versions_latest(docs))
    kept = loaded.join(merged.select("doc_id"), "doc_id", "left_anti")
    return kept.select(*TARGET_COLUMNS).unionByName(merged)


def doc_history(docs: DataFrame) -> DataFrame:
    """Validity periods of each document's values: a period is a run of
    successive versions with equal date, organisation and amount (NULLs equal),
    valid from its first version until the next period begins. Rows equal in
    ``doc_id`` and ``changed_at`` count once."""
    values = ["doc_date", "sales_org", "amount"]
    versions = Window.partitionBy("doc_id").orderBy("changed_at")
    state = F.struct(*values)
    begins = F.row_number().over(versions) == 1
    periods = (
        docs.dropDuplicates(["doc_id", "changed_at"])
        .withColumn("begins", begins | ~state.eqNullSafe(F.lag(state).over(versions)))
        .where("begins")
    )
    return periods.select(
        "doc_id", *values, F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(versions).alias("valid_to")
    )


# Reference SQL (DuckDB dialect), used by the tests.

_FITS_SQL = (
    "(doc_id IS NULL OR length(doc_id) <= 10) AND (doc_date IS NULL OR length(doc_date) <= 8)"
    " AND (sales_org IS NULL OR length(sales_org) <= 4)"
    " AND (amount IS NULL OR abs(amount) < 100000000000)"
)

DOC_FEED_VALIDATION_SQL = """
SELECT doc_id, doc_date, sales_org, amount, changed_at,
       CASE WHEN length(doc_id) > 10 THEN 'doc_id_too_long'
            WHEN length(doc_date) > 8 THEN 'doc_date_too_long'
            WHEN length(sales_org) > 4 THEN 'sales_org_too_long'
            WHEN abs(amount) >= 100000000000 THEN 'amount_overflow'
       END AS problem
FROM sales_docs
"""

DOC_VERSIONS_LATEST_SQL = """
SELECT DISTINCT d.doc_id, d.doc_date, d.sales_org, d.amount, d.changed_at
FROM sales_docs d
JOIN (SELECT doc_id, MAX(changed_at) AS changed_at FROM sales_docs GROUP BY doc_id) m
  ON d.doc_id = m.doc_id AND d.changed_at = m.changed_at
"""

DOC_AMOUNT_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT doc_id, changed_at, amount FROM sales_docs),
b AS (SELECT doc_id, COUNT(*) AS versions, MIN(changed_at) AS t0, MAX(changed_at) AS t1
      FROM v GROUP BY doc_id)
SELECT b.doc_id, b.versions, f.amount AS first_amount, l.amount AS latest_amount
FROM b JOIN v f ON f.doc_id = b.doc_id AND f.changed_at = b.t0
       JOIN v l ON l.doc_id = b.doc_id AND l.changed_at = b.t1
WHERE b.versions >= 2 AND f.amount IS DISTINCT FROM l.amount
"""

DOC_TOTALS_PER_ORG_MONTH_SQL = f"""
WITH latest AS ({DOC_VERSIONS_LATEST_SQL})
SELECT sales_org,
       CASE WHEN regexp_full_match(doc_date, '[0-9]{{8}}') THEN left(doc_date, 6) END AS doc_month,
       COUNT(*) AS docs, SUM(amount) AS amount_total
FROM latest GROUP BY ALL
"""

FIRST_DOCS_SQL = """
SELECT doc_id, doc_date, sales_org, amount, changed_at FROM sales_docs
ORDER BY doc_id, changed_at LIMIT 10
"""

DOC_LOAD_RECONCILIATION_SQL = f"""
WITH latest AS ({DOC_VERSIONS_LATEST_SQL})
SELECT l.doc_id, COUNT(*) AS copies,
       CASE WHEN bool_or(v.doc_id IS NULL) THEN 'unknown'
            WHEN bool_and(l.doc_date IS NOT DISTINCT FROM v.doc_date
                          AND l.sales_org IS NOT DISTINCT FROM v.sales_org
                          AND l.amount IS NOT DISTINCT FROM v.amount) THEN 'current'
            ELSE 'outdated' END AS status
FROM loaded_docs l LEFT JOIN latest v ON l.doc_id = v.doc_id
GROUP BY l.doc_id
"""

DOC_APPEND_PLAIN_SQL = f"""
SELECT doc_id, doc_date, sales_org, amount FROM loaded_docs
UNION ALL
SELECT doc_id, doc_date, sales_org, CAST(amount AS DECIMAL(13,2)) FROM sales_docs WHERE {_FITS_SQL}
"""

DOC_UPSERT_SQL = f"""
WITH latest AS ({DOC_VERSIONS_LATEST_SQL}),
s AS (SELECT doc_id, doc_date, sales_org, CAST(amount AS DECIMAL(13,2)) AS amount
      FROM latest WHERE {_FITS_SQL})
SELECT doc_id, doc_date, sales_org, amount FROM loaded_docs
WHERE doc_id NOT IN (SELECT doc_id FROM s)
UNION ALL
SELECT * FROM s
"""

DOC_STREAM_LOAD_SQL = DOC_APPEND_PLAIN_SQL


def target_rows_or_fail(docs: DataFrame) -> DataFrame:
    """All rows as target rows, failing the query on the first row that
    does not fit the target's declared types. The check is explicit because
    Spark's own VARCHAR check on insert silently drops trailing spaces."""
    problem = load_problem()
    message = F.concat(F.lit("row does not fit the target: "), problem)
    return as_target_rows(
        docs.withColumn("doc_id", F.when(problem.isNull(), F.col("doc_id")).otherwise(F.raise_error(message)))
    )

DOC_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT doc_id, doc_date, sales_org, amount, changed_at FROM sales_docs),
n AS (SELECT *, (SELECT max(b.changed_at) FROM v b WHERE b.doc_id = a.doc_id AND b.changed_at < a.changed_at) AS before
      FROM v a),
p AS (SELECT n.* FROM n LEFT JOIN v o ON o.doc_id = n.doc_id AND o.changed_at = n.before
      WHERE o.doc_id IS NULL OR (n.doc_date, n.sales_org, n.amount) IS DISTINCT FROM (o.doc_date, o.sales_org, o.amount))
SELECT doc_id, doc_date, sales_org, amount, changed_at AS valid_from,
       (SELECT min(q.changed_at) FROM p q WHERE q.doc_id = p.doc_id AND q.changed_at > p.changed_at) AS valid_to
FROM p
"""
