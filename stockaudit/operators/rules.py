"""The eight batch audit rules.

Rules 1-4, 7 and 8 are conditions on one stock line. Rule 5 looks at the
line's slot (material || grid value || stock category) and rule 6 creates
rows for allowed categories in which a material has no batch at all. Each rule
returns the thirteen text columns of the lines it reports.

The functions take a snapshot (``stock_snapshot``) and, where needed, the
trimmed allowed categories (``allowed_categories``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockaudit.functions import checks as X
from stockaudit.operators.classify import FORMAT_MODE, classify, with_slot_key
from stockaudit.operators.relational import (
    duplicate_keys,
    expected_categories,
    missing_combinations,
    pad_dimensions,
    project_dimensions,
    unmatched_reference,
)
from stockaudit.schema import BATCH_LEVEL_DIMS, COVERAGE_KEY, DIMS


def line_rule_conditions() -> dict[str, Column]:
    """Per-line conditions of rules 1-4, 5 and 7-8 on a classified line that
    carries the ``multi_batch_slot`` and ``category_allowed`` marks."""
    invalid = F.col("invalid_line")
    valid = F.col("valid_line")
    blocked = X.is_true(F.col("blocked"))
    unblocked = X.is_true(F.col("unblocked"))
    stock = X.is_true(F.col("has_stock"))
    empty = X.is_true(F.col("no_stock"))
    return {
        "1": invalid & unblocked & empty,
        "2": invalid & blocked & stock,
        "3": invalid & unblocked & stock,
        "4": valid & blocked & stock,
        "5": F.col("multi_batch_slot"),
        "7": X.is_true(X.valuation_mismatch("grid_value", "valuation_type")),
        "8": ~F.col("category_allowed"),
    }


def _classified_rule(snap: DataFrame, code: str, mode: str = FORMAT_MODE) -> DataFrame:
    cond = line_rule_conditions()[code]
    return classify(snap, mode).where(cond).select(*DIMS)


def rule1_invalid_unblocked_empty(snap: DataFrame, mode: str = FORMAT_MODE) -> DataFrame:
    """Malformed batch, not blocked, every bucket summing to 0."""
    return _classified_rule(snap, "1", mode)


def rule2_invalid_blocked_with_stock(snap: DataFrame, mode: str = FORMAT_MODE) -> DataFrame:
    """Malformed batch that is blocked yet still holds stock."""
    return _classified_rule(snap, "2", mode)


def rule3_invalid_unblocked_with_stock(snap: DataFrame, mode: str = FORMAT_MODE) -> DataFrame:
    """Malformed batch, not blocked, still holding stock."""
    return _classified_rule(snap, "3", mode)


def rule4_valid_blocked_with_stock(snap: DataFrame, mode: str = FORMAT_MODE) -> DataFrame:
    """Well-formed batch that is blocked but still holds stock."""
    return _classified_rule(snap, "4", mode)


def slot_population() -> Column:
    """Lines that count toward rule 5: valid and not blocked."""
    return F.col("valid_line") & X.is_true(F.col("unblocked"))


def rule5_slot_with_several_batches(snap: DataFrame, mode: str = FORMAT_MODE) -> DataFrame:
    """Every line of a slot holding more than one valid, unblocked batch;
    the reported lines may be of any validity, flag or stock."""
    return _classified_rule(snap, "5", mode)


def slot_batch_pairs(snap: DataFrame, mode: str = FORMAT_MODE) -> DataFrame:
    """Distinct (slot key, batch) pairs among valid, unblocked lines; NULL
    slot keys and NULL batches are values of their own."""
    return (
        classify(snap, mode).where(slot_population()).select("slot_key", "batch").distinct()
    )


def slots_with_several_batches(snap: DataFrame, mode: str = FORMAT_MODE) -> DataFrame:
    """Non-NULL slot keys with their number of distinct batch values (NULL
    counting as one), kept when above 1."""
    return duplicate_keys(slot_batch_pairs(snap, mode), "slot_key").withColumnRenamed("n", "batch_count")


def distinct_allowed(allowed: DataFrame) -> DataFrame:
    """Allowed pairs without repeats."""
    return allowed.select("sales_org", "stock_category").distinct()


def rule6_missing_allowed_category(
    snap: DataFrame,
    allowed: DataFrame,
    rows: DataFrame | None = None,
) -> DataFrame:
    """For every material, plant and grid value, the allowed categories of
    its sales organisation in which the material has no line in any plant.

    The distinct places of each material meet the allowed pairs of their
    organisation, and an anti join takes away the categories that are present.
    NULLs never match: a NULL grid value or a NULL allowed category is always
    reported. ``rows`` (raw postings) may stand in for ``snap``; the result
    is the same, and the distinct rows are reduced before they are shuffled.
    """
    src = snap if rows is None else rows
    place = ["material", "material_type", "sales_org", "plant", "grid_value"]
    return pad_dimensions(missing_combinations(expected_categories(src, allowed, place), src, COVERAGE_KEY))


def rule7_valuation_mismatch(snap: DataFrame) -> DataFrame:
    """Lines whose grid value does not end with the valuation type."""
    return snap.where(line_rule_conditions()["7"]).select(*DIMS)


def rule7_valuation_mismatch_valid_only(snap: DataFrame, mode: str = FORMAT_MODE) -> DataFrame:
    """Rule 7 restricted to valid lines (not part of the report)."""
    cond = F.col("valid_line") & line_rule_conditions()["7"]
    return classify(snap, mode).where(cond).select(*DIMS)


def mark_allowed(lines: DataFrame, allowed: DataFrame) -> DataFrame:
    """Add ``category_allowed``: some allowed pair equals the line's sales
    organisation and stock category exactly (NULL never matches)."""
    marked = distinct_allowed(allowed).withColumn("category_allowed", F.lit(True))
    return lines.join(marked, ["sales_org", "stock_category"], "left").withColumn(
        "category_allowed", X.is_true(F.col("category_allowed"))
    )


def rule8_category_not_allowed(snap: DataFrame, allowed: DataFrame) -> DataFrame:
    """Lines whose stock category is not allowed for their organisation."""
    return project_dimensions(unmatched_reference(snap, allowed, ["sales_org", "stock_category"]))


__all__ = [
    "line_rule_conditions",
    "mark_allowed",
    "rule1_invalid_unblocked_empty",
    "rule2_invalid_blocked_with_stock",
    "rule3_invalid_unblocked_with_stock",
    "rule4_valid_blocked_with_stock",
    "rule5_slot_with_several_batches",
    "rule6_missing_allowed_category",
    "rule7_valuation_mismatch",
    "rule7_valuation_mismatch_valid_only",
    "rule8_category_not_allowed",
    "slot_batch_pairs",
    "slots_with_several_batches",
    "with_slot_key",
]


# Reference SQL (DuckDB dialect). Every line is judged once, with windows for
# what depends on other lines, and lists its codes; the tests compare it with
# the joins and aggregates used above.

LINE_FINDINGS_SQL = {
    "1": "malformed AND deletion_flag <> 'X' AND {no_stock}",
    "2": "malformed AND deletion_flag = 'X' AND {has_stock}",
    "3": "malformed AND deletion_flag <> 'X' AND {has_stock}",
    "4": "well_formed AND deletion_flag = 'X' AND {has_stock}",
    "5": "slot_batches > 1",
    "7": "NOT ends_with(grid_value, valuation_type)",
    "8": "NOT category_allowed",
}


def rule_ctes(where: str = "TRUE", mode: str = FORMAT_MODE) -> str:
    """A WITH clause over the batch_stock rows that satisfy ``where``: ``snap``,
    ``allowed``, ``judged`` (each line with its checks) and ``findings``."""
    from stockaudit.operators.classify import CHECKS_SQL_COLUMNS as C
    from stockaudit.operators.snapshot import snapshot_sql

    dims = ", ".join(DIMS)
    doubtful = C["invalid"] if mode == FORMAT_MODE else f"({C['is_numeric']} OR {C['has_space']}) AND in_slot > 1"
    codes = ", ".join(
        f"CASE WHEN {condition.format(**C)} THEN '{code}' END" for code, condition in LINE_FINDINGS_SQL.items()
    )
    absent = ", ".join(f"'' AS {c}" if c in BATCH_LEVEL_DIMS else c for c in DIMS)
    any_batch = "DISTINCT coalesce('=' || batch, '')"
    return f"""
WITH stock_rows AS (SELECT * FROM batch_stock WHERE {where}),
snap AS ({snapshot_sql("stock_rows")}),
allowed AS (SELECT trim(sales_org, ' ') AS sales_org, trim(stock_category, ' ') AS stock_category
            FROM stock_categories),
slotted AS (
    SELECT *, material || grid_value || stock_category AS slot_key,
           CASE WHEN slot_key IS NOT NULL THEN count({any_batch}) OVER (PARTITION BY slot_key) END AS in_slot
    FROM snap),
doubted AS (SELECT *, coalesce({doubtful}, FALSE) AS malformed FROM slotted),
sorted_out AS (
    SELECT *, slot_key || batch IS NULL
              OR NOT bool_or(malformed) OVER (PARTITION BY material, grid_value, stock_category, batch) AS well_formed
    FROM doubted),
judged AS (
    SELECT *, EXISTS (SELECT 1 FROM allowed a WHERE a.sales_org = l.sales_org
                      AND a.stock_category = l.stock_category) AS category_allowed,
           CASE WHEN slot_key IS NOT NULL THEN
               count({any_batch}) FILTER (WHERE well_formed AND deletion_flag <> 'X') OVER (PARTITION BY slot_key)
           END AS slot_batches
    FROM sorted_out l),
absent AS (
    SELECT DISTINCT s.material, s.material_type, s.sales_org, s.plant, s.grid_value, a.stock_category
    FROM snap s, allowed a
    WHERE a.sales_org = s.sales_org AND NOT EXISTS (
        SELECT 1 FROM snap t WHERE t.material = s.material AND t.sales_org = s.sales_org
        AND t.grid_value = s.grid_value AND t.stock_category = a.stock_category)),
findings AS (
    SELECT * FROM (SELECT {dims}, unnest([{codes}]) AS rule_code FROM judged) WHERE rule_code IS NOT NULL
    UNION ALL SELECT {absent}, '6' FROM absent)
"""


def _rule_sql(code: str) -> str:
    return rule_ctes() + f"SELECT * EXCLUDE (rule_code) FROM findings WHERE rule_code = '{code}'"


def _lines_sql(condition: str, mode: str = FORMAT_MODE) -> str:
    return rule_ctes(mode=mode) + f"SELECT * FROM judged WHERE {condition}"


_PAIRS = "(SELECT DISTINCT slot_key, batch FROM judged WHERE well_formed AND deletion_flag <> 'X')"

RULE1_INVALID_UNBLOCKED_EMPTY_SQL = _rule_sql("1")
RULE2_INVALID_BLOCKED_WITH_STOCK_SQL = _rule_sql("2")
RULE3_INVALID_UNBLOCKED_WITH_STOCK_SQL = _rule_sql("3")
RULE4_VALID_BLOCKED_WITH_STOCK_SQL = _rule_sql("4")
RULE5_SLOT_WITH_SEVERAL_BATCHES_SQL = _rule_sql("5")
RULE6_MISSING_ALLOWED_CATEGORY_SQL = _rule_sql("6")
RULE7_VALUATION_MISMATCH_SQL = _rule_sql("7")
RULE7_VALUATION_MISMATCH_VALID_ONLY_SQL = _lines_sql(f"well_formed AND {LINE_FINDINGS_SQL['7']}")
RULE8_CATEGORY_NOT_ALLOWED_SQL = _rule_sql("8")
INVALID_BATCHES_SQL = _lines_sql("malformed")
VALID_BATCHES_SQL = _lines_sql("well_formed")
INVALID_DUPLICATE_BATCHES_SQL = _lines_sql("malformed", mode="duplicate")
SLOT_BATCH_PAIRS_SQL = rule_ctes() + f"SELECT * FROM {_PAIRS}"
SLOTS_WITH_SEVERAL_BATCHES_SQL = (
    rule_ctes() + f"SELECT slot_key, count(*) AS batch_count FROM {_PAIRS} "
    "WHERE slot_key IS NOT NULL GROUP BY slot_key HAVING count(*) > 1"
)
TAGGED_FINDINGS_SQL = rule_ctes() + "SELECT *, 1 AS measure FROM findings"
