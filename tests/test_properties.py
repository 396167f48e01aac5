"""Randomised checks of the audit on small generated stock tables."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import categories_df, stock_df, stock_row
from helpers import bag, spark_rows
from stockaudit.operators import rules as R
from stockaudit.operators.snapshot import stock_snapshot
from stockaudit.plans.audit import audit_findings
from stockaudit.schema import DIMS
from stockaudit.sources.tables import allowed_categories

# Small value pools so that slots, coverage keys and lines collide often;
# NULLs, padding and lower case included on purpose.
changes = st.fixed_dictionaries(
    {
        "material": st.sampled_from(["M1", "M2", "M3"]),
        "sales_org": st.sampled_from(["1000", "2000", "9000", None]),
        "plant": st.sampled_from(["P1", "P2"]),
        "batch": st.sampled_from(["L1N1", "L2N1", "L1ZZ", "0013", "L 1N1", "l1n1", None, ""]),
        "deletion_flag": st.sampled_from(["", "X", "x", " ", None]),
        "grid_value": st.sampled_from(["AZ30", "AZ32", "", None]),
        "stock_category": st.sampled_from(["NAC1", "EXP2", "1003", "Z", None]),
        "valuation_type": st.sampled_from(["30", "32", "", "AZ30X", None]),
        "qty_01": st.sampled_from([Decimal(0), Decimal(5), Decimal(-5), None]),
        "qty_13": st.sampled_from([Decimal(0), Decimal(2), None]),
    }
)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def build(spark, rows):
    stock = stock_df(spark, [stock_row(entry_id=i, **r) for i, r in enumerate(rows)])
    return stock, stock_snapshot(stock), allowed_categories(categories_df(spark))


@SETTINGS
@given(st.lists(changes, min_size=1, max_size=25))
def test_fused_findings_equal_single_rules(spark, rows):
    stock, snap, allowed = build(spark, rows)
    fused = bag(spark_rows(audit_findings(snap, allowed, rows=stock).select(*DIMS, "rule_code")))
    singles = [
        R.rule1_invalid_unblocked_empty(snap), R.rule2_invalid_blocked_with_stock(snap),
        R.rule3_invalid_unblocked_with_stock(snap), R.rule4_valid_blocked_with_stock(snap),
        R.rule5_slot_with_several_batches(snap), R.rule6_missing_allowed_category(snap, allowed),
        R.rule7_valuation_mismatch(snap), R.rule8_category_not_allowed(snap, allowed),
    ]
    union = bag(
        r for i, df in enumerate(singles, 1) for r in spark_rows(df.withColumn("rule_code", F.lit(str(i))))
    )
    assert fused == union


@SETTINGS
@given(st.lists(changes, min_size=1, max_size=25))
def test_rules_one_to_three_are_disjoint(spark, rows):
    _, snap, _ = build(spark, rows)
    sets = [
        set(spark_rows(f(snap)))
        for f in (R.rule1_invalid_unblocked_empty, R.rule2_invalid_blocked_with_stock,
                  R.rule3_invalid_unblocked_with_stock)
    ]
    assert not (sets[0] & sets[1]) and not (sets[0] & sets[2]) and not (sets[1] & sets[2])


@SETTINGS
@given(st.lists(changes, min_size=1, max_size=15), st.integers(0, 14))
def test_splitting_a_quantity_changes_nothing(spark, rows, pick):
    row = rows[pick % len(rows)]
    if row["qty_01"] is None:
        return
    half = dict(row, qty_01=row["qty_01"] - Decimal(1))
    # The extra row adds 1 to qty_01 and nothing to qty_13 (NULL is skipped
    # by the sum, while 0 would turn an all-NULL bucket into 0).
    rest = dict(row, qty_01=Decimal(1), qty_13=None)
    split_rows = [r for i, r in enumerate(rows) if i != pick % len(rows)] + [half, rest]
    stock_a, snap_a, allowed = build(spark, rows)
    stock_b, snap_b, _ = build(spark, split_rows)
    a = audit_findings(snap_a, allowed, rows=stock_a)
    b = audit_findings(snap_b, allowed, rows=stock_b)
    assert bag(spark_rows(a)) == bag(spark_rows(b))
