"""Every job against its reference SQL, run by DuckDB over the same tables.

The reference SQL states each result another way (windows over judged lines,
correlated subqueries, one audit per cutoff), so the tests check the Spark
plans rather than sharing their shortcuts. Runs over sf0.01 and over the small
copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import TABLES, data_dir
from helpers import bag, duck_connect, duck_rows, spark_rows
from stockaudit import jobs
from stockaudit.operators import (
    alarms,
    classify,
    docs,
    feed,
    impact,
    movements,
    retention,
    rules,
    snapshot,
    summaries,
    typing_errors,
)
from stockaudit.plans import audit, history
from stockaudit.sources import tables

CASES = {
    jobs.stock_snapshot: snapshot.STOCK_SNAPSHOT_SQL,
    jobs.stock_for_type_and_org: tables.STOCK_FOR_TYPE_AND_ORG_SQL,
    jobs.stock_redelivery_dedup: snapshot.STOCK_REDELIVERY_DEDUP_SQL,
    jobs.stock_snapshot_dedup: snapshot.STOCK_SNAPSHOT_DEDUP_SQL,
    jobs.zero_sum_lines: snapshot.ZERO_SUM_LINES_SQL,
    jobs.stock_totals_per_plant: snapshot.STOCK_TOTALS_PER_PLANT_SQL,
    jobs.late_posting_report: feed.LATE_POSTING_REPORT_SQL,
    jobs.line_balance_month_end: history.LINE_BALANCE_MONTH_END_SQL,
    jobs.batch_checks_per_row: classify.BATCH_CHECKS_PER_ROW_SQL,
    jobs.numeric_batches: classify.NUMERIC_BATCHES_SQL,
    jobs.invalid_batches: rules.INVALID_BATCHES_SQL,
    jobs.valid_batches: rules.VALID_BATCHES_SQL,
    jobs.invalid_duplicate_batches: rules.INVALID_DUPLICATE_BATCHES_SQL,
    jobs.invalid_batch_reasons: classify.INVALID_BATCH_REASONS_SQL,
    jobs.rule1_invalid_unblocked_empty: rules.RULE1_INVALID_UNBLOCKED_EMPTY_SQL,
    jobs.rule2_invalid_blocked_with_stock: rules.RULE2_INVALID_BLOCKED_WITH_STOCK_SQL,
    jobs.rule3_invalid_unblocked_with_stock: rules.RULE3_INVALID_UNBLOCKED_WITH_STOCK_SQL,
    jobs.rule4_valid_blocked_with_stock: rules.RULE4_VALID_BLOCKED_WITH_STOCK_SQL,
    jobs.rule5_slot_with_several_batches: rules.RULE5_SLOT_WITH_SEVERAL_BATCHES_SQL,
    jobs.rule6_missing_allowed_category: rules.RULE6_MISSING_ALLOWED_CATEGORY_SQL,
    jobs.rule7_valuation_mismatch: rules.RULE7_VALUATION_MISMATCH_SQL,
    jobs.rule7_valuation_mismatch_valid_only: rules.RULE7_VALUATION_MISMATCH_VALID_ONLY_SQL,
    jobs.rule8_category_not_allowed: rules.RULE8_CATEGORY_NOT_ALLOWED_SQL,
    jobs.slot_batch_pairs: rules.SLOT_BATCH_PAIRS_SQL,
    jobs.slots_with_several_batches: rules.SLOTS_WITH_SEVERAL_BATCHES_SQL,
    jobs.slot_key_collisions: summaries.SLOT_KEY_COLLISIONS_SQL,
    jobs.blocked_invalid_stock_totals: summaries.BLOCKED_INVALID_STOCK_TOTALS_SQL,
    jobs.allowed_categories_clean: tables.ALLOWED_CATEGORIES_CLEAN_SQL,
    jobs.batch_rule_labels: tables.BATCH_RULE_LABELS_SQL,
    jobs.unconfigured_sales_orgs: summaries.UNCONFIGURED_SALES_ORGS_SQL,
    jobs.unused_allowed_categories: summaries.UNUSED_ALLOWED_CATEGORIES_SQL,
    jobs.catalogue_check: summaries.CATALOGUE_CHECK_SQL,
    jobs.batch_quality_report: audit.BATCH_QUALITY_REPORT_SQL,
    jobs.batch_quality_report_filtered: audit.BATCH_QUALITY_REPORT_FILTERED_SQL,
    jobs.batch_quality_report_duplicate_mode: audit.BATCH_QUALITY_REPORT_DUPLICATE_MODE_SQL,
    jobs.audit_one_material: audit.AUDIT_ONE_MATERIAL_SQL,
    jobs.batch_quality_report_as_of: audit.BATCH_QUALITY_REPORT_AS_OF_SQL,
    jobs.tagged_findings: rules.TAGGED_FINDINGS_SQL,
    jobs.rule_overlap_pairs: summaries.RULE_OVERLAP_PAIRS_SQL,
    jobs.findings_per_rule: summaries.FINDINGS_PER_RULE_SQL,
    jobs.findings_per_plant: summaries.FINDINGS_PER_PLANT_SQL,
    jobs.findings_per_creator: summaries.FINDINGS_PER_CREATOR_SQL,
    jobs.top_materials_by_findings: summaries.TOP_MATERIALS_BY_FINDINGS_SQL,
    jobs.finding_trend_monthly: history.FINDING_TREND_MONTHLY_SQL,
    jobs.finding_changes_between: history.FINDING_CHANGES_BETWEEN_SQL,
    jobs.allowed_category_impact: impact.ALLOWED_CATEGORY_IMPACT_SQL,
    jobs.doc_feed_validation: docs.DOC_FEED_VALIDATION_SQL,
    jobs.doc_versions_latest: docs.DOC_VERSIONS_LATEST_SQL,
    jobs.doc_load_reconciliation: docs.DOC_LOAD_RECONCILIATION_SQL,
    jobs.doc_totals_per_org_month: docs.DOC_TOTALS_PER_ORG_MONTH_SQL,
    jobs.first_docs: docs.FIRST_DOCS_SQL,
    jobs.doc_amount_changes: docs.DOC_AMOUNT_CHANGES_SQL,
    jobs.doc_history: docs.DOC_HISTORY_SQL,
    jobs.reposting_worklist: summaries.REPOSTING_WORKLIST_SQL,
    jobs.report_retention: retention.REPORT_RETENTION_SQL,
    jobs.posting_reversals: movements.POSTING_REVERSALS_SQL,
    jobs.stock_age_fifo: movements.STOCK_AGE_FIFO_SQL,
    jobs.negative_stock_periods: movements.NEGATIVE_STOCK_PERIODS_SQL,
    jobs.late_posting_alarms: alarms.LATE_POSTING_ALARMS_SQL,
    jobs.mistyped_batches: typing_errors.MISTYPED_BATCHES_SQL,
    jobs.batch_audit_incremental: audit.BATCH_QUALITY_REPORT_SQL,
    jobs.stock_snapshot_publish: snapshot.STOCK_SNAPSHOT_SQL,
    jobs.batch_quality_report_publish: audit.BATCH_QUALITY_REPORT_SQL,
    jobs.snapshot_increment_merge: snapshot.STOCK_SNAPSHOT_SQL,
}

# The small tables with NULLs and repeats exercise the audit's corner cases.
ODD_CASES = {
    jobs.stock_snapshot, jobs.batch_checks_per_row, jobs.valid_batches, jobs.invalid_duplicate_batches,
    jobs.rule5_slot_with_several_batches, jobs.rule6_missing_allowed_category,
    jobs.rule8_category_not_allowed, jobs.batch_quality_report, jobs.batch_quality_report_duplicate_mode,
    jobs.finding_changes_between, jobs.allowed_category_impact, jobs.unconfigured_sales_orgs, jobs.unused_allowed_categories,
    jobs.catalogue_check, jobs.doc_load_reconciliation, jobs.doc_amount_changes,
    jobs.doc_history, jobs.reposting_worklist, jobs.report_retention, jobs.stock_snapshot_publish,
    jobs.posting_reversals, jobs.stock_age_fifo, jobs.negative_stock_periods, jobs.mistyped_batches,
    jobs.late_posting_alarms,
    jobs.doc_totals_per_org_month, jobs.line_balance_month_end, jobs.rule_overlap_pairs,
}

PARAMS = [pytest.param("sf0.01", fn, sql, id=f"sf0.01-{fn.__name__}") for fn, sql in CASES.items()] + [
    pytest.param("odd", fn, sql, id=f"odd-{fn.__name__}") for fn, sql in CASES.items() if fn in ODD_CASES
]


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def get(name):
        if name not in cons:
            cons[name] = duck_connect(data_dir(name), TABLES)
        return cons[name]

    return get


@pytest.mark.parametrize("folder,job,sql", PARAMS)
def test_job_matches_reference_sql(spark, duck, folder, job, sql):
    df = job(spark, data_dir(folder))
    got = bag(spark_rows(df))
    want = bag(duck_rows(duck(folder), sql, df.columns))
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}"
    )


def test_report_columns_and_types(spark):
    df = jobs.batch_quality_report(spark, data_dir("sf0.001"))
    assert df.schema.simpleString().endswith("rule_label:string,finding_count:bigint>")
    assert df.columns[:13] == list(__import__("stockaudit.schema", fromlist=["DIMS"]).DIMS)


def test_snapshot_types(spark):
    df = jobs.stock_snapshot(spark, data_dir("sf0.001"))
    assert {f.dataType.simpleString() for f in df.schema.fields[13:]} == {"decimal(23,3)"}
