"""Ready-to-run jobs over a folder of the five tables.

Each job takes a Spark session and a folder holding ``batch_stock``,
``stock_categories``, ``rule_catalogue``, ``sales_docs`` and ``loaded_docs``
(one Parquet file or folder each, named ``<table>.parquet``) and returns a
DataFrame. Parameters that the audit is usually called with are the defaults
of the library functions the jobs call; jobs that store tables write them
under the session's ``spark.checkpoint.dir`` (or the warehouse folder).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from stockaudit.operators import classify as C
from stockaudit.operators import docs as D
from stockaudit.operators import feed as FD
from stockaudit.operators import alarms, dependencies, impact, patterns, retention, typing_errors
from stockaudit.operators import movements as MV
from stockaudit.operators import rules as R
from stockaudit.operators import snapshot as S
from stockaudit.operators import summaries as SM
from stockaudit.plans import activity
from stockaudit.plans import audit as A
from stockaudit.plans import history as H
from stockaudit.plans import increments as INC
from stockaudit.plans import periods
from stockaudit.plans.incremental_audit import add_to_report
from stockaudit.sources import sinks as K
from stockaudit.sources import tables as TB

# Parameters of the audit as it is usually called.
AUDIT_MATERIAL_TYPE = "PROD"
AUDIT_SALES_ORG = "ES10"
VIEW_MATERIAL_TYPE = "TRAD"
VIEW_SALES_ORG = "MX10"
INSPECTED_MATERIAL = "000000000000771204"
AS_OF_CUTOFF = dt.datetime(2025, 7, 1)
CHANGES_FROM = dt.datetime(2025, 1, 1)
CHANGES_TO = dt.datetime(2025, 7, 1)
MERGE_CUTOFF = dt.datetime(2025, 7, 1)
INCREMENTS = (dt.datetime(2025, 7, 1), dt.datetime(2025, 10, 1))
POSTED_MONTHS = (dt.date(2024, 1, 1), dt.date(2025, 12, 1))
RETENTION_AS_OF = dt.datetime(2026, 1, 1)


class Tables:
    """Readers for the five tables of one folder, with declared types."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def stock(self) -> DataFrame:
        return TB.read_stock(self.spark, self.path("batch_stock"))

    @property
    def categories(self) -> DataFrame:
        return TB.read_categories(self.spark, self.path("stock_categories"))

    @property
    def catalogue(self) -> DataFrame:
        return TB.read_catalogue(self.spark, self.path("rule_catalogue"))

    @property
    def sales_docs(self) -> DataFrame:
        return TB.read_sales_docs(self.spark, self.path("sales_docs"))

    @property
    def loaded_docs(self) -> DataFrame:
        return TB.read_loaded_docs(self.spark, self.path("loaded_docs"))

    @property
    def snapshot(self) -> DataFrame:
        return S.stock_snapshot(self.stock)

    @property
    def allowed(self) -> DataFrame:
        return TB.allowed_categories(self.categories)

    def table_name(self, base: str) -> str:
        """A catalog name for a table derived from this folder's data."""
        return f"{base}_{hashlib.sha1(self.folder.encode()).hexdigest()[:10]}"


# Stock lines and feed ---------------------------------------------------------

def stock_snapshot(spark, folder):
    return Tables(spark, folder).snapshot


def stock_for_type_and_org(spark, folder):
    return TB.scan_stock(Tables(spark, folder).stock, VIEW_MATERIAL_TYPE, VIEW_SALES_ORG)


def stock_redelivery_dedup(spark, folder):
    return S.stock_redelivery_dedup(Tables(spark, folder).stock)


def stock_snapshot_dedup(spark, folder):
    return S.stock_snapshot_dedup(Tables(spark, folder).stock)


def zero_sum_lines(spark, folder):
    return S.zero_sum_lines(Tables(spark, folder).stock)


def stock_totals_per_plant(spark, folder):
    return S.stock_totals_per_plant(Tables(spark, folder).stock)


def late_posting_report(spark, folder):
    return FD.late_posting_report(Tables(spark, folder).stock)


def posting_lag_quantiles(spark, folder):
    return FD.posting_lag_quantiles(Tables(spark, folder).stock)


def approx_distinct_batches_per_material(spark, folder):
    return FD.approx_distinct_batches_per_material(Tables(spark, folder).stock)


def approx_line_quantiles(spark, folder):
    return FD.approx_line_quantiles(Tables(spark, folder).snapshot)


def approx_heavy_slots(spark, folder):
    return FD.heavy_slots(Tables(spark, folder).snapshot)


def line_balance_month_end(spark, folder):
    return H.line_balance_month_end(Tables(spark, folder).stock)


def stock_snapshot_publish(spark, folder):
    t = Tables(spark, folder)
    return K.publish(spark, t.snapshot, t.table_name("stock_snapshot"), partition_by=["sales_org"])


def snapshot_increment_merge(spark, folder):
    t = Tables(spark, folder)
    return INC.snapshot_increment_merge(spark, t.stock, t.table_name("merged_snapshot"), MERGE_CUTOFF)


def posting_reversals(spark, folder):
    return MV.posting_reversals(Tables(spark, folder).stock)


def stock_age_fifo(spark, folder):
    return MV.stock_age_fifo(Tables(spark, folder).stock)


def negative_stock_periods(spark, folder):
    return MV.negative_stock_periods(Tables(spark, folder).stock)


def late_posting_alarms(spark, folder):
    return alarms.late_posting_alarms(Tables(spark, folder).stock)


def active_batches_per_period(spark, folder):
    """Batches that each plant moved, for every run of months in which stock was
    posted, from the stored daily sketches."""
    t = Tables(spark, folder)
    daily = activity.store_daily_batches(spark, t.stock, t.table_name("daily_batches"))
    return activity.batches_per_period(daily, *POSTED_MONTHS)


# Batch checks and rules -----------------------------------------------------------

def batch_checks_per_row(spark, folder):
    return C.batch_checks_per_row(Tables(spark, folder).snapshot)


def numeric_batches(spark, folder):
    return C.numeric_batches(Tables(spark, folder).snapshot)


def invalid_batches(spark, folder):
    return C.invalid_batches(Tables(spark, folder).snapshot)


def valid_batches(spark, folder):
    return C.valid_batches(Tables(spark, folder).snapshot)


def invalid_duplicate_batches(spark, folder):
    return C.invalid_duplicate_batches(Tables(spark, folder).snapshot)


def invalid_batch_reasons(spark, folder):
    return C.invalid_batch_reasons(Tables(spark, folder).snapshot)


def rule1_invalid_unblocked_empty(spark, folder):
    return R.rule1_invalid_unblocked_empty(Tables(spark, folder).snapshot)


def rule2_invalid_blocked_with_stock(spark, folder):
    return R.rule2_invalid_blocked_with_stock(Tables(spark, folder).snapshot)


def rule3_invalid_unblocked_with_stock(spark, folder):
    return R.rule3_invalid_unblocked_with_stock(Tables(spark, folder).snapshot)


def rule4_valid_blocked_with_stock(spark, folder):
    return R.rule4_valid_blocked_with_stock(Tables(spark, folder).snapshot)


def rule5_slot_with_several_batches(spark, folder):
    return R.rule5_slot_with_several_batches(Tables(spark, folder).snapshot)


def rule6_missing_allowed_category(spark, folder):
    t = Tables(spark, folder)
    return R.rule6_missing_allowed_category(t.snapshot, t.allowed, rows=t.stock)


def rule7_valuation_mismatch(spark, folder):
    return R.rule7_valuation_mismatch(Tables(spark, folder).snapshot)


def rule7_valuation_mismatch_valid_only(spark, folder):
    return R.rule7_valuation_mismatch_valid_only(Tables(spark, folder).snapshot)


def rule8_category_not_allowed(spark, folder):
    t = Tables(spark, folder)
    return R.rule8_category_not_allowed(t.snapshot, t.allowed)


def slot_batch_pairs(spark, folder):
    return R.slot_batch_pairs(Tables(spark, folder).snapshot)


def slots_with_several_batches(spark, folder):
    return R.slots_with_several_batches(Tables(spark, folder).snapshot)


def slot_key_collisions(spark, folder):
    return SM.slot_key_collisions(Tables(spark, folder).snapshot)


def blocked_invalid_stock_totals(spark, folder):
    return SM.blocked_invalid_stock_totals(Tables(spark, folder).snapshot)


# Configuration --------------------------------------------------------------------

def allowed_categories_clean(spark, folder):
    return Tables(spark, folder).allowed


def batch_rule_labels(spark, folder):
    return TB.rule_labels(Tables(spark, folder).catalogue)


def unconfigured_sales_orgs(spark, folder):
    t = Tables(spark, folder)
    return SM.unconfigured_sales_orgs(t.stock, t.allowed)


def unused_allowed_categories(spark, folder):
    t = Tables(spark, folder)
    return SM.unused_allowed_categories(t.stock, t.allowed)


def catalogue_check(spark, folder):
    return SM.catalogue_check(Tables(spark, folder).catalogue)


# The audit report ---------------------------------------------------------------------

def _report(t: Tables, **kw) -> DataFrame:
    return A.batch_quality_report(t.stock, t.categories, t.catalogue, **kw)


def batch_quality_report(spark, folder):
    return _report(Tables(spark, folder))


def batch_quality_report_filtered(spark, folder):
    return _report(Tables(spark, folder), material_type=AUDIT_MATERIAL_TYPE, sales_org=AUDIT_SALES_ORG)


def batch_quality_report_duplicate_mode(spark, folder):
    return _report(Tables(spark, folder), mode=C.DUPLICATE_MODE)


def audit_one_material(spark, folder):
    return _report(Tables(spark, folder), material=INSPECTED_MATERIAL)


def batch_quality_report_as_of(spark, folder):
    t = Tables(spark, folder)
    return H.batch_quality_report_as_of(t.stock, t.categories, t.catalogue, AS_OF_CUTOFF)


def batch_quality_report_publish(spark, folder):
    t = Tables(spark, folder)
    return K.publish(spark, _report(t), t.table_name("batch_quality_report"))


def batch_audit_incremental(spark, folder):
    """The stored report after a first run and two increments."""
    t = Tables(spark, folder)
    name = t.table_name("incremental_audit")
    for start, end in zip((None, *INCREMENTS), (*INCREMENTS, None), strict=True):
        report = add_to_report(spark, t.stock, t.categories, t.catalogue, name, start, end)
    return report


def tagged_findings(spark, folder):
    t = Tables(spark, folder)
    return A.tagged_findings(t.snapshot, t.allowed)


def rule_overlap_pairs(spark, folder):
    t = Tables(spark, folder)
    return SM.rule_overlap_pairs(A.audit_findings(t.snapshot, t.allowed))


def findings_per_rule(spark, folder):
    return SM.findings_per_rule(_report(Tables(spark, folder)))


def findings_per_plant(spark, folder):
    return SM.findings_per_plant(_report(Tables(spark, folder)))


def findings_per_creator(spark, folder):
    return SM.findings_per_creator(_report(Tables(spark, folder)))


def top_materials_by_findings(spark, folder):
    return SM.top_materials_by_findings(_report(Tables(spark, folder)))


def sampled_finding_rates(spark, folder):
    t = Tables(spark, folder)
    return SM.sampled_finding_rates(t.stock, t.categories, t.catalogue)


def finding_trend_monthly(spark, folder):
    t = Tables(spark, folder)
    return periods.finding_trend_monthly(t.stock, t.categories, t.catalogue)


def finding_changes_between(spark, folder):
    t = Tables(spark, folder)
    return periods.finding_changes_between(t.stock, t.categories, t.catalogue, CHANGES_FROM, CHANGES_TO)


def finding_open_since(spark, folder):
    t = Tables(spark, folder)
    return periods.finding_open_since(t.stock, t.categories)


def allowed_category_impact(spark, folder):
    t = Tables(spark, folder)
    return impact.allowed_category_impact(t.snapshot, t.allowed)


def finding_patterns(spark, folder):
    t = Tables(spark, folder)
    return patterns.finding_patterns(t.snapshot, t.allowed, rows=t.stock)


# Sales documents ---------------------------------------------------------------------

def doc_feed_validation(spark, folder):
    """All feed rows with their load problem; rows with a problem are also
    published to a quarantine table."""
    t = Tables(spark, folder)
    checked = D.doc_feed_validation(t.sales_docs)
    K.publish(spark, checked.where("problem IS NOT NULL"), t.table_name("sales_docs_quarantine"))
    return checked


def doc_versions_latest(spark, folder):
    return D.doc_versions_latest(Tables(spark, folder).sales_docs)


def doc_amount_changes(spark, folder):
    return D.doc_amount_changes(Tables(spark, folder).sales_docs)


def doc_totals_per_org_month(spark, folder):
    return D.doc_totals_per_org_month(Tables(spark, folder).sales_docs)


def first_docs(spark, folder):
    return D.first_docs(Tables(spark, folder).sales_docs)


def doc_load_reconciliation(spark, folder):
    t = Tables(spark, folder)
    return D.doc_load_reconciliation(t.loaded_docs, t.sales_docs)


def doc_history(spark, folder):
    return D.doc_history(Tables(spark, folder).sales_docs)


# Clean-up -----------------------------------------------------------------------------

def reposting_worklist(spark, folder):
    return SM.reposting_worklist(Tables(spark, folder).snapshot)


def mistyped_batches(spark, folder):
    return typing_errors.mistyped_batches(Tables(spark, folder).stock)


def column_dependencies(spark, folder):
    """The dependencies between columns; the lines that break them are published as a
    table of suspected master data errors."""
    t = Tables(spark, folder)
    found, excepted = dependencies.column_dependencies(t.snapshot)
    K.publish(spark, excepted, t.table_name("dependency_exceptions"))
    return found


def report_retention(spark, folder):
    versions = spark.read.parquet(Tables(spark, folder).path("published_versions"))
    return retention.report_retention(versions, RETENTION_AS_OF)
