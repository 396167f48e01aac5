"""All-or-nothing loads: the target is unchanged after every kind of failure,
and the status row reports the row count or the error."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockaudit.operators import docs as D
from stockaudit.schema import SALES_DOC_SCHEMA
from stockaudit.sources import sinks as K

# Made-up sales documents for the tests.
DOCS = [(f"{i:010d}", "20240131", "ES10", Decimal(f"{i}.25"), None) for i in range(1, 21)]


@pytest.fixture
def target(spark):
    name = f"target_{uuid.uuid4().hex[:8]}"
    K.create_table(spark, name)
    K.append_rows(D.as_target_rows(spark.createDataFrame(DOCS[:10], SALES_DOC_SCHEMA)), name)
    return name


def source(spark, rows=DOCS[10:]):
    return D.as_target_rows(spark.createDataFrame(rows, SALES_DOC_SCHEMA))


def rows_of(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def message(status):
    rows = status.collect()
    assert len(rows) == 1
    return rows[0]["message"]


def test_load_appends_all_rows(spark, target):
    assert message(K.guarded_load(spark, source(spark), target)) == "10 Rows affected"
    assert spark.table(target).count() == 20


def test_load_of_nothing(spark, target):
    assert message(K.guarded_load(spark, source(spark).limit(0), target)) == "0 Rows affected"
    assert spark.table(target).count() == 10


def test_error_in_source_query_leaves_target(spark, target):
    before = rows_of(spark, target)
    bad = source(spark).withColumn("amount", (F.col("amount") / F.lit(0)).cast("decimal(13,2)"))
    assert message(K.guarded_load(spark, bad, target)) == "22012: DIVIDE_BY_ZERO"
    assert rows_of(spark, target) == before


def test_error_after_staging_leaves_target(spark, target):
    before = rows_of(spark, target)

    def failing_check(staged):
        staged.select(F.lit(1) / F.lit(0)).collect()

    status = K.guarded_load(spark, source(spark), target, checks=[failing_check])
    assert message(status) == "22012: DIVIDE_BY_ZERO"
    assert rows_of(spark, target) == before


def test_too_long_text_rejected(spark, target):
    before = rows_of(spark, target)
    bad = source(spark).withColumn("doc_id", F.lit("12345678901"))
    assert message(K.guarded_load(spark, bad, target)) == "54006: EXCEED_LIMIT_LENGTH"
    assert rows_of(spark, target) == before


def test_amount_overflow_rejected(spark, target):
    before = rows_of(spark, target)
    bad = spark.createDataFrame(
        [("0000000099", "20240101", "ES10", Decimal("100000000000.00"), None)], SALES_DOC_SCHEMA
    ).select("doc_id", "doc_date", "sales_org", "amount")
    assert message(K.guarded_load(spark, bad, target)) == "22003: CAST_OVERFLOW_IN_TABLE_INSERT"
    assert rows_of(spark, target) == before


def test_reload_keeps_ten_rows(spark, target):
    assert message(K.reload_table(spark, source(spark), target, 10)) == "10 Rows affected"
    assert spark.table(target).count() == 10


def test_failed_reload_leaves_table_empty(spark, target):
    bad = source(spark).withColumn("amount", (F.col("amount") / F.lit(0)).cast("decimal(13,2)"))
    assert message(K.reload_table(spark, bad, target, 10)) == "22012: DIVIDE_BY_ZERO"
    assert spark.table(target).count() == 0


def test_strict_rows_fail_on_trailing_space(spark, target):
    # Spark's VARCHAR check would silently drop the trailing space; the
    # explicit check refuses the row instead.
    rows = [("0000000100", "20240101", "ES10 ", Decimal("1.00"), None)]
    strict = D.target_rows_or_fail(spark.createDataFrame(rows, SALES_DOC_SCHEMA))
    assert message(K.guarded_load(spark, strict, target)).startswith("P0001")
    assert spark.table(target).count() == 10


def test_message_is_cut_to_width():
    class Long(Exception):
        pass

    assert len(K.load_error_status(Long("x" * 500))) <= K.MESSAGE_WIDTH


def test_replace_table_and_publish(spark):
    name = f"pub_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame(DOCS, SALES_DOC_SCHEMA)
    assert K.publish(spark, df, name, partition_by=["sales_org"]).count() == 20
    assert K.publish(spark, df.limit(5), name, partition_by=["sales_org"]).count() == 5
    assert spark.table(name).columns == df.columns

    tname = f"tab_{uuid.uuid4().hex[:8]}"
    K.replace_table(spark, df, tname)
    K.replace_table(spark, spark.table(tname).where("amount < 5"), tname)
    assert spark.table(tname).count() == 4


def test_upsert_is_idempotent(spark, target):
    versions = [
        ("0000000001", "20240131", "ES10", Decimal("9.99"), __import__("datetime").datetime(2025, 1, 2)),
        ("0000000001", "20240131", "ES10", Decimal("1.25"), __import__("datetime").datetime(2025, 1, 1)),
        ("0000000050", "20240131", "ES10", Decimal("2.00"), __import__("datetime").datetime(2025, 1, 1)),
    ]
    feed = spark.createDataFrame(versions, SALES_DOC_SCHEMA)
    K.replace_table(spark, D.doc_upsert_rows(spark.table(target), feed), target)
    first = rows_of(spark, target)
    K.replace_table(spark, D.doc_upsert_rows(spark.table(target), feed), target)
    assert rows_of(spark, target) == first
    by_id = {r[0]: r[3] for r in first}
    assert by_id["0000000001"] == Decimal("9.99") and len(first) == 11


def test_overlong_value_with_trailing_spaces_leaves_reloaded_table_empty(spark, target):
    rows = [("0000000100", "20240101", "ES10 ", Decimal("1.00"), None)]
    rows = D.as_target_rows(spark.createDataFrame(rows, SALES_DOC_SCHEMA))
    assert message(K.reload_table(spark, rows, target)).startswith("P0001")
    assert spark.table(target).count() == 0


def test_published_partitions_keep_empty_apart_from_null(spark):
    name = f"pub_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, ""), (2, None), (3, "ES10")], "n int, org string")
    table = K.publish(spark, df, name, partition_by=["org"])
    assert sorted(map(tuple, table.collect())) == [(1, ""), (2, None), (3, "ES10")]
    assert table.where("org = ''").count() == 1 and table.columns == ["n", "org"]
