"""The generic relational steps on tiny made-up tables."""

from __future__ import annotations

from stockaudit.operators import relational as RL


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_missing_and_unmatched_keep_nulls(spark):
    expected = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    actual = spark.createDataFrame([("a",), (None,)], "k string")
    assert rows(RL.missing_combinations(expected, actual, ["k"])) == [(None, 3), ("b", 2)]
    assert rows(RL.unmatched_reference(expected, actual, ["k"])) == [(None, 3), ("b", 2)]


def test_duplicate_keys_counts_null_values_of_other_columns(spark):
    pairs = spark.createDataFrame([("s1", "b1"), ("s1", None), ("s2", "b1"), (None, "b2"), (None, "b3")],
                                  "slot_key string, batch string")
    assert rows(RL.duplicate_keys(pairs, "slot_key")) == [("s1", 2)]


def test_expected_categories_fan_out(spark):
    lines = spark.createDataFrame([("m", "1000"), ("m", "1000"), ("n", "9000")], "material string, sales_org string")
    allowed = spark.createDataFrame([("1000", "A"), ("1000", "B"), ("1000", "A")], "sales_org string, stock_category string")
    assert rows(RL.expected_categories(lines, allowed, ["material", "sales_org"])) == [
        ("1000", "m", "A"), ("1000", "m", "B")
    ]


def test_first_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "n int")
    assert rows(RL.first_rows(df, ["n"], 2, ["n"])) == [(1,), (2,)]
    assert RL.first_rows(df, ["n"], 2).count() == 2


def test_recommended_settings_scale_with_input():
    from stockaudit.session import recommended_settings

    small = recommended_settings(10 * 2**20, 8)
    big = recommended_settings(100 * 2**40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 20480
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
