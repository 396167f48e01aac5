"""What a change of the configuration would do to the audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockaudit.functions.checks import trim_spaces
from stockaudit.operators.rules import mark_allowed, rule_ctes, rule8_category_not_allowed


def allowed_category_impact(snap: DataFrame, allowed: DataFrame) -> DataFrame:
    """For each rejected pair of sales organisation and stock category, the effect
    of allowing just this pair: how many rule 8 rows would go and how many rule 6
    rows would come.

    A new pair is trimmed like all configuration, so a pair with outer spaces has
    the effect of its trimmed form, and none if that is allowed already. Rule 6
    would report every place (material, type, plant, grid value) of the
    organisation, less those whose material holds the category in that grid
    value. Both numbers are counts per organisation and category, so nothing is
    evaluated pair by pair."""
    pair = ["sales_org", "stock_category"]
    rejected = rule8_category_not_allowed(snap, allowed).groupBy(*pair).agg(F.count("*").alias("removed"))
    places = (
        snap.select("sales_org", "material", "grid_value", "material_type", "plant").distinct()
        .groupBy("sales_org", "material", "grid_value").agg(F.count("*").alias("places"))
    )
    expected = places.groupBy("sales_org").agg(F.sum("places").alias("expected"))
    covered = (
        snap.select("sales_org", "material", "grid_value", "stock_category").distinct()
        .join(places, ["sales_org", "material", "grid_value"])
        .groupBy(*pair).agg(F.sum("places").alias("covered"))
    )
    added = rejected.dropna(subset=pair).select(
        F.struct(*pair).alias("stored"), *(trim_spaces(c).alias(c) for c in pair)
    )
    effect = (
        mark_allowed(added, allowed)
        .join(rejected, pair, "left").join(expected, "sales_org", "left").join(covered, pair, "left")
    )

    def unless_allowed(count):
        return F.when(F.col("category_allowed"), 0).otherwise(count).cast("long")

    zero = F.lit(0)
    return effect.select(
        "stored.*",
        unless_allowed(F.coalesce("removed", zero)).alias("rule8_removed"),
        unless_allowed(F.coalesce("expected", zero) - F.coalesce("covered", zero)).alias("rule6_added"),
    )


# Reference SQL (DuckDB dialect), used by the tests: each pair against all lines.

ALLOWED_CATEGORY_IMPACT_SQL = rule_ctes() + """,
pairs AS (
    SELECT DISTINCT sales_org, stock_category, trim(sales_org, ' ') AS o, trim(stock_category, ' ') AS c
    FROM judged WHERE NOT category_allowed AND sales_org IS NOT NULL AND stock_category IS NOT NULL),
places AS (SELECT DISTINCT material, material_type, sales_org, plant, grid_value FROM snap),
news AS (SELECT * FROM pairs WHERE (o, c) NOT IN (
    SELECT (sales_org, stock_category) FROM allowed WHERE sales_org IS NOT NULL AND stock_category IS NOT NULL)),
removed AS (
    SELECT n.sales_org, n.stock_category, count(*) AS n FROM news n
    JOIN judged j ON j.sales_org = o AND j.stock_category = c GROUP BY ALL),
added AS (
    SELECT n.sales_org, n.stock_category, count(*) AS n FROM news n JOIN places p ON p.sales_org = o
    WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.material = p.material AND s.sales_org = p.sales_org
                      AND s.grid_value = p.grid_value AND s.stock_category = n.c)
    GROUP BY ALL)
SELECT p.sales_org, p.stock_category, coalesce(r.n, 0) AS rule8_removed, coalesce(a.n, 0) AS rule6_added
FROM pairs p LEFT JOIN removed r USING (sales_org, stock_category) LEFT JOIN added a USING (sales_org, stock_category)
"""
