"""Which well-formed batch number a malformed one was probably meant to be.

Two texts that differ by at most two edits become equal when at most two characters
are deleted from each. So every batch is listed under all texts that such deletions
leave, and only batches that meet under one of them are compared. The work grows with
the number of batches, not with the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.operators.classify import check_columns

MOST_EDITS = 2


def _with_deletions(texts: Column) -> Column:
    """``texts`` and everything that deleting one character from one of them leaves."""

    def shorter(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shorter))))


def mistyped_batches(stock: DataFrame) -> DataFrame:
    """For each malformed batch of a material and stock category, the well-formed
    batches of the same material and category that it is closest to:
    ``suggested_batch`` and ``distance``, 1 or 2 insertions, deletions or replacements
    of single characters. Ties give several rows; batches that are farther from all
    well-formed ones give none."""
    named = stock.where("stock_category IS NOT NULL AND batch IS NOT NULL")
    batches = named.select("material", "stock_category", "batch", check_columns()["invalid"].alias("invalid")).distinct()
    left = F.array("batch")
    for _ in range(MOST_EDITS):
        left = _with_deletions(left)
    listed = batches.select("*", F.explode(left).alias("rest"))
    same = ["material", "stock_category", "rest"]
    well_formed = listed.where("NOT invalid").select(*same, F.col("batch").alias("suggested_batch"))
    closest = Window.partitionBy("material", "stock_category", "batch")
    return (
        listed.where("invalid").join(well_formed, same)
        .select("material", "stock_category", "batch", "suggested_batch").distinct()
        .withColumn("distance", F.levenshtein("batch", "suggested_batch"))
        .where(F.col("distance") <= MOST_EDITS)
        .withColumn("least", F.min("distance").over(closest))
        .where("distance = least")
        .drop("least")
    )


# Reference SQL (DuckDB dialect), used by the tests. DuckDB's own edit distance counts
# bytes, so characters beyond ASCII are first replaced by single bytes.

MISTYPED_BATCHES_SQL = """
WITH batches AS (
    SELECT DISTINCT material, stock_category, batch,
           regexp_full_match(batch, '[0-9]+') OR contains(batch, ' ')
           OR right(batch, 2) <> left(stock_category, 1) || right(stock_category, 1) AS invalid
    FROM batch_stock WHERE batch IS NOT NULL AND stock_category IS NOT NULL),
single AS (SELECT *, translate(batch, 'ÑñÁáÉéÍíÓóÚúÜüÄäÖößÇç€', chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6)
                  || chr(7) || chr(8) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20)
                  || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28)) AS text
           FROM batches),
compared AS (
    SELECT material, stock_category, a.batch, b.batch AS suggested_batch, levenshtein(a.text, b.text)::INT AS distance
    FROM single a JOIN single b USING (material, stock_category) WHERE a.invalid AND NOT b.invalid)
SELECT * FROM compared WHERE distance <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY material, stock_category, batch)
"""
