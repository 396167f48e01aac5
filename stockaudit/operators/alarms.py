"""Alarms when a plant's share of late postings has risen.

A cumulative sum per plant gains a point for each late posting and loses a fixed share
for each posting, so it hovers near 0 while few are late and climbs when more are. The
share lies between the normal one and the one to be noticed: for 3% and 6%, the
likelihood ratio puts it at 4.33%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATE_HOURS = 48
ALLOWED_SHARE = "0.0433"
ALARM_AT = 10

SCORE = "decimal(23,4)"
STATE = f"struct<score:{SCORE},since:date,alarms:array<struct<alarm_on:date,since:date,score:{SCORE}>>>"


def _after(state: Column, day: Column) -> Column:
    """The state after one more date. An alarm starts the score anew."""
    alarmed = state["score"] >= ALARM_AT
    before = F.when(alarmed, F.lit(0)).otherwise(state["score"])
    score = F.greatest(before + day["gain"], F.lit(0)).cast(SCORE)
    since = F.when(score > 0, F.when(before > 0, state["since"]).otherwise(day["day"]))
    alarm = F.struct(day["day"].alias("alarm_on"), since.alias("since"), score.alias("score"))
    alarms = F.when(score >= ALARM_AT, F.array_append(state["alarms"], alarm)).otherwise(state["alarms"])
    return F.struct(score.alias("score"), since.alias("since"), alarms.alias("alarms")).cast(STATE)


def late_posting_alarms(stock: DataFrame) -> DataFrame:
    """Per ``plant`` the dates of arrival on which the score reached 10
    (``alarm_on``), the ``score`` and the date ``since`` which it had been rising. A
    posting is late when it arrives more than 48 hours after it was posted; rows with
    the same ``entry_id`` count once.

    While 3% are late at random, alarms of a plant are more than 1,000 dates apart on
    average. Postings are counted per plant and date first, so that what is put in
    order is never more than a plant's dates."""
    late = F.col("extracted_at") > F.col("posted_at") + F.expr(f"INTERVAL {LATE_HOURS} HOURS")
    gain = F.count_if("late") - F.lit(ALLOWED_SHARE).cast("decimal(5,4)") * F.count("*")
    daily = (
        stock.select("entry_id", "plant", F.to_date("extracted_at").alias("day"), late.alias("late")).distinct()
        .groupBy("plant", "day").agg(gain.cast(SCORE).alias("gain"))
    )
    dates = F.array_sort(F.collect_list(F.struct("day", "gain")))
    start = F.struct(F.lit(0).alias("score"), F.lit(None).alias("since"), F.array().alias("alarms")).cast(STATE)
    return (
        daily.groupBy("plant").agg(dates.alias("dates"))
        .select("plant", F.explode(F.aggregate("dates", start, _after)["alarms"]).alias("alarm"))
        .select("plant", "alarm.*")
    )


# Reference SQL (DuckDB dialect), used by the tests: one recursion step per date.

LATE_POSTING_ALARMS_SQL = """
WITH RECURSIVE daily AS (
    SELECT plant, extracted_at::DATE AS day, row_number() OVER (PARTITION BY plant ORDER BY extracted_at::DATE) AS k,
           (count(*) FILTER (WHERE extracted_at - posted_at > INTERVAL 48 HOURS) - 0.0433 * count(*))::DECIMAL(23,4) AS gain
    FROM (SELECT DISTINCT ON (entry_id) * FROM batch_stock) GROUP BY plant, extracted_at::DATE),
walk AS (
    SELECT plant, k, day, greatest(gain, 0)::DECIMAL(23,4) AS score, day AS since FROM daily WHERE k = 1
    UNION ALL
    SELECT d.plant, d.k, d.day, greatest(d.gain + CASE WHEN w.score >= 10 THEN 0 ELSE w.score END, 0)::DECIMAL(23,4),
           CASE WHEN w.score > 0 AND w.score < 10 THEN w.since ELSE d.day END
    FROM walk w JOIN daily d ON d.plant = w.plant AND d.k = w.k + 1)
SELECT plant, day AS alarm_on, since, score FROM walk WHERE score >= 10
"""
