"""Where audit findings concentrate: values that go together in the lines of a rule.

A pattern is a set of values, such as one plant and one creator. A pattern can only be
frequent if each of its values is, so infrequent values are dropped first. What is left
of the lines repeats a lot, is counted once per combination, and only then taken apart
into patterns. All rules are counted in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockaudit.functions.joins import materialize, spread
from stockaudit.operators.classify import classify
from stockaudit.operators.rules import line_rule_conditions, mark_allowed
from stockaudit.schema import DIMS

PATTERN_COLUMNS = [
    "material", "material_type", "sales_org", "plant", "created_on", "created_by", "changed_by", "storage_location",
]
LEAST_PERCENT = 1  # of a rule's findings that a pattern holds
LEAST_LIFT = 2  # times the rule's share of all lines

PATTERN_TYPE = "array<struct<column:string,value:string>>"


def _parts(items: Column) -> Column:
    """All subsets of the array ``items``, each in the order of ``items``."""
    none = F.array(F.array().cast(PATTERN_TYPE))
    return F.aggregate(
        items, none, lambda parts, item: F.concat(parts, F.transform(parts, lambda part: F.array_append(part, item)))
    )


def _product(a: str, b: str) -> Column:
    """Of two counts, exact beyond 64 bits."""
    return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")


def finding_patterns(snap: DataFrame, allowed: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Patterns over ``PATTERN_COLUMNS`` for each rule that flags existing lines:
    ``lines`` have the pattern and the rule flags ``findings`` of them. Columns outside
    a pattern are NULL; a NULL in a line is part of no pattern.

    A pattern holds at least 1% of the rule's findings, is flagged at least twice as often
    as lines in general, and more often than every shorter pattern within it. At most 100
    values of a column can reach 1%, which bounds what the driver sees of each column and rule.
    """
    lines = mark_allowed(classify(snap, rows=rows), allowed)
    rules = {code: f"rule_{code}" for code in line_rule_conditions()}
    sums = [F.sum(c).alias(c) for c in ("lines", *rules.values())]
    flagged = [F.count_if(condition).alias(rules[code]) for code, condition in line_rule_conditions().items()]
    combinations = materialize(spread(lines.groupBy(*PATTERN_COLUMNS).agg(F.count(F.lit(1)).alias("lines"), *flagged)))
    total = combinations.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", *rules.values())]).first()

    def frequent(flagged: str) -> Column:
        return (F.col(flagged) > 0) & (F.col(flagged) * 100 >= LEAST_PERCENT * total[flagged])

    some_rule = F.greatest(*[frequent(c) for c in rules.values()])
    items = {c: F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in PATTERN_COLUMNS}
    values = (
        combinations.select("*", F.explode(F.array(*items.values())).alias("item"))
        .where("item.value IS NOT NULL").groupBy("item").agg(*sums).where(some_rule).select("item.*").collect()
    )
    kept = {c: [v.value for v in values if v.column == c] for c in PATTERN_COLUMNS}
    patterns = (
        combinations.select(
            "*", F.array_compact(F.array(*[F.when(F.col(c).isin(kept[c]), items[c]) for c in items])).alias("items")
        )
        .groupBy("items").agg(*sums).transform(spread)
        .select("*", F.explode(_parts(F.col("items"))).alias("pattern")).where(F.size("pattern") > 0)
        .groupBy("pattern").agg(*sums)
    )
    per_rule = F.array_compact(F.array(*[
        F.when(frequent(c), F.struct(
            F.lit(code).alias("rule_code"), F.col(c).alias("findings"), F.lit(total[c]).cast("long").alias("all_findings")
        )) for code, c in rules.items()
    ]))
    counted = materialize(patterns.select("pattern", "lines", F.explode(per_rule).alias("r")).select("pattern", "lines", "r.*"))
    strong = spread(counted).withColumn("all_lines", F.lit(total["lines"]).cast("long")).where(
        _product("findings", "all_lines") >= LEAST_LIFT * _product("all_findings", "lines")
    )
    shorter = counted.select(
        "rule_code", F.col("pattern").alias("part"), F.col("lines").alias("part_lines"), F.col("findings").alias("part_findings")
    )
    explained = (
        strong.select("*", F.explode(_parts(F.col("pattern"))).alias("part")).where("part != pattern")
        .join(shorter, ["rule_code", "part"])
        .where(_product("part_findings", "lines") >= _product("findings", "part_lines"))
    )
    value_of = F.map_from_entries("pattern")
    return strong.join(explained, ["rule_code", "pattern"], "left_anti").select(
        "rule_code", *[F.try_element_at(value_of, F.lit(c)).alias(c) for c in PATTERN_COLUMNS], "lines", "findings"
    )


# Reference SQL (DuckDB dialect), used by the tests: every subset of every line is
# counted, and every two patterns of a rule are compared.

def finding_patterns_sql() -> str:
    from stockaudit.operators.rules import rule_ctes

    bits = {c: 1 << i for i, c in enumerate(PATTERN_COLUMNS)}
    chosen = ", ".join(f"CASE WHEN m & {bit} > 0 THEN {c} END AS {c}" for c, bit in bits.items())
    complete = " AND ".join(f"(m & {bit} = 0 OR {c} IS NOT NULL)" for c, bit in bits.items())
    same = " AND ".join(f"p.{c} IS NOT DISTINCT FROM q.{c}" for c in bits)
    within = " AND ".join(f"(q.{c} IS NULL OR q.{c} = p.{c})" for c in bits)
    names = ", ".join(bits)
    return (
        rule_ctes()
        + f""",
line AS (SELECT DISTINCT {", ".join(DIMS)} FROM batch_stock),
flagged AS (SELECT DISTINCT rule_code, {", ".join(DIMS)} FROM findings WHERE rule_code <> '6'),
totals AS (SELECT rule_code, count(*) AS total FROM flagged GROUP BY 1),
line_counts AS (
    SELECT {names}, count(*) AS lines
    FROM (SELECT {chosen} FROM line, range(1, 256) r(m) WHERE {complete}) GROUP BY ALL),
finding_counts AS (
    SELECT rule_code, {names}, count(*) AS findings
    FROM (SELECT rule_code, {chosen} FROM flagged, range(1, 256) r(m) WHERE {complete}) GROUP BY ALL),
frequent AS (
    SELECT p.*, total, lines
    FROM finding_counts p JOIN totals USING (rule_code) JOIN line_counts q ON {same}
    WHERE findings * 100 >= total)
SELECT rule_code, {names}, lines, findings FROM frequent p
WHERE findings * (SELECT count(*) FROM line) >= 2 * total * lines
  AND NOT EXISTS (
    SELECT 1 FROM frequent q
    WHERE q.rule_code = p.rule_code AND {within} AND NOT ({same}) AND q.findings * p.lines >= p.findings * q.lines)"""
    )


FINDING_PATTERNS_SQL = finding_patterns_sql()
