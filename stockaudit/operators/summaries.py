"""Summaries of the audit report and checks of the configuration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions import checks as X
from stockaudit.operators.classify import classify
from stockaudit.operators.rules import line_rule_conditions
from stockaudit.schema import BATCH_RULE_GROUP, DIMS, QTYS, RULE_CODES, SLOT_PARTS


def findings_per_rule(report: DataFrame) -> DataFrame:
    """Report rows and findings per rule label."""
    return report.groupBy("rule_label").agg(
        F.count(F.lit(1)).alias("report_rows"), F.sum("finding_count").alias("findings")
    )


def findings_per_plant(report: DataFrame) -> DataFrame:
    """Findings per sales organisation, plant and rule label."""
    return report.groupBy("sales_org", "plant", "rule_label").agg(
        F.sum("finding_count").alias("findings")
    )


def findings_per_creator(report: DataFrame) -> DataFrame:
    """Findings per batch creator and rule label."""
    return report.groupBy("created_by", "rule_label").agg(F.sum("finding_count").alias("findings"))


def top_materials_by_findings(report: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` materials with the most findings (ties by material,
    ascending). ``lines`` counts distinct report lines, labels ignored.

    Lines are de-duplicated per (material, line) in one aggregate, then
    summed per material; the final ranking is a top-n, not a global sort.
    """
    per_line = report.groupBy(*DIMS).agg(F.sum("finding_count").alias("f"))
    per_material = per_line.groupBy("material").agg(
        F.sum("f").alias("findings"), F.count(F.lit(1)).alias("lines")
    )
    top = per_material.orderBy(F.col("findings").desc(), F.col("material").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("findings").desc(), F.col("material").asc()))
    return top.select(rank.alias("top_rank"), "material", "findings", "lines")


def blocked_invalid_stock_totals(snap: DataFrame) -> DataFrame:
    """Stock held in blocked malformed batches (rule 2) per organisation and
    plant: number of lines and the sums of their bucket sums."""
    flagged = classify(snap).where(line_rule_conditions()["2"])
    return flagged.groupBy("sales_org", "plant").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(q).alias(q) for q in QTYS],
    )


def rule_overlap_pairs(findings: DataFrame) -> DataFrame:
    """Pairs of rule codes (a < b) flagging the same line, with the number of
    such lines.

    Codes are collected per line (at most eight, so the group is bounded no
    matter how skewed the data), and pairs are formed inside each line's
    small array; no join of findings with themselves.
    """
    per_line = findings.groupBy(*DIMS).agg(F.array_sort(F.collect_set("rule_code")).alias("codes"))
    pairs = per_line.select(
        F.explode(
            F.flatten(
                F.transform(
                    "codes",
                    lambda a: F.transform(
                        F.filter("codes", lambda b: b > a),
                        lambda b: F.struct(a.alias("code_a"), b.alias("code_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy("p.code_a", "p.code_b").agg(F.count(F.lit(1)).alias("lines"))


def slot_key_collisions(snap: DataFrame) -> DataFrame:
    """Slot keys produced by more than one distinct (material, grid value,
    category) triple, with the number of triples and of lines."""
    per_triple = (
        snap.withColumn("slot_key", X.slot_key())
        .where(F.col("slot_key").isNotNull())
        .groupBy("slot_key", *SLOT_PARTS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_triple.groupBy("slot_key")
        .agg(F.count(F.lit(1)).alias("triples"), F.sum("n").alias("lines"))
        .where(F.col("triples") > 1)
    )


def unconfigured_sales_orgs(stock: DataFrame, allowed: DataFrame) -> DataFrame:
    """Sales organisations in stock (NULL being one value) with no allowed
    category configured, with their number of lines and of posting rows.

    Rows of configured organisations are dropped first by a broadcast anti
    join, so only the (rare) unconfigured rows are aggregated.
    """
    orgs = allowed.select("sales_org").where(F.col("sales_org").isNotNull()).distinct()
    rows = stock.join(orgs, "sales_org", "left_anti")
    per_line = rows.groupBy(*DIMS).agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("sales_org").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n").alias("posting_rows")
    )


def unused_allowed_categories(stock: DataFrame, allowed: DataFrame) -> DataFrame:
    """Distinct allowed pairs that no stock row uses (NULL never matches)."""
    used = stock.select("sales_org", "stock_category").distinct()
    return allowed.distinct().join(used, ["sales_org", "stock_category"], "left_anti")


def catalogue_check(catalogue: DataFrame, group: str = BATCH_RULE_GROUP) -> DataFrame:
    """For each of the eight rule codes: catalogue entries, distinct labels,
    and whether another rule code shares one of its labels."""
    labels = catalogue.where(F.col("rule_group") == F.lit(group)).select(
        X.trim_spaces("rule_code").alias("rule_code"),
        X.trim_spaces("rule_label").alias("rule_label"),
    )
    codes = labels.sparkSession.createDataFrame([(c,) for c in RULE_CODES], "rule_code string")
    in_rules = labels.join(codes, "rule_code", "left_semi")
    per_code = in_rules.groupBy("rule_code").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("rule_label").alias("labels")
    )
    codes_per_label = (
        in_rules.select("rule_label", "rule_code").distinct()
        .groupBy("rule_label").agg(F.count(F.lit(1)).alias("_codes"))
    )
    shared = (
        in_rules.join(codes_per_label.where(F.col("_codes") > 1), "rule_label", "left_semi")
        .select("rule_code").distinct().withColumn("shared", F.lit(True))
    )
    return (
        codes.join(per_code, "rule_code", "left")
        .join(shared, "rule_code", "left")
        .select(
            "rule_code",
            F.coalesce("entries", F.lit(0)).alias("entries"),
            F.coalesce("labels", F.lit(0)).alias("labels"),
            F.coalesce("shared", F.lit(False)).alias("shared"),
        )
    )


def sampled_finding_rates(
    stock: DataFrame, categories: DataFrame, catalogue: DataFrame, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Estimated share of stock lines flagged by each rule label.

    Whole size slots are sampled, by a seeded hash: the rules on lines need no
    more than a line's slot, and a dominant material, which spreads over many
    slots, weighs in the sample as it does in the stock. Rule 6 reports missing
    categories, not lines, and has no share. Output per label: ``sample_lines``,
    ``flagged_lines`` and ``share`` = flagged / sampled."""
    from stockaudit.operators.snapshot import stock_snapshot
    from stockaudit.plans.audit import audit_findings, label_and_count
    from stockaudit.sources.tables import allowed_categories, rule_labels

    parts = ["material", "grid_value", "stock_category"]
    slot = F.coalesce(F.concat(*parts), F.to_json(F.struct(*parts)))
    keep = F.pmod(F.xxhash64(slot, F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000)
    snap = stock_snapshot(stock.where(keep))
    findings = audit_findings(snap, allowed_categories(categories)).where("rule_code != '6'")
    flagged = label_and_count(findings, rule_labels(catalogue)).groupBy("rule_label").agg(
        F.count("*").alias("flagged_lines")
    )
    return flagged.join(snap.agg(F.count("*").alias("sample_lines"))).select(
        "rule_label", "sample_lines", "flagged_lines", (F.col("flagged_lines") / F.col("sample_lines")).alias("share")
    )


def reposting_worklist(snap: DataFrame) -> DataFrame:
    """Stock in malformed batches with the well-formed, unblocked batch of the
    same material, grid value and category to re-post it to: ``candidates`` such
    batches, and ``target_batch`` if there is just one."""
    place = ["material", "grid_value", "stock_category"]
    lines, rules = classify(snap), line_rule_conditions()
    targets = (
        lines.where(F.col("valid_line") & (F.col("deletion_flag") != "X") & F.col("batch").isNotNull())
        .select(*place, "batch").distinct()
        .groupBy(*place).agg(F.count("*").alias("found"), F.max("batch").alias("only"))
    )
    return lines.where(rules["2"] | rules["3"]).join(targets, place, "left").select(
        *DIMS, *QTYS, F.coalesce("found", F.lit(0)).alias("candidates"), F.when(F.col("found") == 1, F.col("only")).alias("target_batch")
    )


# Reference SQL (DuckDB dialect), used by the tests.

def _over_report(select: str) -> str:
    from stockaudit.plans.audit import BATCH_QUALITY_REPORT_SQL

    return BATCH_QUALITY_REPORT_SQL.replace("SELECT * FROM report", select)


def _over_rules(select: str) -> str:
    from stockaudit.operators.rules import rule_ctes

    return rule_ctes() + select


FINDINGS_PER_RULE_SQL = _over_report(
    "SELECT rule_label, COUNT(*) AS report_rows, SUM(finding_count) AS findings FROM report GROUP BY rule_label"
)
FINDINGS_PER_PLANT_SQL = _over_report(
    "SELECT sales_org, plant, rule_label, SUM(finding_count) AS findings FROM report GROUP BY ALL"
)
FINDINGS_PER_CREATOR_SQL = _over_report(
    "SELECT created_by, rule_label, SUM(finding_count) AS findings FROM report GROUP BY ALL"
)
TOP_MATERIALS_BY_FINDINGS_SQL = _over_report(
    f"""SELECT CAST(row_number() OVER (ORDER BY findings DESC, material ASC) AS INTEGER) AS top_rank,
       material, findings, lines
FROM (SELECT material, SUM(finding_count) AS findings,
             COUNT(DISTINCT ({", ".join(DIMS)})) AS lines
      FROM report GROUP BY material)
ORDER BY findings DESC, material ASC LIMIT 20"""
)
BLOCKED_INVALID_STOCK_TOTALS_SQL = _over_rules(
    f"""SELECT sales_org, plant, COUNT(*) AS lines, {", ".join(f"SUM({q}) AS {q}" for q in QTYS)}
FROM judged WHERE malformed AND deletion_flag = 'X' AND ({" OR ".join(f"{q} <> 0" for q in QTYS)})
GROUP BY sales_org, plant"""
)
RULE_OVERLAP_PAIRS_SQL = _over_rules(
    f"""SELECT a.rule_code AS code_a, b.rule_code AS code_b, COUNT(*) AS lines
FROM findings a JOIN findings b
  ON {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in DIMS)} AND a.rule_code < b.rule_code
GROUP BY ALL"""
)
SLOT_KEY_COLLISIONS_SQL = _over_rules(
    """SELECT material || grid_value || stock_category AS slot_key,
       COUNT(DISTINCT (material, grid_value, stock_category)) AS triples, COUNT(*) AS lines
FROM snap WHERE material || grid_value || stock_category IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT (material, grid_value, stock_category)) > 1"""
)
UNCONFIGURED_SALES_ORGS_SQL = _over_rules(
    """SELECT l.sales_org, l.lines, r.posting_rows
FROM (SELECT sales_org, COUNT(*) AS lines FROM snap GROUP BY sales_org) l
JOIN (SELECT sales_org, COUNT(*) AS posting_rows FROM batch_stock GROUP BY sales_org) r
  ON l.sales_org IS NOT DISTINCT FROM r.sales_org
WHERE NOT EXISTS (SELECT 1 FROM allowed a WHERE a.sales_org = l.sales_org)"""
)
UNUSED_ALLOWED_CATEGORIES_SQL = _over_rules(
    """SELECT DISTINCT a.sales_org, a.stock_category FROM allowed a
WHERE NOT EXISTS (SELECT 1 FROM batch_stock s
                  WHERE s.sales_org = a.sales_org AND s.stock_category = a.stock_category)"""
)
CATALOGUE_CHECK_SQL = """
WITH codes AS (SELECT CAST(i AS VARCHAR) AS rule_code FROM range(1, 9) t(i)),
l AS (SELECT trim(rule_code, ' ') AS rule_code, trim(rule_label, ' ') AS rule_label
      FROM rule_catalogue WHERE rule_group = 'LOTE')
SELECT c.rule_code,
       (SELECT COUNT(*) FROM l WHERE l.rule_code = c.rule_code) AS entries,
       (SELECT COUNT(DISTINCT rule_label) FROM l WHERE l.rule_code = c.rule_code) AS labels,
       EXISTS (SELECT 1 FROM l x JOIN l y ON x.rule_label = y.rule_label
               WHERE x.rule_code = c.rule_code AND y.rule_code <> x.rule_code
                 AND y.rule_code IN (SELECT rule_code FROM codes)) AS shared
FROM codes c
"""

REPOSTING_WORKLIST_SQL = _over_rules(
    f"""SELECT {", ".join(f"l.{c}" for c in [*DIMS, *QTYS])}, count(DISTINCT t.batch) AS candidates,
    CASE WHEN count(DISTINCT t.batch) = 1 THEN min(t.batch) END AS target_batch
FROM judged l LEFT JOIN judged t ON t.well_formed AND t.deletion_flag <> 'X'
    AND t.material = l.material AND t.grid_value = l.grid_value AND t.stock_category = l.stock_category
WHERE l.malformed AND l.deletion_flag IS NOT NULL AND ({" OR ".join(f"l.{q} <> 0" for q in QTYS)})
GROUP BY ALL"""
)
