"""Jobs that search the stock lines for patterns and rules, against exhaustive searches."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

from builders import categories_df, stock_df, stock_row
from conftest import TABLES, data_dir
from helpers import assert_same_rows, duck_connect
from stockaudit import jobs
from stockaudit.operators.patterns import FINDING_PATTERNS_SQL, finding_patterns
from stockaudit.operators.snapshot import stock_snapshot
from stockaudit.schema import DIMS
from stockaudit.sources.tables import allowed_categories


def test_patterns_match_the_exhaustive_search(spark):
    con = duck_connect(data_dir("odd"), TABLES)
    assert_same_rows(jobs.finding_patterns(spark, data_dir("odd")), con, FINDING_PATTERNS_SQL)


def test_the_creator_behind_wrong_valuation_types_is_found(spark):
    rows = [
        stock_row(f"M{i}", i, created_by=f"USER{i % 4}", plant=f"P{i % 2}", valuation_type="31" if i % 4 == 3 else "30")
        for i in range(400)
    ]
    stock = stock_df(spark, rows)
    found = finding_patterns(stock_snapshot(stock), allowed_categories(categories_df(spark)), rows=stock)
    wrong = [r for r in found.where("rule_code = '7'").collect() if r.material is None]
    # Plant P1 holds all of the creator's lines, and is itself flagged twice as often as usual.
    assert {(r.plant, r.created_by, r.lines, r.findings) for r in wrong} == {("P1", None, 200, 100), (None, "USER3", 100, 100)}


def exhaustive_dependencies(lines):
    """Every set of up to three columns with every other column, one after the other."""
    found = {}
    for size in range(4):
        for given in combinations(DIMS, size):
            groups = {}
            for line in lines:
                groups.setdefault(tuple(line[c] for c in given), []).append(line)
            shared = [g for g in groups.values() if len(g) > 1]
            tested = sum(map(len, shared))
            if not tested or tested * 10 < len(lines):
                continue
            for dependent in set(DIMS) - set(given):
                if any(d == dependent and set(g) <= set(given) for g, d in found):
                    continue
                exceptions = sum(len(g) - max(Counter(line[dependent] for line in g).values()) for g in shared)
                if exceptions * 100 <= tested:
                    found[given, dependent] = (tested, exceptions)
    return {(",".join(given), dependent, *counts) for (given, dependent), counts in found.items()}
