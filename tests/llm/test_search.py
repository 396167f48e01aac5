"""Ranked lexical search and the near-duplicate join of vectors, against
brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from stockaudit.llm import lexical, range_join

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def term_counts(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def expected_ranking(docs, items, k):
    counted = [(doc_id, term_counts(text)) for doc_id, text in docs if doc_id is not None]
    counted = [(doc_id, terms) for doc_id, terms in counted if terms]
    n, total = len(counted), sum(sum(t.values()) for _, t in counted)
    held_by = Counter(t for _, terms in counted for t in terms)
    result = {}
    for item, text in (i for i in items if i[0] is not None):
        scores = []
        for doc_id, terms in counted:
            length = 25 + 75 * sum(terms.values()) * n // total
            score = 0
            for term, times in term_counts(text).items():
                if term in terms:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held_by[term] + 1)))
                    score += times * weight * (10**9 * terms[term] // (1000 * terms[term] + 8 * length))
            if score:
                scores.append((-score, doc_id))
        if scores:
            result[item] = [(doc_id, -score) for score, doc_id in sorted(scores)[:k]]
    return result


def found_ranking(spark, docs, items, **options):
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, term string, block int")
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, df string")
    result = {}
    for r in lexical.ranked(documents, asked, **options).orderBy("item_id", "rank").collect():
        result.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
        assert r["rank"] == len(result[r["item_id"]])
    return result


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_DOCS", 40)
    monkeypatch.setattr(lexical, "BUNDLE_ITEMS", 4)
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["Ärger", "ärger", "日本", "x-y", "MiXed", "mixed"] * 9

    def text(least, most):
        return " ".join(rng.choices(words, k=rng.randint(least, most)))

    docs = [(i, text(0, 60)) for i in range(500)] + [(600, "w2 " * 20_000), (601, None), (602, ""), (603, " - . "), (None, "w1")]
    docs += [(700 + i, "the very same words w1 w2") for i in range(30)]
    items = [(i, text(1, 40)) for i in range(30)] + [(40, None), (41, ""), (42, "absent"), (43, "the very same words"), (None, "w1")]
    assert found_ranking(spark, docs, items + items[:3]) == expected_ranking(docs, items, 10)


def test_ranking_of_odd_tables(spark):
    assert found_ranking(spark, [(1, None)], [(1, "a")]) == {}
    assert found_ranking(spark, [], [(1, "a")]) == found_ranking(spark, [(1, "a b")], []) == {}
    docs = [(2, "a b"), (2, "a b"), (1, "c d"), (3, "d")]  # two documents share an id
    assert found_ranking(spark, docs, [(5, "a")]) == expected_ranking(docs, [(5, "a")], 10)
    assert len(found_ranking(spark, docs, [(5, "a")])[5]) == 2


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, key string, cell int")


@pytest.mark.parametrize("block", [7, 8192])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(range_join, "PER_PIVOT", 25)
    monkeypatch.setattr(range_join, "BLOCK", block)
    monkeypatch.setattr(range_join, "PORTION", 2 * block)
    monkeypatch.setattr(range_join, "AT_ONCE", 500)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 6))
    made = [centres[rng.integers(20)] * rng.uniform(0.1, 9) + rng.normal(size=6) * rng.uniform(0, 0.4) for _ in range(400)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    rows += [(500 + i, rows[0][1]) for i in range(40)]  # copies
    rows += [(600, None), (601, []), (602, [0.0] * 6), (603, [float("nan")] * 6), (604, [1.0] * 5 + [None]), (605, [float("inf")] * 6)]
    rows += [(700, [1.0, 0.0]), (701, [1.0, 0.1]), (702, [0.0, 1.0]), (703, [1e30, 1e30]), (704, [1e-30, 1e-30])]
    usable = {i: np.float32(v).astype(float) for i, v in rows if i < 600 or i >= 700}
    units = {i: v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for i, v in usable.items()}
    links = {i: [j for j in units if j != i and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.95] for i in units}
    component = {i: i for i, _ in rows}
    for _ in rows:
        component |= {i: min([component[i], *(component[j] for j in near)]) for i, near in links.items()}
    found = range_join.near_duplicates(vectors(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"], r["kept"]) == (len(links.get(i, ())), component[i], component[i] == i), i


def test_near_duplicates_of_odd_tables(spark):
    assert range_join.near_duplicates(vectors(spark, [])).count() == 0
    rows = [(None, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.01]), (3, None)]
    found = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in range_join.near_duplicates(vectors(spark, rows)).collect())
    assert found == [(0, 0, None, True), (2, 1, 2, True), (2, 1, 2, True), (3, 0, 3, True)]
