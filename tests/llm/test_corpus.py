"""Operators across rows: search, mixing, near copies, passages, secrets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from stockaudit.llm import mixing, near_copies, passages, secrets, topk
from stockaudit.llm.components import components

SCHEMA = "doc_id long, text string, source string, size string, id string"


def docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, "x", "y") for i, t in texts], SCHEMA)


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VALUES", 300)  # several blocks
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 4]) for i in range(200)]
    odd = [(200, None), (201, []), (202, [1.0] * 5 + [None]), (203, [float("nan")] * 6), (204, [1.0, 2.0]), (300, [1e300] * 6)]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in topk.top_k(table, table.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: [int(np.floor(x * 1024)) for x in v] for i, v in [*vectors, odd[-1]]}
    for query in range(0, 200, 20):
        scores = {i: sum(a * b for a, b in zip(v, whole[query])) for i, v in whole.items() if i != query}
        scores = {i: max(-topk.LONG, min(topk.LONG, s)) for i, s in scores.items()}
        assert found[query] == sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:10]
    assert 200 not in found and len(found[300]) == 10
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_top_k_of_repeated_ids_with_more_columns(spark):
    rows = [(1, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (None, [9.0, 9.0])]
    schema = "vec_id long, embedding array<double>, width string, score string, query_id string"
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], schema)
    found = topk.top_k(table, table.filter("vec_id < 3")).orderBy("query_id", "rank").collect()
    one = 1024 * 1024
    assert [tuple(r) for r in found] == [(1, 1, 2, 2 * one), (1, 2, 3, 2 * one), (2, 1, 1, 2 * one), (2, 2, 3, one)]


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    rows = [(i, " w" * rng.randint(0, 60), rng.choice(["a", "b", "c", None])) for i in range(900)]
    rows += [(1000 + i, "w " * 100, "huge") for i in range(600)] + [(None, "w", "a")] * 3 + [(1, None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_report(table).collect()
    assert len(found) == len(rows)
    sources = {r["source_size"]: [r["target"], 0] for r in found}
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"]
        sources[r["source_size"]][1] += r["taken"]
    assert abs(sum(t for t, _ in sources.values()) - 1.5 * sum(sources)) < 1e-3
    assert all(target <= 2 * size + 1e-6 and abs(taken - target) <= 60 for size, (target, taken) in sources.items())
    again = mixing.mix_report(table).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    copies = mixing.mixed_documents(table.where("doc_id >= 1000"))
    assert copies.columns == table.columns and copies.count() == 900
    assert mixing.mix_report(table.limit(0)).count() == 0


def expected_targets(sizes):
    """Share by weight; a source that would exceed twice its size stops there, and the
    others share again."""
    order = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, total = {}, 1.5 * sum(sizes.values())
    while True:
        unfilled = [s for s in order if s not in targets]
        each = (total - sum(targets.values())) / sum(weights[s] for s in unfilled)
        full = {s: 2 * sizes[s] for s in unfilled if each * weights[s] > 2 * sizes[s]}
        targets |= full or {s: each * weights[s] for s in unfilled}
        if not full:
            return targets


def test_mix_of_weighted_sources_with_more_columns(spark):
    sizes = {"b": 7000, "B": 90, "é": 400, "z": 300_000, None: 30, "": 11, "~": 90_000}
    rows = [(i, "w " * n, s, "x", 1, 2.0, "y") for i, (s, n) in enumerate(sizes.items())]
    schema = "doc_id long, text string, source string, copies string, size int, target double, positions string"
    table = spark.createDataFrame(rows, schema)
    found = {r["doc_id"]: r for r in mixing.mix_report(table).collect()}
    targets = expected_targets(sizes)
    for i, (source, size) in enumerate(sizes.items()):
        assert found[i]["source_size"] == size and abs(found[i]["target"] - targets[source]) < 1e-3
    copies = mixing.mixed_documents(table)
    assert copies.columns == table.columns
    taken = Counter(r["doc_id"] for r in copies.select("doc_id").collect())
    assert all(taken[i] * r["size"] == r["taken"] for i, r in found.items())


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (7, 7), (60, 60)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {40: 40, 50: 40}


def similar_texts(seed=5):
    """Families of texts that differ in some words, copies and odd texts."""
    rng = random.Random(seed)
    texts = [None, "", " ", "a", "a", "one two three four", "one  two three four"]
    for _ in range(25):
        family = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(20, 90))]
        for _ in range(rng.randint(1, 9)):
            own = list(family)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = f"v{rng.randint(0, 400)}"
            texts += [" ".join(own)] * rng.randint(1, 2)
    return list(enumerate(texts))


def test_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_CLASSES", 3)  # groups of several blocks
    monkeypatch.setattr(near_copies, "BLOCK_RUNS", 150)
    texts = similar_texts()
    sets = {}
    for i, text in texts:
        words = (text or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = {i: {j for j in sets if i != j and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])} for i in sets}
    found = {r["doc_id"]: r for r in near_copies.similar_documents(docs(spark, texts)).collect()}
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(others) for i, others in links.items()}
    assert all(found[i]["class_id"] == found[j]["class_id"] for i in links for j in links[i])
    kept = near_copies.keep_one_of_each(docs(spark, [*texts, (None, "a"), (None, "a"), texts[-1]]))
    assert kept.count() == len({r["class_id"] for r in found.values()}) + 2 and kept.columns[3:] == ["size", "id"]
    assert near_copies.similar_documents(docs(spark, [])).count() == 0


def test_links_count_once_where_a_block_is_empty(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_RUNS", 100)  # two blocks for each pair
    texts = []
    for i in range(12):
        own = [f"w{i}x{k}" for k in range(90)]
        texts += [" ".join(own), " ".join([*own[:-1], "other"])]
    found = near_copies.similar_documents(docs(spark, list(enumerate(texts)))).collect()
    assert [r["n_links"] for r in found] == [1] * 24


def test_shared_passages(spark):
    rng = random.Random(6)

    def words(n):
        return [f"w{rng.randint(0, 5000)}" for _ in range(n)]

    passage = words(70)
    changed = passage[:30] + ["other", "words"] + passage[31:]
    short = words(40)
    texts = {
        1: words(100) + passage + words(50), 2: changed + words(80), 3: words(300) + passage,
        4: words(200) + short, 5: short + words(200), 6: ["same"] * 5000, 7: ["same"] * 400 + words(9), 8: words(60), 9: [],
    }
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(10, None), (None, " ".join(passage))]
    found = {(r["doc_id"], r["first_doc_id"]): r for r in passages.shared_passages(docs(spark, rows)).collect()}
    assert set(found) == {(2, 1), (3, 1), (7, 6)}
    assert tuple(found[3, 1])[1:3] == (300, 370) and found[3, 1]["first_start"] == 100
    assert (found[2, 1]["start"], found[2, 1]["end"], found[2, 1]["equal_words"]) == (0, 71, 69)
    assert passages.shared_passages(docs(spark, [])).count() == 0


def made_up_words(rng, n):
    return [f"w{rng.randint(0, 50_000)}" for _ in range(n)]


def test_passages_around_different_text():
    rng = random.Random(9)
    for between in (60, 100, 400):
        header, footer = made_up_words(rng, 80), made_up_words(rng, 80)
        one, two = (" ".join(header + made_up_words(rng, between) + footer) for _ in range(2))
        last = 80 + between
        assert sorted(passages.common_passages(one, two)) == [(0, 80, 0, 80, 80), (last, last + 80, last, last + 80, 80)]


def test_every_occurrence_of_a_passage():
    rng = random.Random(10)
    passage = made_up_words(rng, 70)
    first = made_up_words(rng, 30) + passage + made_up_words(rng, 90)
    text = passage + made_up_words(rng, 200) + passage + passage[:20] + made_up_words(rng, 9) + passage
    found = passages.common_passages(" ".join(text), " ".join(first))
    assert [f[:4] for f in found] == [(0, 70, 30, 100), (270, 340, 30, 100), (369, 439, 30, 100)]
    phrase = passages.common_passages("the same words " * 300, "the same words " * 100)
    assert phrase[0][0] == 0 and sum(end - start for start, end, *_ in phrase) > 900 - passages.MIN_WORDS


def test_passages_with_changed_words(spark):
    rng = random.Random(11)
    for changes in (6, 9, 11):  # of 60 words
        texts = []
        for _ in range(100):
            passage = made_up_words(rng, 60)
            changed = list(passage)
            for i in rng.sample(range(1, 59), changes):
                changed[i] = "other"
            texts += [made_up_words(rng, 40) + own + made_up_words(rng, 40) for own in (passage, changed)]
        rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
        found = {(r["doc_id"], r["first_doc_id"]) for r in passages.shared_passages(docs(spark, rows)).collect()}
        assert found <= {(i + 1, i) for i in range(0, 200, 2)} and len(found) >= 98


def test_passages_of_which_an_earlier_text_holds_most(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(20):
        passage = made_up_words(rng, 50)
        texts += [made_up_words(rng, 60) + own + made_up_words(rng, 60) for own in (passage[:49], passage, passage)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = sorted(tuple(r) for r in passages.shared_passages(docs(spark, rows)).collect())
    assert found == [(i + 2, 60, 110, i + 1, 60, 110, 50) for i in range(0, 60, 3)]


def test_equal_words_is_the_longest_common_subsequence():
    rng = random.Random(7)
    for _ in range(200):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert passages.equal_words(np.array(a), np.array(b)) == best[-1][-1]


def test_secrets_on_held_out_findings(spark):
    # Made-up credentials and harmless values that look like them.
    rng = random.Random(8)

    def value():
        return "".join(rng.choices("0123456789abcdef", k=40))

    rows = []
    for i in range(400):
        rows += [(2 * i, f'the {rng.choice(["token = ", "api_key: ", "password="])}"{value()}" is', "src", True),
                 (2 * i + 1, f'of {rng.choice(["commit ", "checksum ", "see notes/" + "plainwords" * 2 + " "])}{value()} and', "src", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, path string, secret boolean")
    model = secrets.train(table.where("doc_id < 600"))
    rest = table.where("doc_id >= 600")
    found = {r["doc_id"] for r in secrets.find_secrets(rest, model).collect()}
    truth = {r["doc_id"] for r in rest.where("secret").collect()}
    assert len(found ^ truth) <= 0.05 * rest.count()
    odd = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, "x" * 100_000, None)], "doc_id long, text string, path string")
    assert secrets.find_secrets(odd, model).where("doc_id < 3").count() == 0


def test_secrets_without_findings_or_documents(spark):
    table = spark.createDataFrame([(1, 'token = "0123456789abcdef0123"', "src", True)], "doc_id long, text string, path string, secret boolean")
    nothing = secrets.train(table.limit(0))
    assert secrets.find_secrets(table, nothing).count() == 0
    assert secrets.find_secrets(table.limit(0), nothing).columns == ["doc_id", "word", "candidate", "score"]


def test_short_secrets(spark):
    # Made-up passwords and keys, and plain values in the same places.
    rng = random.Random(13)
    signs = "abcdefghjkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789!$%"
    rows, values = [], {}
    for i in range(0, 600, 2):
        values[i] = "".join(rng.choices(signs, k=rng.choice([8, 11, 16, 19])))
        name = rng.choice(["password=", "api_key: ", 'token = "', "the password is "])
        plain = "".join(rng.choices(["land", "haus", "wind", "berg"], k=rng.choice([2, 3, 4])))
        rows += [(i, f'we {name}{values[i]}{name[-1] if name[-1] == chr(34) else ""} here', "src", True),
                 (i + 1, f'we {rng.choice(["title=", "name: ", "the key "])}{plain} here', "src", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, path string, secret boolean")
    model = secrets.train(table.where("doc_id < 400"))
    found = {r["doc_id"]: r["candidate"] for r in secrets.find_secrets(table.where("doc_id >= 400"), model).collect()}
    right = [i for i in range(400, 600, 2) if found.get(i) == values[i]]
    assert len(right) >= 95 and sum(i % 2 for i in found) <= 5
