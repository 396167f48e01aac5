"""Operators on single texts: repetition, languages, personal data, BPE, chat."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from conftest import data_dir
from tokenizers import Tokenizer

from stockaudit.llm import bpe, chat, language, pii, repetition

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
LONG = "word" * 50_000
ODD_TEXTS = [None, "", " \n\t", "a", "12 @ .", LONG, "same line\n" * 40]


def docs(spark, texts, lang="en"):
    """Documents with a further column whose name operators use themselves."""
    return spark.createDataFrame([(i, t, lang, None, "x") for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repetition_counts_equal_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice("abc#") * rng.randint(1, 2) for _ in range(rng.randint(0, 40))]
        text = "".join(w + rng.choice([" ", " ", "\n"]) for w in words)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert repetition.text_stats(text)[:5] == (
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(inside)
        )


def test_repetition_verdicts(spark):
    varied = " ".join(f"w{i}" for i in range(80))
    found = by_id(repetition.quality_report(docs(spark, [*ODD_TEXTS, varied, varied + "\n" + varied])))
    assert [found[i]["kept"] for i in range(len(found))] == [False] * 7 + [True, False]
    assert repetition.keep_varied(docs(spark, [None, varied])).columns == SCHEMA.replace(",", "").split()[::2]
    assert repetition.quality_report(docs(spark, [])).count() == 0


def test_repetition_beyond_the_base_rule(spark):
    """Texts that repeat a passage but keep more than half of their words new."""
    rng = random.Random(4)
    new = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(20):
        passage = rng.sample(new, 15)
        texts.append(" ".join([*rng.sample(new, 40), *passage, *rng.sample(new, 30), *passage, *rng.sample(new, 5)]))
    found = repetition.quality_report(docs(spark, texts)).collect()
    assert all(not r["base_failed"] and not r["kept"] for r in found)


def test_few_good_texts_are_rejected(spark):
    read = spark.read.parquet
    labels = read(data_dir("sf0.1") + "/labels.parquet").where("quality = 1").select("doc_id")
    report = repetition.quality_report(read(data_dir("sf0.1") + "/documents.parquet").join(labels, "doc_id"))
    passed = report.where("NOT base_failed")
    assert passed.where("NOT kept").count() < 0.01 * passed.count()
    junk = docs(spark, [" ".join(f"w{i} {'#$%' * 2}" for i in range(80))])
    assert repetition.keep_varied(junk).count() == 0


def test_languages_on_held_out_texts(spark):
    table = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    truth = {r["doc_id"]: r["lang"] for r in table.select("doc_id", "lang").collect()}
    held_out = [r for r in language.held_out_report(table).collect() if r["held_out"]]
    assert len(held_out) > 200
    assert np.mean([truth[r["doc_id"]] == r["lang_pred"] for r in held_out]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in held_out)


def test_code_lengths_equal_a_plain_computation():
    texts = {"x": ["abcab", "abd"], "y": ["cccc", "ab"]}
    counts = []
    for own in texts.values():
        data = [b"\0\0\0" + t.encode() for t in own]
        grams = [int.from_bytes(d[i - 3 : i + 1]) for d in data for i in range(3, len(d))]
        counts.append(tuple(map(np.array, np.unique(grams, return_counts=True))))
    model = language.LanguageModel(list(texts), counts)

    def chance(own, context, byte):
        followers = [d[i] for t in own for d in [b"\0\0\0" + t.encode()] for i in range(3, len(d))
                     if d[i - len(context) : i] == context]
        shorter = chance(own, context[1:], byte) if context else 1 / 256
        distinct = len(set(followers))
        if byte in followers:
            return followers.count(byte) / (len(followers) + distinct)
        return shorter * (distinct / (len(followers) + distinct) if followers else 1)

    for text in ("abcabd", "ccab", "dcba"):
        data = b"\0\0\0" + text.encode()
        want = [-sum(np.log2(chance(own, data[i - 3 : i], data[i])) for i in range(3, len(data))) for own in texts.values()]
        assert np.allclose(model.code_lengths([text.encode()])[0], want, atol=1e-4)


def test_language_of_odd_texts(spark):
    learned = language.train(docs(spark, ["the cat sat on the mat"] * 5))
    found = by_id(language.identify(docs(spark, ODD_TEXTS), learned))
    assert [found[i]["lang_pred"] for i in range(7)] == ["und"] * 3 + ["en", "und", "en", "en"]
    nothing = language.train(docs(spark, []))
    assert by_id(language.identify(docs(spark, ["a"]), nothing))[0]["lang_pred"] == "und"


def test_language_with_long_texts_only(spark):
    long = docs(spark, ["die katze sitzt auf der matte " * 1000], "de")
    learned = language.train(long.union(docs(spark, ["the cat sat on the mat"] * 5)))
    assert learned.languages == ["de", "en"]
    assert [found[0] for found in learned.predict(["die katze", "the cat"])] == ["de", "en"]


# Made-up personal data.
PRIVATE = "mail a.b@mail.example.com now. Call +1 (555) 555-0123 or 4111 1111 1111 1111 at 10.0.0.1 é 999.1.1.1"


def test_patterns():
    found = [(pii.KINDS[s.kind], PRIVATE[s.start : s.end]) for s in pii.pattern_spans(PRIVATE)]
    assert found == [
        ("email", "a.b@mail.example.com"), ("phone", "+1 (555) 555-0123"),
        ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1"),
    ]
    assert pii.pattern_spans("@" * 50_000 + "a" * 50_000 + "@b") == []


def test_repeated_number_takes_the_label_of_its_full_form(spark):
    learned = pii.train(spark.read.parquet(data_dir("sf0.1") + "/documents.parquet"))
    text = "Call +1 (555) 555-0123 today. " + "word " * 200 + "Or 555-0123 later, room 12."
    whole = pii.all_spans([text], learned)[1][0]
    assert [text[s.start : s.end] for s in whole if s.kind == 3][0] == "+1 (555) 555-0123"
    assert [text[s.start : s.end] for s in whole if s.kind == 3][1:] == ["555-0123"]
    assert "12" not in [text[s.start : s.end] for s in whole]
    redacted = by_id(pii.redact(docs(spark, [PRIVATE, None, ""]), learned))
    assert redacted[0]["text"].startswith("mail [email] now. Call [phone] or [card] at [ip]")
    assert redacted[1]["text"] is None and redacted[2]["text"] == ""
    assert pii.find_personal_data(docs(spark, ODD_TEXTS), learned).where("spans = ''").count() == 7


def test_partial_mentions_are_found_and_little_else(spark):
    """Made-up numbers, written in full once and in part later, among plain numbers."""
    learned = pii.train(spark.read.parquet(data_dir("sf0.1") + "/documents.parquet"))
    rng, texts, truth = random.Random(3), [], []
    for i in range(200):
        a, b, c = rng.randint(200, 999), rng.randint(200, 999), f"{rng.randint(0, 9999):04d}"
        full = rng.choice([f"+1 {a} {b} {c}", f"+1 ({a}) {b}-{c}", f"+1-{a}-{b}-{c}"])
        part = f"{b}-{c}"
        noise = [f"room {i}", f"in {rng.randint(1900, 2030)}", f"order {rng.randint(10**7, 10**9)}", f"at {b}-{i}", "v1.2.3"]
        rng.shuffle(noise)
        texts.append(f"Please call {full} soon, {noise[0]} or {noise[1]} {noise[2]}. Again {part} is it, {noise[3]} {noise[4]}.")
        truth.append(part)
    base, whole = pii.all_spans(texts, learned)
    added = [[t[s.start : s.end] for s in w if s not in b] for t, b, w in zip(texts, base, whole, strict=True)]
    right = sum(part in found for part, found in zip(truth, added, strict=True))
    assert right >= 0.9 * len(texts) and right >= 0.95 * sum(map(len, added))


def test_all_mentions_in_a_long_text_take_the_label():
    # A made-up number, in full only in the middle.
    text = "or 555-0123 then " * 60 + "call +1 (555) 555-0123 now " + "or 555-0123 then " * 60
    field = pii.Field(np.zeros((pii.N_FEATURES, pii.LABELS)), np.zeros((pii.LABELS, pii.LABELS)), 4 * np.eye(pii.LABELS))
    whole = pii.all_spans([text], field)[1][0]
    assert len(whole) == 121 and {pii.KINDS[s.kind] for s in whole} == {"phone"}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def test_bpe_equals_the_tokenizers_library(library):
    own, rng = bpe.codec(bpe.vocabulary_path()), random.Random(2)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "ß", "😀", "aaaa", "<|endoftext|>", "'s", "12", "_", "=", "ab", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [part * 700 for part in parts] + [rng.choice("abcdefgh") + "xy" * 4000]
    for text in texts:
        ids = own.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(own.decode(ids)) == library.decode(ids, skip_special_tokens=False)


def test_bpe_streams_with_bounded_state():
    own = bpe.codec(bpe.vocabulary_path())
    stream = own.stream(b"ab" * 64 for _ in range(10_000_000))
    assert len([next(stream) for _ in range(1000)]) == 1000


def test_bpe_documents(spark):
    texts = [*ODD_TEXTS, "<|endoftext|>é"]
    encoded = bpe.encode_documents(docs(spark, texts))
    assert encoded.where("lossless").count() == len(texts)
    back = by_id(bpe.decode_documents(encoded.select("doc_id", "ids")))
    assert [back[i]["text"] for i in range(len(texts))] == [t or "" for t in texts]


def test_bpe_of_no_and_repeated_rows(spark):
    assert bpe.encode_documents(docs(spark, [])).count() == 0
    table = docs(spark, ["the same text"])
    first, second = bpe.encode_documents(table.union(table), keep=("n_words",)).collect()
    assert first == second and first["n_words"] == "x"


def test_chat_round_trip(spark):
    # Made-up turns that quote control strings, their escapes and a role with a line break.
    rows = [
        (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (1, 0, "user", "<\\|im_sep|> <|endoftext|> é"),
        (1, 2, None, None), (1, 3, "assistant", "b"), (2, None, "a\nb", "<|"), (None, 0, "user", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_turns(turns)).collect()}
    text = "user\n<\\|im_sep|> <|endoftext|> é\nassistant\n<|im_end|><|im_start|>assistant ok\n\n\nassistant\nb\n"
    trained = "<|im_end|><|im_start|>assistant okb"
    assert found[1]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (4, len(trained))
    assert found[1]["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    assert found[2]["turns_sha256"] == hashlib.sha256(b"a\nb\n<|\n").hexdigest() and found[None]["n_turns"] == 1
    for value in ("<|", "<\\|", "<\\\\||<|x|>"):
        assert "<|" not in chat.escape(value) and chat.unescape(chat.escape(value)) == value


def test_chat_of_odd_turns(spark):
    # Made-up turns: two share a number, one is very long.
    long = "word " * 50_000
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 1, "assistant", long), (2, 0, "user", "a"), (2, 0, "user", "a")]
    schema = "conv_id long, turn long, role string, text string, ids string, out string"
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], schema)
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_turns(turns)).collect()}
    first, second = sorted("ab", key=bpe.codec(bpe.vocabulary_path()).encode)
    text = f"user\n{first}\nuser\n{second}\nassistant\n{long}\n"
    assert found[1]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert found[1]["loss_chars"] == len(long) and (found[2]["n_turns"], found[2]["loss_chars"]) == (2, 0)
    assert chat.conversation_digests(chat.format_turns(turns.limit(0))).count() == 0
