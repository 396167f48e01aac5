"""Alignment of two tokenizers' tokens, against a version that compares every two
tokens of a text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockaudit.llm import alignment
from stockaudit.llm.bpe import Codec


def spans(tokens):
    end, found = 0, []
    for token, data in tokens:
        found.append((token, end, end + len(data)))
        end += len(data)
    return found


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    bytewise = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bytewise.encode_special_tokens = True
    codec = Codec(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    rows = []
    for text in texts:
        a = [(i, codec.bytes[i]) for i in bytewise.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in pieces.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(d for _, d in a) != whole or b"".join(d for _, d in b) != whole:
            rows.append((0, 0, [], []))
            continue
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
            for low, high in zip([0, *cuts], cuts, strict=False)
        ]
        rows.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in rows for pair in set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(n, best.get(i, 0))
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "")
        for n_a, n_b, groups, links in rows
    ]


def found(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, number int, pairs string")
    rows = alignment.aligned(docs, **options).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return [tuple(r[n] for n in names) for r in rows]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = "the quick naïve Übermaß 日本語 emoji🙂🙂 <|endoftext|> </s> don't 1234567 ... re-mark \t \n\n zzzzqqq ciónñ x ؟ á".split(" ")
    made = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    odd = [None, "", " ", "  a  b ", "▁", "a▁b", "\x00", "<0x41>", "é" * 300, "\n", "same", "same", "🙂" * 200]
    return made + odd + [" ".join(rng.choices(words, k=900)), "abc" * 700]


def test_alignment_equals_brute_force(spark, texts):
    assert found(spark, texts) == expected(texts)


@pytest.mark.parametrize("size,fan", [(40, 2), (3, 5)])
def test_ranges_are_joined(spark, monkeypatch, texts, size, fan):
    """With small ranges most texts are cut, even within tokens and groups."""
    monkeypatch.setattr(alignment, "RANGE", size)
    monkeypatch.setattr(alignment, "FAN", fan)
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert found(spark, texts) == expected(texts)


def test_joining_order_does_not_matter():
    folder = os.environ["TOKENIZER_DIR"]
    aligner = alignment.Aligner(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    a, b = next(aligner.tokens(["some naïve words ciónñ and 日本語 " * 5]))
    a_ends, b_ends = aligner.ends(a, b)
    parts = []
    for low in range(0, int(a_ends[-1]), 20):
        (a_in, b_in) = ((low < e) & (e <= low + 20) for e in (a_ends, b_ends))
        starts = [int(max((x for x in e if x <= low), default=0)) for e in (a_ends, b_ends)]
        parts.append(aligner.fragment(a[a_in], b[b_in], *starts))

    def value(f):
        return f.cut, f.groups.text, f.groups.times.tolist(), *(t.tolist() for t in (*f.before, *f.after))

    for x, y, z in zip(parts, parts[1:], parts[2:], strict=False):
        assert value(aligner.joined(aligner.joined(x, y), z)) == value(aligner.joined(x, aligner.joined(y, z)))


def test_alignment_of_an_empty_table(spark):
    assert found(spark, []) == []
