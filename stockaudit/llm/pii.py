"""Personal data in texts: fixed patterns, completed by a skip-chain
conditional random field.

Patterns find e-mail and IP addresses, card numbers and phone numbers. They
miss the same datum where it is written in part, such as a phone number without
its country code. So every token that holds a digit or an ``@`` is a node of a
random field: neighbours in the text share a potential, and so do distant
tokens that are equal or end in the same digits. Loopy message passing carries
a label from where the pattern shows it to the other mentions; each of them is
also linked to the nearest one that a pattern marks, however far it is. All other tokens
are certain to be no personal data and need no node.

The weights come from the patterns' own findings on a bounded sample, by
pseudo-likelihood. The patterns label no partial mentions, so each sampled text
repeats the end of its phone and card numbers, labelled like the whole ones. Every
example is also learned without its own features, so that the potentials between
tokens carry weight.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # the last one: no personal data

# Bounds of the training sample: documents, and characters of a text that may
# enter it (longer texts are left out of training, not cut).
TRAINING_DOCS = 3_000
TRAINING_CHARS = 20_000
ROUNDS = 15
# Texts whose tokens are held in one graph; texts are not linked.
TEXTS_AT_ONCE = 200
# Numbers are alike when they end in as many equal digits.
SAME_DIGITS = 7
# A token is added to the patterns' findings from this probability.
SURE = 0.9

WORD = re.compile(r"[^\x20\x09-\x0D]+")
HINT = re.compile(r"[0-9@]")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# A token's features, each one a pattern that it holds or not.
FEATURES = [
    re.compile(p)
    for p in (
        r"", r"@", r"@.*\.", r"^\W*\+[0-9]", r"^\(", r"[0-9]-[0-9]", r"[A-Za-z]", r"[=\"':/]", r"[0-9]+\.[0-9]+\.[0-9]",
        r"^\D*(\d\D*){1,3}$", r"^\D*(\d\D*){4,6}$", r"^\D*(\d\D*){7,8}$", r"^\D*(\d\D*){9,11}$",
        r"^\D*(\d\D*){12,15}$", r"^\D*(\d\D*){16}$", r"^\D*(\d\D*){17,19}$", r"(\d\D*){20}",
    )
]


# One more feature: as many digits as a card number, but a wrong check digit.
N_FEATURES = len(FEATURES) + 1


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """E-mail addresses, found from their ``@`` so that long words cost no more
    than their length."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = LOCAL.match(text[free:at][::-1]).end()
        domain = DOMAIN.match(text, at + 1)
        if before and domain:
            yield Span(at - before, 0, domain.end())
        free = domain.end() if before and domain else at + 1
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and kind."""
    if not HINT.search(text):
        return []
    found = list(emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(Span(m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = re.sub(r"[\x20-]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


class Graph(NamedTuple):
    """Tokens of several texts with their links; texts are not linked."""

    owner: list[int]
    spans: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray
    near: np.ndarray
    alike: np.ndarray
    # From tokens without a mark to the nearest marked ones that are alike. Not for
    # training, where a token without a mark counts as no personal data.
    shown: np.ndarray


def nearest_marked(mentions: dict[str, list[int]], labels: list[int]) -> set[tuple[int, int]]:
    """Links of the tokens under each key to the nearest one that a pattern marks."""
    links = set()
    for nodes in mentions.values():
        marked = [n for n in nodes if labels[n] < len(KINDS)]
        for node in nodes if marked else ():
            if labels[node] == len(KINDS):
                k = bisect(marked, node)
                other = min(marked[max(0, k - 1) : k + 1], key=lambda m: abs(m - node))
                links.add((min(node, other), max(node, other)))
    return links


def last_digits(text: str) -> str:
    """What two mentions of a number have in common, empty for short ones."""
    digits = re.sub(r"[^0-9]", "", text)
    return digits[-SAME_DIGITS:] if len(digits) >= SAME_DIGITS else ""


def partly_repeated(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """``text`` with the ends of its phone and card numbers repeated after it, and the
    spans of both."""
    spans = list(spans)
    for span in [s for s in spans if KINDS[s.kind] in ("card", "phone")]:
        end = re.search(r"[0-9-]*$", text[span.start : span.end])[0].strip("-")
        end = end if last_digits(end) else last_digits(text[span.start : span.end])
        text += f" or {end}"
        spans.append(Span(len(text) - len(end), span.kind, len(text)))
    return text, spans


def token_graph(texts: list[str], found: list[list[Span]]) -> Graph:
    owner, spans, features, labels, near, alike, shown = [], [], [], [], [], [], []
    for number, text in enumerate(texts):
        if not HINT.search(text):
            continue
        mentions: defaultdict[str, list[int]] = defaultdict(list)
        marked, previous = iter(found[number]), -2
        span = next(marked, None)
        for order, word in enumerate(WORD.finditer(text)):
            token = word[0]
            if not HINT.search(token):
                continue
            node = len(owner)
            while span and span.end <= word.start():
                span = next(marked, None)
            owner.append(number)
            spans.append(word.span())
            labels.append(span.kind if span and span.start < word.end() else len(KINDS))
            digits = re.sub(r"[^0-9]", "", token)
            wrong = 12 <= len(digits) <= 19 and not passes_luhn(digits)
            features.append([*(bool(f.search(token)) for f in FEATURES), wrong])
            if previous == order - 1:
                near.append((node - 1, node))
            previous = order
            inside = text[span.start : span.end] if labels[-1] < len(KINDS) else ""
            keys = {token.strip(".,;:!?()[]#$%&*|<>\"'").lower(), last_digits(token), last_digits(inside)} - {""}
            alike += {(mentions[k][-1], node) for k in keys if k in mentions}
            for key in keys:
                mentions[key].append(node)
        shown += nearest_marked(mentions, labels)
    links = (near, alike, set(shown) - set(alike))
    pairs = [np.array(sorted(set(p)), dtype=np.int64).reshape(-1, 2) for p in links]
    shape = (len(owner), N_FEATURES)
    return Graph(owner, spans, np.array(features, dtype=float).reshape(shape), np.array(labels, dtype=np.int64), *pairs)


def neighbour_labels(graph: Graph, links: np.ndarray) -> np.ndarray:
    """How many linked tokens of each label a token has."""
    counts = np.zeros((len(graph.owner), LABELS))
    for a, b in (links.T, links.T[::-1]):
        np.add.at(counts, (a, graph.labels[b]), 1)
    return counts


class Field(NamedTuple):
    """Weights of features, and potentials of linked labels."""

    features: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def fit(examples: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Multinomial regression on a token's features and its neighbours' labels."""
    own = N_FEATURES
    hidden = examples.copy()
    hidden[:, 1:own] = 0
    inputs, targets = np.concatenate([examples, hidden]), np.eye(LABELS)[np.concatenate([labels, labels])]
    weights = np.zeros((inputs.shape[1], LABELS))
    slope = np.zeros_like(weights)
    for _ in range(steps if len(labels) else 0):
        logits = inputs @ weights
        chances = np.exp(logits - logits.max(1, keepdims=True))
        chances /= chances.sum(1, keepdims=True)
        slope = 0.9 * slope + inputs.T @ (targets - chances) / len(inputs) - decay * weights
        weights += rate * slope
    near, alike = weights[own : own + LABELS], weights[own + LABELS :]
    return Field(weights[:own], (near + near.T) / 2, (alike + alike.T) / 2)


def marginals(graph: Graph, field: Field) -> np.ndarray:
    """Label probabilities of every token, by loopy message passing. Tokens that
    a pattern marks are held at their label."""
    own = graph.features @ field.features
    marked = np.flatnonzero(graph.labels < len(KINDS))
    own[marked, graph.labels[marked]] += 20
    links = np.concatenate([graph.near, graph.alike, graph.shown])
    source, target = np.concatenate([links, links[:, ::-1]]).T
    potentials = np.repeat(np.stack([field.near, field.alike]), [len(graph.near), len(graph.alike) + len(graph.shown)], axis=0)
    potentials = np.concatenate([potentials, potentials])
    messages = np.zeros((len(source), LABELS))
    back = np.roll(np.arange(len(source)), len(links))
    for _ in range(ROUNDS if len(links) else 0):
        total = own.copy()
        np.add.at(total, target, messages)
        sent = (total[source] - messages[back])[:, :, None] + potentials
        most = sent.max(1, keepdims=True)
        new = np.log(np.exp(sent - most).sum(1)) + most[:, 0]
        new -= new.max(1, keepdims=True)
        if np.abs(new - messages).max() < 1e-3:
            break
        messages = (messages + new) / 2
    np.add.at(own, target, messages)
    chances = np.exp(own - own.max(1, keepdims=True))
    return chances / chances.sum(1, keepdims=True)


def all_spans(texts: list[str], field: Field) -> tuple[list[list[Span]], list[list[Span]]]:
    """Per text the patterns' spans, and those together with the field's."""
    base = [pattern_spans(t) for t in texts]
    whole = [list(b) for b in base]
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        part = texts[at : at + TEXTS_AT_ONCE]
        graph = token_graph(part, base[at : at + TEXTS_AT_ONCE])
        if not graph.owner:
            continue
        chances = marginals(graph, field)
        best = chances.argmax(1)
        added = (graph.labels == len(KINDS)) & (best < len(KINDS)) & (chances.max(1) >= SURE)
        for node in np.flatnonzero(added):
            owner, (start, end) = graph.owner[node], graph.spans[node]
            core = re.search(r"[\w+].*\w|\w", part[owner][start:end])
            if core:
                whole[at + owner].append(Span(start + core.start(), int(best[node]), start + core.end()))
    return base, [sorted(w) for w in whole]


def train(docs: DataFrame, rows: int = TRAINING_DOCS) -> Field:
    """Learn the field from about ``rows`` texts of ``docs`` that hold a digit or
    an ``@``, chosen by a hash of the text."""

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, spans = zip(*(partly_repeated(t, pattern_spans(t)) for t in batch["text"]), strict=True)
            graph = token_graph(texts, spans)
            links = [neighbour_labels(graph, links) for links in (graph.near, graph.alike)]
            yield pd.DataFrame({"inputs": list(np.hstack([graph.features, *links])), "label": graph.labels})

    hinted = docs.select("text").filter(F.col("text").rlike("[0-9@]") & (F.length("text") <= TRAINING_CHARS))
    share = rows / max(1, hinted.count())
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = hinted.filter(place < share).mapInPandas(examples, "inputs array<double>, label int").toPandas()
    width = N_FEATURES + 2 * LABELS
    return fit(np.array(sample["inputs"].tolist()).reshape(-1, width), sample["label"].to_numpy(np.int64))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the patterns' findings per kind, their
    digest, and all spans as ``kind:start:end`` in code points, end exclusive.
    Null and empty texts have none."""
    counts = [f"n_{k}" for k in KINDS]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string")
    def found(text: pd.Series) -> pd.DataFrame:
        rows = []
        for base, whole in zip(*all_spans([t or "" for t in text], field), strict=True):
            kinds = [s.kind for s in base]
            digest = hashlib.sha256(written(base).encode()).hexdigest()
            rows.append((*map(kinds.count, range(len(KINDS))), digest, written(whole)))
        return pd.DataFrame(rows, columns=[*counts, "base_sha256", "spans"])

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def redact(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets;
    overlapping spans become one. All other columns stay, null texts too."""

    @F.pandas_udf("string")
    def redacted(text: pd.Series) -> pd.Series:
        result = []
        for t, spans in zip(text, all_spans([t or "" for t in text], field)[1], strict=True):
            parts, free = [], 0
            for span in spans:
                if span.start >= free:
                    parts += [t[free : span.start], f"[{KINDS[span.kind]}]"]
                free = max(free, span.end)
            result.append("".join([*parts, t[free:]]) if spans else t)
        return pd.Series(result, dtype=object)

    return docs.withColumn("text", redacted("text"))
