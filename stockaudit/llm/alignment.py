"""Alignment of two tokenizers' tokens, by composing fragments of texts.

Both tokenizers cover the same bytes. Where tokens of both end at the same byte, the
text is cut; what lies between two cuts is a group. A range of bytes knows only
its inner groups for sure, so it gives a fragment: the open tokens up to its first
cut, the closed groups, and the open tokens after its last cut. Joining two
neighbours closes the group between them, and it doesn't matter which neighbours are
joined first. So the ranges of a very long text are worked on in different tasks and
joined in a tree. A text of a single range is finished where it is read.

Tokens are linked where their bytes overlap. How many documents link two ids is
counted over the whole corpus and tells which links are the usual ones.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions.joins import stored
from stockaudit.llm.bpe import PIECES, VOCABULARY, Codec

PIECE_MODEL = "piece_bpe_32k.model"
# Bytes of text in a range, and neighbouring fragments that one step joins.
RANGE = 1 << 17
FAN = 8
# Texts that are tokenized at once, and tokens after which their rows are passed on.
TEXTS_AT_ONCE = 32
TOKENS_AT_ONCE = 500_000
# Counted pairs of ids that are sent to all tasks; more of them are shuffled.
BROADCAST_PAIRS = 1_000_000

TEXT = "doc_id long, number long"
RESULT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
TOKENS = "place int, a array<int>, b array<int>, a_from long, b_from long"
FRAGMENT = (
    "place int, cut boolean, a_before array<int>, b_before array<int>, groups string, n_groups long, "
    "pairs array<long>, times array<long>, a_after array<int>, b_after array<int>, n_a long, n_b long"
)
NOTHING = (0, 0, 0, 0, "", [], [])


class Groups(NamedTuple):
    """Closed groups as text, with each linked pair of ids and its number of links."""

    text: str
    n: int
    pairs: np.ndarray
    times: np.ndarray


class Fragment(NamedTuple):
    """What a range of a text knows. Without a cut all its tokens are ``before``."""

    cut: bool
    before: tuple[np.ndarray, np.ndarray]
    groups: Groups
    after: tuple[np.ndarray, np.ndarray]


NO_TOKENS = (np.empty(0, np.int32), np.empty(0, np.int32))
NO_GROUPS = Groups("", 0, np.empty(0, np.int64), np.empty(0, np.int64))


def _added(x: Groups, y: Groups) -> Groups:
    if not x.n or not y.n:
        return x if x.n else y
    pairs, place = np.unique(np.append(x.pairs, y.pairs), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, place, np.append(x.times, y.times))
    return Groups(f"{x.text};{y.text}", x.n + y.n, pairs, times)


class Aligner:
    """Two tokenizers, and the alignment of their tokens."""

    def __init__(self, bytes_path: str, pieces_path: str):
        codec = Codec(bytes_path)
        ranks = {b: i for b, i in codec.ids.items() if i not in codec.special.values()}
        merged = [ranks[a + b] for a, b in codec.ranks]
        if merged != sorted(merged):
            raise ValueError(f"the ids of {bytes_path} do not follow its merges")
        self.a = tiktoken.Encoding("aligned", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a_bytes = [codec.bytes.get(i, b"") for i in range(codec.size)]
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        self.most = max(len(self.a_bytes), len(self.b_bytes))
        # Each id as text with what may follow it.
        self.names = [f"{i}{after}" for after in ",|;" for i in range(self.most)]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizers' ids of each text, none if they don't restore its bytes."""
        for text, pieces in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            spaced = f" {text}"
            ids = self.a.encode_ordinary(spaced)
            whole = spaced.encode()
            if not text or any(
                b"".join(map(names.__getitem__, found)) != whole
                for names, found in ((self.a_bytes, ids), (self.b_bytes, pieces))
            ):
                yield NO_TOKENS
            else:
                yield np.array(ids, np.int32), np.array(pieces, np.int32)

    def ends(self, a: np.ndarray, b: np.ndarray, a_from: int = 0, b_from: int = 0) -> tuple[np.ndarray, np.ndarray]:
        return np.cumsum(self.a_sizes[a]) + a_from, np.cumsum(self.b_sizes[b]) + b_from

    def closed(self, a: np.ndarray, b: np.ndarray) -> Groups:
        """The groups of tokens that cover the same bytes from first to last."""
        if not len(a):
            return NO_GROUPS
        a_ends, b_ends = self.ends(a, b)
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        # Each stretch between two ends, of whichever tokenizer, is one link.
        edges = np.union1d(a_ends, b_ends)
        linked = a[np.searchsorted(a_ends, edges)].astype(np.int64) << 32 | b[np.searchsorted(b_ends, edges)]
        pairs, times = np.unique(linked, return_counts=True)
        # In the text, a group's tokens of the first kind precede those of the second.
        a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")
        ids, part = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.int64)
        ids[a_place], ids[b_place] = a, b
        part[a_place], part[b_place] = 2 * a_group, 2 * b_group + 1
        ids[:-1] += self.most * np.where(part[1:] == part[:-1], 0, 1 + part[:-1] % 2)
        return Groups("".join(map(self.names.__getitem__, ids.tolist()))[:-1], len(cuts), pairs, times)

    def fragment(self, a: np.ndarray, b: np.ndarray, a_from: int, b_from: int) -> Fragment:
        """The fragment of the tokens that end in a range; the first ones start at the
        bytes ``a_from`` and ``b_from``."""
        a_ends, b_ends = self.ends(a, b, a_from, b_from)
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        if not len(cuts):
            return Fragment(False, (a, b), NO_GROUPS, NO_TOKENS)
        (a_first, a_last), (b_first, b_last) = (np.searchsorted(e, cuts[[0, -1]], side="right") for e in (a_ends, b_ends))
        inner = self.closed(a[a_first:a_last], b[b_first:b_last])
        return Fragment(True, (a[:a_first], b[:b_first]), inner, (a[a_last:], b[b_last:]))

    def joined(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        between = tuple(np.append(p, q) for p, q in zip(x.after if x.cut else x.before, y.before, strict=True))
        if not x.cut:
            return y._replace(before=between)
        if not y.cut:
            return x._replace(after=between)
        return Fragment(True, x.before, _added(_added(x.groups, self.closed(*between)), y.groups), y.after)

    def result(self, whole: Fragment, n_a: int, n_b: int) -> tuple:
        """The columns of ``RESULT`` for the fragment of a whole text. A text starts
        and ends with a cut, so its first group is closed now."""
        groups = _added(self.closed(*whole.before), whole.groups)
        digest = hashlib.sha256(groups.text.encode()).hexdigest()
        return n_a, n_b, groups.n, int(groups.times.sum()), digest, groups.pairs, groups.times


@functools.cache
def _aligner(bytes_path: str, pieces_path: str) -> Aligner:
    return Aligner(bytes_path, pieces_path)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _read(folder: str):
    """Tokenize texts. One of a single range gives its result, a longer one a row of
    tokens for each range."""
    columns = _names(f"{TEXT}, {RESULT}, {TOKENS}")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(os.path.join(folder, VOCABULARY), os.path.join(folder, PIECE_MODEL))
        number, rows, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE]
                texts = [t or "" for t in part["text"]]
                for doc_id, (a, b) in zip(part["doc_id"], aligner.tokens(texts), strict=True):
                    number += 1
                    text = (None if pd.isna(doc_id) else int(doc_id), number)
                    a_ends, b_ends = aligner.ends(a, b)
                    held += len(a) + len(b)
                    if not len(a):
                        rows.append((*text, *NOTHING, None, None, None, None, None))
                    elif a_ends[-1] <= RANGE:
                        whole = Fragment(False, (a, b), NO_GROUPS, NO_TOKENS)
                        rows.append((*text, *aligner.result(whole, len(a), len(b)), None, None, None, None, None))
                    else:
                        bounds = np.arange(RANGE, a_ends[-1], RANGE)
                        a_cuts, b_cuts = np.searchsorted(a_ends, bounds, side="right"), np.searchsorted(b_ends, bounds, side="right")
                        starts = [np.append(0, np.append(0, e)[c]) for e, c in ((a_ends, a_cuts), (b_ends, b_cuts))]
                        parts = zip(np.split(a, a_cuts), np.split(b, b_cuts), *starts, strict=True)
                        rows += [(*text, *[None] * 7, place, *tokens) for place, tokens in enumerate(parts)]
                    if held >= TOKENS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)

    return read


def _cut(folder: str):
    """Turn the tokens of ranges into fragments."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(os.path.join(folder, VOCABULARY), os.path.join(folder, PIECE_MODEL))
        for batch in batches:
            for r in batch.itertuples():
                found = aligner.fragment(r.a, r.b, r.a_from, r.b_from)
                yield _row(r.doc_id, r.number, r.place, found, len(r.a), len(r.b))

    return cut


def _row(doc_id: int, number: int, place: int, f: Fragment, n_a: int, n_b: int) -> pd.DataFrame:
    row = (doc_id, number, place, f.cut, *f.before, *f.groups, *f.after, n_a, n_b)
    return pd.DataFrame([row], columns=_names(f"{TEXT}, {FRAGMENT}"))


def _joined(folder: str):
    """Join up to ``FAN`` neighbouring fragments of a text."""

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        aligner = _aligner(os.path.join(folder, VOCABULARY), os.path.join(folder, PIECE_MODEL))
        group = group.sort_values("place")
        whole = functools.reduce(aligner.joined, map(_fragment, group.itertuples()))
        first = group.iloc[0]
        return _row(first["doc_id"], first["number"], first["place"] // FAN, whole, group["n_a"].sum(), group["n_b"].sum())

    return joined


def _fragment(r) -> Fragment:
    groups = Groups(r.groups, r.n_groups, r.pairs, r.times)
    return Fragment(r.cut, (r.a_before, r.b_before), groups, (r.a_after, r.b_after))


def _finished(folder: str):
    def finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(os.path.join(folder, VOCABULARY), os.path.join(folder, PIECE_MODEL))
        for batch in batches:
            rows = [(r.doc_id, r.number, *aligner.result(_fragment(r), r.n_a, r.n_b)) for r in batch.itertuples()]
            yield pd.DataFrame(rows, columns=_names(f"{TEXT}, {RESULT}"))

    return finished


def aligned(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a piece model (B) in every row of
    ``docs`` (``doc_id``, ``text``). ``tokenizers`` is the folder of both vocabulary
    files on every node, by default that in ``TOKENIZER_DIR``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` overlapping
    tokens. A link's count is the number of rows that link its two ids; ``count_sum``
    adds it up over all links, and ``n_best`` counts the links that no other pair with
    the same A id beats. ``groups_sha256`` is the digest of all groups as text, such as
    ``5,7|9;3|4,4``: the ids of A, then those of B.

    Texts that are null or empty, or that either tokenizer doesn't restore, have no
    tokens: their numbers are 0 and the digest is ``''``. Every row has a result of its
    own, with or without a ``doc_id``, also when texts or ids repeat."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    read = stored(docs.select("doc_id", "text").mapInPandas(_read(folder), f"{TEXT}, {RESULT}, {TOKENS}"))
    results = read.filter("place IS NULL").select(*_names(f"{TEXT}, {RESULT}"))
    ranges = read.filter("place IS NOT NULL").select(*_names(f"{TEXT}, {TOKENS}"))
    last = ranges.agg(F.max("place")).first()[0]
    if last is not None:
        parts = ranges.repartition("number", "place").mapInPandas(_cut(folder), f"{TEXT}, {FRAGMENT}")
        while last:
            parts = parts.groupBy("number", F.expr(f"place div {FAN}")).applyInPandas(_joined(folder), f"{TEXT}, {FRAGMENT}")
            last //= FAN
        results = results.unionByName(stored(parts.mapInPandas(_finished(folder), f"{TEXT}, {RESULT}")))

    links = results.select("number", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("number", "link.*")
    counts = stored(links.groupBy("pairs").agg(F.count("*").alias("count")))
    same_a = Window.partitionBy(F.shiftright("pairs", 32))
    judged = counts.withColumn("best", F.col("count") == F.max("count").over(same_a))
    if counts.count() <= BROADCAST_PAIRS:
        judged = F.broadcast(judged)
    sums = links.join(judged, "pairs").groupBy("number").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return results.join(sums, "number", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256",
    )
