"""Byte-level BPE encoding and decoding as streaming transducers.

Encoding reads a piece of text byte by byte and keeps, for every prefix, the
last token of that prefix's encoding; the encoding of the prefix before it is
the rest. No token is longer than the longest entry of the merge list, so all
that comes later hangs on one of the last ``lookahead`` prefixes. Tokens on
which these prefixes agree are final and are emitted, and the state before them
is dropped.

Decoding maps each id to its bytes and runs an incremental UTF-8 state machine
over them; invalid bytes become U+FFFD.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pieces and token pairs remembered by a worker; both are forgotten when full.
REMEMBERED = 500_000
# Texts whose ids a worker holds before it hands them on.
TEXTS_AT_ONCE = 256
# Bytes of a long piece that are read at once.
CHUNK = 256
# A rank after all merges.
NEVER = 1 << 30


def _byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        letters = _byte_letters()
        as_bytes = {t: bytes(letters[c] for c in t) for t in stored["model"]["vocab"]}
        self.ids = {as_bytes[t]: i for t, i in stored["model"]["vocab"].items()}
        self.bytes = {i: b for b, i in self.ids.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self.ranks = {(as_bytes[a], as_bytes[b]): n for n, (a, b) in enumerate(pairs)}
        self.made: dict[bytes, tuple[int, bytes, bytes]] = {}
        for (a, b), n in self.ranks.items():
            self.made.setdefault(a + b, (n, a, b))
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.size = max(self.bytes) + 1
        names = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.lookahead = max(map(len, self.ids))
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._pairs: dict[tuple[bytes, bytes], bool] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one end of ``token`` while it is merged, each
        with the rank of the merge that ends it: the token itself, its part on
        that side, and so on down to a byte."""
        found, ended = [(token, NEVER)], self.made.get(token)
        while ended is not None:
            token = ended[1 + side]
            found.append((token, ended[0]))
            ended = self.made.get(token)
        return found

    def _stands(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of two adjacent tokens gives these two: no
        merge across the boundary comes before those on either side of it. Equal
        ranks are merged from the left."""
        first = self._edge(right, 0)
        stands = not any(
            (rank := self.ranks.get((a, b), NEVER)) < ends_a and rank <= ends_b
            for a, ends_a in self._edge(left, 1)
            for b, ends_b in first
        )
        if len(self._pairs) >= REMEMBERED:
            self._pairs.clear()
        self._pairs[left, right] = stands
        return stands

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """The token ids of one piece of text, given in any portions."""
        seen, last = b"", [b""]  # since the latest final token; last token of each prefix
        ids, pairs, stands, lookahead = self.ids, self._pairs, self._stands, self.lookahead
        for chunk in chunks:
            seen += chunk
            for end in range(len(last), len(seen) + 1):
                for start in range(max(0, end - lookahead), end):
                    token = seen[start:end]
                    if token in ids:
                        before = last[start]
                        if start and (fits := pairs.get((before, token))) is None:
                            fits = stands(before, token)
                        if not start or fits:
                            last.append(token)
                            break
            if len(seen) > 2 * lookahead and (agreed := self._agreed(last)):
                yield from self._path(last, agreed)
                seen = seen[agreed:]
                last = [b"", *last[agreed + 1 :]]
        yield from self._path(last, len(seen))

    def _agreed(self, last: list[bytes]) -> int:
        """The latest prefix through which the last ``lookahead`` ones all go."""
        live = set(range(len(last) - self.lookahead, len(last)))
        while len(live) > 1:
            latest = max(live)
            live.remove(latest)
            live.add(latest - len(last[latest]))
        return live.pop()

    def _path(self, last: list[bytes], end: int) -> list[int]:
        found = []
        while end > 0 and last[end]:
            found.append(self.ids[last[end]])
            end -= len(last[end])
        return found[::-1]

    def _piece(self, piece: str) -> tuple[int, ...]:
        known = self._pieces.get(piece)
        if known is None:
            data = piece.encode("utf-8", "replace")
            known = tuple(self.stream(data[at : at + CHUNK] for at in range(0, len(data), CHUNK)))
            if len(piece) <= 64:
                if len(self._pieces) >= REMEMBERED:
                    self._pieces.clear()
                self._pieces[piece] = known
        return known

    def forget(self) -> None:
        """Free the remembered pieces and pairs: a worker outlives its task, and the
        next one may need the memory for other work."""
        self._pieces.clear()
        self._pairs.clear()

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; a special token's string becomes its id."""
        found, at = [], 0
        for special in self.specials.finditer(text) if self.specials else ():
            found += chain.from_iterable(map(self._piece, PIECES.findall(text[at : special.start()])))
            found.append(self.special[special[0]])
            at = special.end()
        found += chain.from_iterable(map(self._piece, PIECES.findall(text[at:] if at else text)))
        return found

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of ``ids``, as soon as its bytes are complete."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        batch = bytearray()
        for token in map(self.bytes.__getitem__, ids):
            batch += token
            if len(batch) >= 1 << 16:
                yield machine.decode(batch)
                batch.clear()
        yield machine.decode(batch, final=True)


@functools.lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, loaded once per worker."""
    return Codec(path)


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(docs: DataFrame, path: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, the columns to ``keep``, ``ids``,
    and ``lossless``: whether decoding gives the text again. A null text has no ids,
    an empty table no rows, and repeated rows have equal results. ``path`` names the
    vocabulary file on every node."""
    path = vocabulary_path(path)

    @F.pandas_udf("ids array<int>, lossless boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(path)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = []
                for t in batch.iloc[at : at + TEXTS_AT_ONCE]:
                    ids = own.encode(t or "")
                    rows.append((np.array(ids, np.int32), "".join(own.decode(ids)) == (t or "")))
                yield pd.DataFrame(rows, columns=["ids", "lossless"])
        own.forget()

    return docs.select("doc_id", *keep, encoded("text").alias("encoded")).select("doc_id", *keep, "encoded.*")


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The inverse of ``encode_documents``: ``doc_id`` and ``text``."""
    path = vocabulary_path(path)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: None if i is None else "".join(codec(path).decode(map(int, i))))

    return encoded.select("doc_id", decoded("ids").alias("text"))


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per row of ``docs``: the number of tokens of its text, and SHA-256
    digests of the comma-joined ids and of the text decoded from them."""
    path = vocabulary_path(path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(text: pd.Series) -> pd.DataFrame:
        rows, own = [], codec(path)
        for t in text:
            ids, back = own.encode(t or ""), hashlib.sha256()
            for part in own.decode(ids):
                back.update(part.encode())
            listed = hashlib.sha256(",".join(map(str, ids)).encode())
            rows.append((len(ids), listed.hexdigest(), back.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("digests")).select("doc_id", "digests.*")
