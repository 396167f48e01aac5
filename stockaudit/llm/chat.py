"""Format conversations for training, token by token.

A turn becomes: start id, role, separator id, text, end id. Role and text are
encoded on their own and the reserved ids are spliced between them, so no text
can form one. Control strings in a text are also escaped, which keeps the
decoded form readable without ambiguity: ``<|`` becomes ``<\\|``, and every
further backslash between the two signs gets one more.

Turns are encoded where they lie; a conversation is only brought together to
read it in order, as a stream, so its length is no limit.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockaudit.llm.bpe import Codec, codec, vocabulary_path

CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def reserved_ids(own: Codec) -> tuple[int, int, int]:
    """The ids of ``CONTROLS``: the first three after the vocabulary."""
    return own.size, own.size + 1, own.size + 2


def assemble(own: Codec, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of one turn and the mask of those to train on. The mask is the
    running sum of +1 where a trained segment begins and -1 where it ends."""
    start, separator, end = reserved_ids(own)
    segments = [[start], own.encode(escape(role)), [separator], own.encode(escape(text)), [end]]
    bounds = np.cumsum([0, *map(len, segments)])
    marks = np.zeros(bounds[-1] + 1, dtype=np.int8)
    if role == TRAINED_ROLE:
        np.add.at(marks, bounds[3], 1)
        np.add.at(marks, bounds[4], -1)
    return np.concatenate([np.array(s, dtype=np.int32) for s in segments]), np.cumsum(marks[:-1]) > 0


def format_turns(turns: DataFrame, path: str | None = None) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with ``ids`` and
    ``loss_mask``, one row per turn. A conversation's tokens are those of its
    turns in order. Null roles and texts count as empty."""
    path = vocabulary_path(path)

    @F.pandas_udf("ids array<int>, loss_mask array<boolean>")
    def formatted(role: pd.Series, text: pd.Series) -> pd.DataFrame:
        rows = [assemble(codec(path), r or "", t or "") for r, t in zip(role, text, strict=True)]
        return pd.DataFrame({"ids": [r[0] for r in rows], "loss_mask": [r[1] for r in rows]})

    return turns.select("conv_id", "turn", formatted("role", "text").alias("out")).select("conv_id", "turn", "out.*")


def read_turn(own: Codec, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text, text under the mask, and length of the decoded form."""
    start, separator, end = reserved_ids(own)
    middle = int(np.flatnonzero(ids == separator)[0])
    if ids[0] != start or ids[-1] != end:
        raise ValueError("a turn lies between its start and end ids")
    parts = ["".join(own.decode(p.tolist())) for p in (ids[1:middle], ids[middle + 1 : -1], ids[mask])]
    return *map(unescape, parts), sum(map(len, CONTROLS)) + len(parts[0]) + len(parts[1])


def conversation_digests(formatted: DataFrame, path: str | None = None) -> DataFrame:
    """Read ``format_turns`` output back: per conversation its turns and the
    text to train on, as lengths and SHA-256 digests. Rows with the same turn
    number are read in the order of their tokens."""
    path = vocabulary_path(path)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, key, state = codec(path), None, None

        def closed() -> tuple:
            turns, all_text, chars, trained, length = state
            return key[0], turns, all_text.hexdigest(), chars, trained.hexdigest(), length

        for batch in batches:
            rows = []
            for conv_id, ids, mask in zip(batch["conv_id"], batch["ids"], batch["loss_mask"], strict=True):
                now = (None if pd.isna(conv_id) else int(conv_id),)
                if now != key:
                    if state:
                        rows.append(closed())
                    key, state = now, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, trained, length = read_turn(own, ids, np.asarray(mask, dtype=bool))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += length
            yield pd.DataFrame(rows, columns=names)
        if state:
            yield pd.DataFrame([closed()], columns=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]
    return (
        formatted.select("conv_id", "turn", "ids", "loss_mask")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "ids")
        .mapInPandas(digests, schema)
    )
