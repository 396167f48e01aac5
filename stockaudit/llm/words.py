"""Words of a text as 64-bit hashes, and hashes of runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

from stockaudit.llm.repetition import WORD

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in WORD.findall(text or "")], dtype=np.uint64)


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` successive words, in order. A text with fewer words
    has one run of all of them, and none without words."""
    n = min(n, len(words))
    if not n:
        return words
    rolling = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        rolling = rolling * _BASE + words[k : k + len(rolling)]
    return mixed(rolling)
