"""Hashes of words and word shingles, computed in NumPy inside tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_digest

#: Odd multipliers that make a shingle's hash depend on the order of its words.
STEP = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: str | None, table: bytes | None = None) -> np.ndarray:
    """64-bit hashes of a text's words: runs without ASCII white space, A-Z lower-cased.

    ``table`` replaces bytes first, as in ``bytes.translate``.
    """
    words = (text or "").encode("utf-8", "replace").translate(table).lower().split()
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), dtype="<u8")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of each value over the whole word."""
    values = values ^ (values >> np.uint64(32))
    values = values * SPREAD
    return values ^ (values >> np.uint64(29))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run, an empty one none."""
    size = min(size, len(words))
    if size == 0:
        return words
    count = len(words) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * STEP + words[k : k + count]
    return mixed(total)
