"""Words and word windows of a text as 64-bit hashes, equal on every machine."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that any of their bits can serve as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: list[bytes]) -> np.ndarray:
    return hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one run, an empty one has none."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total = total * _ODD + words[k:k + count]
    return mix(total)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted.

    Words are what stands between ASCII white space, with A-Z in lower case.
    """
    return np.unique(window_hashes(hash_words((text or b"").lower().split()), size))
