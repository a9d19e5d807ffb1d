"""Words of a text as 64-bit hashes, for numpy work inside tasks.

A word is a run of letters other than ASCII white space; A-Z count as a-z.
``bytes.lower`` and ``bytes.split`` have exactly these rules.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word of a text, in order."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that their low and high bits are both usable."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` successive words; of the whole sequence where it is shorter; none without words."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = words[: len(words) - width + 1].copy()
    for offset in range(1, width):
        total *= _ODD
        total += words[offset: len(words) - width + 1 + offset]
    return mixed(total + np.uint64(width))
