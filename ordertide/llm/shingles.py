"""Word shingles of a text as sorted 64-bit hashes, and their MinHash values."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
# Shingles hashed at a time: bounds the (hashes x shingles) work table.
_CHUNK = 4096


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of ``text``, sorted.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words is one shingle; without words the set is empty.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    last = len(words) - width + 1
    mixed = hashes[:last].copy()
    for i in range(1, width):
        mixed ^= mixed >> _SHIFT
        mixed *= _STEP
        mixed += hashes[i : i + last]
    mixed ^= mixed >> _SHIFT
    mixed *= _STEP
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


class MinHasher:
    """``count`` MinHash values of a shingle set; the same seed gives the same functions."""

    def __init__(self, count: int, seed: int = 1):
        draw = np.random.Generator(np.random.PCG64(seed))
        self._factors = draw.integers(0, 2**63, count, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        self._offsets = draw.integers(0, 2**63, count, dtype=np.uint64)[:, None]

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self._factors), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _CHUNK):
            part = shingles[start : start + _CHUNK] * self._factors
            part += self._offsets
            np.minimum(lowest, part.min(axis=1), out=lowest)
        return lowest
