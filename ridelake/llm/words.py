"""Words of a text and their hashes, as numpy arrays.

A word is a run of characters other than the six ASCII white-space characters, which is exactly
how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Distinct words remembered by one task before it starts afresh (about 60 MB).
REMEMBERED = 400_000

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class WordHashes(dict):
    """Stable 64-bit hashes of words; remembers those seen lately."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX[1]
    values = (values ^ (values >> np.uint64(27))) * MIX[2]
    return values ^ (values >> np.uint64(31))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` neighbouring words; none if there are fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    value = hashes[:count].copy()
    for k in range(1, n):
        value = value * MIX[0] + hashes[k:k + count]
        value ^= value >> np.uint64(29)
    return mixed(value)
