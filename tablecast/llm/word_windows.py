"""Words of many texts as one array, with hashes of any run of words.

The texts of a batch are laid end to end, so that every step over their words
is one NumPy operation. A run of words is hashed in constant time from prefix
sums: with ``S[i] = h[0] + h[1] B + ... + h[i-1] B**(i-1)`` modulo 2**64, the
difference ``(S[b] - S[a]) / B**a`` depends only on the words from a to b.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class WordHashes(dict):
    """64-bit hash of each word, computed once per distinct word while the table is small."""

    LIMIT = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that their order says nothing about their origin."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordWindows:
    """The words of several texts end to end; ``first[d]`` is where text d begins."""

    def __init__(self, texts: Sequence[Sequence[bytes]], hashes: WordHashes):
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        self.first = np.concatenate([[0], np.cumsum(counts)])
        total = int(self.first[-1])
        words = np.fromiter((hashes[w] for text in texts for w in text), np.uint64, total)
        self.text_of = np.repeat(np.arange(len(texts)), counts)
        powers = np.full(total + 1, _BASE, np.uint64)
        inverse = np.full(total + 1, _BASE_INVERSE, np.uint64)
        powers[0] = inverse[0] = 1
        powers = np.multiply.accumulate(powers)
        self._inverse = np.multiply.accumulate(inverse)
        self._sums = np.zeros(total + 1, np.uint64)
        np.cumsum(words * powers[:-1], out=self._sums[1:])

    def run_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` up to, not including, ``end``."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def starts(self, length: int) -> np.ndarray:
        """Where runs of ``length`` words begin that stay within one text."""
        last = len(self.text_of) - length + 1
        if last <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.text_of[:last] == self.text_of[length - 1 :])
