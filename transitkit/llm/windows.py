"""Hashes of word windows, built level by level as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash


class WordHashes(dict):
    """64-bit hash of each word, remembered for the first ``limit`` words."""

    limit = 500_000

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: Iterable[bytes], count: int = -1) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=count)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash per position from the hash on its left and that on its right."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + b
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def doubled(level: np.ndarray, length: int) -> np.ndarray:
    """Hashes of windows of ``2 * length`` items from those of ``length``."""
    return mixed(level[:len(level) - length], level[length:]) if len(level) > length else level[:0]


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` items, joined from power-of-two windows."""
    if len(items) < length:
        return items[:0]
    level, size, done, covered = items, 1, None, 0
    count = len(items) - length + 1
    while True:
        if length & size:
            part = level[covered:covered + count]
            done = part if done is None else mixed(done, part)
            covered += size
        if covered == length:
            return done
        level, size = doubled(level, size), size * 2
