"""Minimal perfect hashing of 128-bit keys, vectorised.

A shard numbers its n keys from 0 to n - 1 in about three bits a key: each level
is a row of bits, and a key that shares its place with no other key sets the bit
there; the others go on to the next, smaller level.  A key's number is the count
of set bits before its own.  The structure cannot tell a foreign key from one of
its own, so a fingerprint array beside it settles that.
"""

from __future__ import annotations

import numpy as np

#: Places of a level for each key that reaches it.
ROOM = 2


def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    h = a + np.uint64(level) * (b | np.uint64(1))
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (h ^ (h >> np.uint64(32))) % np.uint64(size)


class PerfectHash:
    """Numbers for the keys ``(a, b)``, two arrays of unsigned 64-bit halves without repeated pairs."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        sizes, rows = [], []
        while len(a):
            size = -(-ROOM * len(a) // 64) * 64
            place = _places(a, b, len(sizes), size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            rows.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            a, b = a[~alone[place]], b[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate(rows) if rows else np.empty(0, np.uint64))

    def numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each key; a foreign key gets any number, or -1."""
        found = np.full(len(a), -1, np.int64)
        left, start = np.arange(len(a)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = _places(a[left], b[left], level, size)
            word, bit = (place >> np.uint64(6)).astype(np.int64) + start // 64, place & np.uint64(63)
            own = (self.bits[word] >> bit) & np.uint64(1) == 1
            lower = self.bits[word[own]] & ((np.uint64(1) << bit[own]) - np.uint64(1))
            found[left[own]] = self.before[word[own]] + np.bitwise_count(lower)
            left, start = left[~own], start + size
        return found
