"""BagMinHash signatures of texts as multisets of word shingles.

Every shingle of a text, with its number of occurrences w as weight, is a Poisson
process whose points have a time, a component of the signature and a level.  The
levels 0 to w - 1 are what the text has of the process, so two texts share the
points below the smaller weight.  A component's value is its earliest point; two
texts agree on it with a probability of their weighted Jaccard similarity.

The levels are discrete and are drawn in a hierarchy of ranges 0, 1, 2-3, 4-7, ...,
each as one process, so a heavy shingle costs a few processes instead of w.  All
points of a text are drawn in the order of time, and only up to the time by which
every component has its earliest one; most shingles of a long text give few points.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np

from revertex.llm.rows import words

SHINGLE = 5
BANDS, ROWS = 24, 6
COMPONENTS = BANDS * ROWS


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Each text's sorted 32-bit shingle hashes, repeats included.

    A text of one to four words is one shingle; a text without words has none.
    """
    split = [words(t) for t in texts]
    n = np.array([len(ws) for ws in split], np.int64)
    first = np.cumsum(n + SHINGLE) - (n + SHINGLE)
    ids = np.zeros(int((n + SHINGLE).sum()), np.uint64)
    for k, ws in enumerate(split):
        ids[first[k] : first[k] + n[k]] = np.fromiter(map(zlib.crc32, ws), np.uint64, n[k]) + np.uint64(1)
    h = np.zeros(max(0, len(ids) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        h = mix(h + ids[k : k + len(h)] + np.uint64(k))
    h = (h >> np.uint64(32)).astype(np.uint32)
    count = np.where(n > 0, np.maximum(1, n - SHINGLE + 1), 0)
    return [np.sort(h[a : a + c]) for a, c in zip(first.tolist(), count.tolist())]


def signatures(bags: Sequence[np.ndarray], components: int = COMPONENTS) -> np.ndarray:
    """A row of 32-bit values for each sorted, non-empty bag."""
    sizes = np.array([len(b) for b in bags], np.int64)
    least = np.full((len(bags), components), np.iinfo(np.uint64).max, np.uint64)
    horizon = (np.log(components) + 5) / np.maximum(1, sizes)
    todo = np.arange(len(bags))
    while len(todo):
        least[todo] = _earliest([bags[k] for k in todo], horizon[todo], components)
        todo = todo[(least[todo] == np.iinfo(np.uint64).max).any(1)]
        horizon[todo] *= 2
    return (least & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _earliest(bags: list[np.ndarray], horizon: np.ndarray, components: int) -> np.ndarray:
    """Per bag and component the earliest point before the horizon: its time above 32 bits of its identity."""
    item = np.concatenate(bags)
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    item, owner, weight = item[at].astype(np.uint64), owner[at], np.diff(np.append(at, len(item)))
    least = np.full(len(bags) * components, np.iinfo(np.uint64).max, np.uint64)
    low, width = 0, 1
    while len(item):
        seed = mix(item + np.uint64((low + 1) << 33))
        own, most, time = owner, weight, np.zeros(len(item))
        while len(seed):
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((seed >> np.uint64(11)) + 0.5) / 2.0**53) / (components * width)
            early = time < horizon[own]
            seed, own, most, time = seed[early], own[early], most[early], time[early]
            draw = mix(seed ^ np.uint64(0xD6E8FEB86659FD93))
            level = low + ((draw >> np.uint64(40)) % np.uint64(width)).astype(np.int64)
            has = level < most
            point = (time[has].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (draw[has] >> np.uint64(32))
            component = (draw[has] & np.uint64(0xFFFFFFF)) % np.uint64(components)
            np.minimum.at(least, own[has] * components + component.astype(np.int64), point)
        low, width = low + width, max(1, low + width)
        more = weight > low
        item, owner, weight = item[more], owner[more], weight[more]
    return least.reshape(len(bags), components)


def band_values(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One signed 64-bit hash for each band of each signature."""
    parts = signature.reshape(len(signature), bands, -1).astype(np.uint64)
    h = np.zeros(parts.shape[:2], np.uint64)
    for k in range(parts.shape[2]):
        h = mix(h + parts[:, :, k] + np.uint64(k + 1))
    return h.view(np.int64)


def occurrences(bag: np.ndarray) -> np.ndarray:
    """Number equal shingles of a sorted bag, so that set operations count them as often as both bags hold them."""
    at = np.arange(len(bag))
    new = np.append(True, bag[1:] != bag[:-1])[: len(bag)]
    return bag.astype(np.uint64) | ((at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64) << np.uint64(32))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted bags."""
    both = np.sort(np.concatenate([occurrences(a), occurrences(b)]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)
