"""Minimal perfect hashing of 128-bit keys, vectorised in numpy.

Each level is a bit array: keys that meet no other key in it take their bit,
the rest go on to the next level. A key's slot is the number of bits set
before its own. Three bits or so a key suffice, and no key is stored, so a
caller keeps a fingerprint in each slot to recognise keys it never indexed.
"""

from __future__ import annotations

import numpy as np

from mandicast.llm.arrays import mix


def _places(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(first ^ mix(second + np.uint64(level))) % np.uint64(size)


def build(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Bit arrays for distinct keys, each given as two 64-bit halves."""
    levels = []
    while len(first):
        size = 2 * len(first) + 1
        places = _places(first, second, len(levels), size)
        alone = np.bincount(places.astype(np.int64), minlength=size) == 1
        levels.append(alone)
        left = ~alone[places]
        first, second = first[left], second[left]
    return levels


def slots(levels: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The slot of each key; a key that was not indexed gets any slot or -1."""
    found = np.full(len(first), -1, np.int64)
    open_, base = np.arange(len(first)), 0
    for level, bits in enumerate(levels):
        places = _places(first[open_], second[open_], level, len(bits))
        rank = np.cumsum(bits) - 1 + base
        hit = bits[places]
        found[open_[hit]] = rank[places[hit]]
        open_, base = open_[~hit], int(rank[-1]) + 1
    return found
