"""Suffix arrays by prefix doubling, vectorised in numpy."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``symbols`` in order, and the rank of each position.

    Symbols may be any integers and are ordered by value. ``width`` says how
    many positions one symbol covers: 8 when each symbol stands for the eight
    words from its position on. Every doubling step sorts only the suffixes
    that still tie, so text with few repeats costs little more than one sort.
    Suffixes that end while still equal are ordered shortest first.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranks = np.empty(n, np.int64)
    new = np.ones(n, bool)
    new[1:] = symbols[order[1:]] != symbols[order[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks[order] = first
    while n:
        tied = ~new
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        own = order[places]
        onward = np.where(own + width < n, ranks[np.minimum(own + width, n - 1)] + 1, 0)
        key = (ranks[own] << 32) | onward
        by_key = np.argsort(key, kind="stable")
        own, key = own[by_key], key[by_key]
        order[places] = own
        changed = np.ones(len(key), bool)
        changed[1:] = key[1:] != key[:-1]
        new[places] = changed
        ranks[own] = places[np.maximum.accumulate(np.where(changed, np.arange(len(key)), 0))]
        width *= 2
    return order, ranks
