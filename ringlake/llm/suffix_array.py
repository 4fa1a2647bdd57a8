"""Suffix arrays by doubling: suffixes ordered by their first symbols are ordered by twice as many in one sort."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; a suffix sorts before those it is a prefix of."""
    count, width = len(symbols), 1
    # Rank 0 stands for what lies beyond the end.
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        after = np.zeros(count, np.int64)
        after[:max(0, count - width)] = rank[width:]
        keys = rank * (count + 1) + after
        order = np.argsort(keys)
        ranked = keys[order]
        rank[order] = np.cumsum(np.diff(ranked, prepend=-1) != 0)
        if not count or rank[order[-1]] == count:
            return order
        width *= 2
