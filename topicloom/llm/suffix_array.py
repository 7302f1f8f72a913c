"""A suffix array over word ids, with vectorized search for many patterns at once.

Id 0 is a sentinel that never matches. It marks the end of a text or a word that occurs in no pattern. Sequences
must end with it.
"""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """A suffix array whose ``order`` holds the positions of ``tokens`` sorted by suffix, up to the first sentinel."""

    def __init__(self, tokens: np.ndarray):
        """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
        size = len(tokens)
        self.tokens, self.order = tokens, np.arange(size)
        ranks = np.empty(size, np.int64)
        tied = positions = np.arange(size)
        keys = np.where(tokens > 0, tokens.astype(np.int64) + size, positions)
        prefix_length = 1
        while len(tied):
            sort_order = np.argsort(keys)
            positions = positions[sort_order]
            keys = keys[sort_order]
            self.order[tied] = positions
            is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            ranks[positions] = np.maximum.accumulate(tied * is_group_start[:-1])
            still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
            tied = tied[still_tied]
            positions = positions[still_tied]
            keys = ranks[positions] * size + ranks[positions + prefix_length]
            prefix_length *= 2

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Narrow each range of suffixes sharing a ``depth``-token prefix to those that continue with its token."""
        low = self._first_at_least(low, high, depth, tokens)
        return low, self._first_at_least(
            low, np.where(tokens > 0, high, low), depth, tokens + 1
        )

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, depth: int, tokens: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            too_small = self.tokens[self.order[middle] + depth] < tokens[active]
            low[active[too_small]] = middle[too_small] + 1
            high[active[~too_small]] = middle[~too_small]
            active = active[low[active] < high[active]]
        return low
