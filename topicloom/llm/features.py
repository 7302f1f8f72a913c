"""Hashed feature vectors of a batch of texts, for linear models."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from topicloom.llm.ragged import distinct_in_rows, reduce_rows


class SparseRows(NamedTuple):
    """A CSR matrix: row i has ``values`` at the distinct ``buckets`` between ``bounds[i]`` and ``bounds[i + 1]``."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_occurrences(cls, buckets: np.ndarray, bounds: np.ndarray) -> SparseRows:
        """Build rows from the square roots of relative bucket frequencies, giving unit L2 norm for any text length."""
        distinct_buckets, counts, new_bounds = distinct_in_rows(buckets, bounds)
        totals = np.repeat(np.diff(bounds).astype(np.float32), np.diff(new_bounds))
        return cls(
            distinct_buckets.astype(np.intp),
            np.sqrt(counts.astype(np.float32) / totals),
            new_bounds,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, weights[self.buckets] * self.values, self.bounds)

    def where(self, row_mask: np.ndarray) -> SparseRows:
        lengths = np.diff(self.bounds)
        entry_mask = np.repeat(row_mask, lengths)
        return SparseRows(
            self.buckets[entry_mask],
            self.values[entry_mask],
            np.append(0, np.cumsum(lengths[row_mask])),
        )

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, stop in zip(self.bounds[:-1], self.bounds[1:]):
            yield self.buckets[start:stop], self.values[start:stop]


def logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
