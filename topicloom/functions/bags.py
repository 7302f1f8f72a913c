"""Convert Arrow record batches to sparse term counts, and NumPy results to Arrow columns."""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def distinct_per_row(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first flattened index and count of each distinct value in each list."""
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    codes = lists.flatten().dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        row_indices * len(codes) + codes, return_index=True, return_counts=True
    )
    return row_indices[first_indices], first_indices, counts


def to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())


def sum_by_group(
    group_ids: np.ndarray, n_groups: int, values: np.ndarray
) -> np.ndarray:
    """Sum the columns of a topics x entries matrix by group, returning a topics x groups matrix."""
    sums = np.empty((len(values), n_groups))
    for topic, row in enumerate(values):
        sums[topic] = np.bincount(group_ids, row, n_groups)
    return sums


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to one binary value in NumPy's file format, avoiding per-element overhead in Spark."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, np.ascontiguousarray(array))
    return stream.getvalue()


def deserialize_arrays(payload: bytes) -> Iterator[np.ndarray]:
    stream = io.BytesIO(payload)
    while stream.tell() < len(payload):
        yield np.load(stream)


@dataclass(frozen=True)
class BagOfWordsBatch:
    """Sparse term counts for a batch: one entry per distinct (record, term) pair, sorted by record and then term."""

    n_records: int
    vocabulary: np.ndarray  # distinct terms in the batch, sorted ascending
    record: np.ndarray  # batch row index of each entry
    slot: np.ndarray  # vocabulary index of each entry
    count: np.ndarray  # token count of each entry

    @classmethod
    def of_tokens(
        cls, n_records: int, row_indices: np.ndarray, terms: np.ndarray
    ) -> BagOfWordsBatch:
        vocabulary, term_indices = np.unique(terms, return_inverse=True)
        width = max(len(vocabulary), 1)
        flat_indices, counts = np.unique(
            row_indices * width + term_indices, return_counts=True
        )
        return cls(
            n_records, vocabulary, flat_indices // width, flat_indices % width, counts
        )

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> BagOfWordsBatch:
        """Read ``terms`` as tokens or, if there is a ``counts`` column, as distinct terms in ascending order."""
        row_indices, terms = flatten(batch["terms"])
        if "counts" not in batch.schema.names:
            return cls.of_tokens(len(batch), row_indices, terms)
        vocabulary, term_indices = np.unique(terms, return_inverse=True)
        return cls(
            len(batch),
            vocabulary,
            row_indices,
            term_indices,
            batch["counts"].flatten().to_numpy(),
        )

    def where(self, mask: np.ndarray) -> BagOfWordsBatch:
        return BagOfWordsBatch(
            self.n_records,
            self.vocabulary,
            self.record[mask],
            self.slot[mask],
            self.count[mask],
        )

    def offsets(self) -> np.ndarray:
        """Return row offsets, where the entries of record i span ``offsets[i]:offsets[i + 1]``."""
        return np.concatenate(
            [[0], np.bincount(self.record, minlength=self.n_records).cumsum()]
        )

    def as_lists(self, entry_values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets(), pa.int32()), entry_values
        )

    def sum_over_tokens(self, entry_values: np.ndarray | float) -> np.ndarray:
        """Sum the entry values for each record, weighted by token count."""
        return np.bincount(
            self.record, self.count * entry_values, self.n_records
        ).astype(np.float64)

    def n_tokens(self) -> np.ndarray:
        return self.sum_over_tokens(1.0).astype(np.int64)
