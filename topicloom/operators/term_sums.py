"""Aggregate topic counts by term across tasks. This is the only shuffle in a training pass.

Each task pre-aggregates its records, so even a term that occurs in every record is emitted only once. The partial
sums are then sharded by term, and each shard is reduced by one task in the next stage. Shards are serialized as raw
bytes to avoid shuffling one row per term and task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.functions.bags import to_lists
from topicloom.model import LdaSettings
from topicloom.operators.batches import Columns, map_batches

# Each row is one chunk of a shard: its terms as sorted 64-bit integers, and their sums as doubles in term-major order.
SHARD_COLUMNS = "shard int, shard_terms binary, shard_sums binary"

# Limits on the matrix cells that a task holds before the shuffle (64 MiB) and after it (256 MiB).
MAX_TASK_CELLS = 1 << 23
MAX_SHARD_CELLS = 1 << 25
# Sums are emitted in chunks of this many cells (1 MiB), so that a task never holds a second full copy.
PIECE_CELLS = 1 << 17
# More than one shard per this many terms would fragment a task's sums into tiny chunks.
MIN_SHARD_TERMS = 256


def choose_shard_count(settings: LdaSettings, n_tasks: int) -> int:
    """Choose one shard per two map tasks, or more if a shard of the full vocabulary could exceed the size limit."""
    target_shards = min(
        math.ceil(n_tasks / 2), math.ceil(settings.num_terms / MIN_SHARD_TERMS)
    )
    return max(
        target_shards,
        math.ceil(settings.num_terms * settings.num_topics / MAX_SHARD_CELLS),
    )


class TermSums:
    """In-place aggregation buffer for one task's term sums. Passing the sorted ``terms`` up front is faster."""

    def __init__(self, terms: np.ndarray | tuple = ()):
        self._reset(terms)

    def add(self, terms: np.ndarray, sums: np.ndarray) -> None:
        """Accumulate a topics x terms matrix. ``terms`` must be distinct and sorted in ascending order."""
        positions = self._terms.searchsorted(terms)
        is_new = (
            self._terms.take(positions, mode="clip") != terms
            if len(self._terms)
            else np.ones(len(terms), bool)
        )
        if is_new.any():
            self._rows = np.insert(
                self._rows,
                positions[is_new],
                len(self._terms) + np.arange(is_new.sum()),
            )
            self._terms = np.insert(self._terms, positions[is_new], terms[is_new])
            positions += is_new.cumsum() - is_new
        self._sums.resize((len(self._terms), len(sums)), refcheck=False)
        self._sums[self._rows[positions]] += sums.T

    @property
    def is_full(self) -> bool:
        return self._sums.size > MAX_TASK_CELLS

    def drain(self, n_shards: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the buffered (terms, sums) in chunks, each from a single shard, and reset the buffer."""
        terms = self._terms
        row_indices = self._rows
        sums = self._sums
        self._reset()
        if not sums.size:
            return
        for _, term_indices in group_indices_by_key(terms % n_shards):
            n_chunks = min(
                len(term_indices),
                math.ceil(len(term_indices) * sums.shape[1] / PIECE_CELLS),
            )
            for chunk in np.array_split(term_indices, n_chunks):
                yield terms[chunk], sums.take(row_indices[chunk], axis=0)

    def drain_shards(self, n_shards: int) -> Iterator[Columns]:
        """Yield the chunks from ``drain`` as rows with the ``SHARD_COLUMNS`` schema."""
        for terms, sums in self.drain(n_shards):
            yield {"shard": [int(terms[0] % n_shards)], **pack_term_sums(terms, sums)}

    def _reset(self, terms: np.ndarray | tuple = ()) -> None:
        self._terms, self._rows, self._sums = (
            np.array(terms, np.int64),
            np.arange(len(terms)),
            np.zeros((0, 0)),
        )


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key paired with its indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, offsets = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, offsets)[1:])


def pack_term_sums(terms: np.ndarray, sums: np.ndarray) -> Columns:
    """Serialize ``terms`` and their terms x topics matrix into one row. ``terms`` must not be empty."""
    return {"shard_terms": [terms.tobytes()], "shard_sums": [sums.tobytes()]}


def unpack_term_sums(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deserialize each row produced by ``pack_term_sums`` into (terms, sums)."""
    for packed_terms, packed_sums in zip(batch["shard_terms"], batch["shard_sums"]):
        terms = np.frombuffer(packed_terms.as_py(), np.int64)
        yield terms, np.frombuffer(packed_sums.as_py(), np.float64).reshape(
            len(terms), -1
        )


def aggregate_weights(shards: DataFrame, n_shards: int) -> DataFrame:
    """Shuffle the partial sums by shard and reduce them to ``term`` and ``weights``."""
    return map_batches(
        shards.repartitionById(n_shards, "shard"),
        _sum_shards,
        "term long, weights array<double>",
    )


def _sum_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    totals = TermSums()
    for batch in batches:
        for terms, sums in unpack_term_sums(batch):
            totals.add(terms, sums.T)
    for terms, sums in totals.drain():
        yield {"term": terms, "weights": to_lists(sums)}
