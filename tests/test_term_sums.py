"""Tests for accumulating per-term sums within a single task."""

from __future__ import annotations

import tracemalloc

import numpy as np

from topicloom.operators.term_sums import TermSums


def test_term_sums_are_correct_with_bounded_memory_overhead():
    num_terms, num_topics, num_shards = 100_000, 20, 3
    rng = np.random.default_rng(1)
    term_sums = TermSums()
    residuals = np.zeros((num_terms, num_topics))
    tracemalloc.start()
    try:
        for _ in range(100):
            terms = np.unique(rng.integers(num_terms, size=5000))
            batch_sums = rng.random((num_topics, len(terms)))
            term_sums.add(terms, batch_sums)
            residuals[terms] += batch_sums.T
        for shard_batch in term_sums.drain_shards(num_shards):
            for shard, packed_terms, packed_sums in zip(
                shard_batch["shard"],
                shard_batch["shard_terms"],
                shard_batch["shard_sums"],
            ):
                terms = np.frombuffer(packed_terms, np.int64)
                assert (terms % num_shards == shard).all()
                residuals[terms] -= np.frombuffer(packed_sums).reshape(-1, num_topics)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert not residuals.any()
    assert peak_bytes < 2 * residuals.nbytes
