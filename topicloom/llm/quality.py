"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Features cover both words and word shapes, so all-caps text, markup and repeated words are recognised even for words
not seen in training. In each epoch, every shard starts from the same broadcast state and applies FTRL updates one
row at a time. The per-shard state deltas are then averaged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.features import SparseRows, logistic
from topicloom.llm.frames import (
    with_computed_columns,
    sample_labelled_docs,
    map_groups,
    slice_batches,
    materialize,
)
from topicloom.llm.words import GOLDEN_RATIO_64, Words, mix64
from topicloom.operators.batches import map_batches

# Word unigrams, word bigrams, shape unigrams, shape bigrams and text length each hash into a separate bucket range.
VIEW_BITS = (18, 18, 14, 16, 6)
NUM_WEIGHTS = 1 + sum(2**bits for bits in VIEW_BITS)

# A shard updates most weights, so its delta is shuffled as a dense array, split into this many binary chunks.
_NUM_STATE_PARTS = 32
_INTERCEPT = np.array([0]), np.array([1.0])
# Word shapes map each byte to a character class: uppercase, digit or other letter. Punctuation maps to itself.
_CHAR_CLASSES = {
    "A": ascii_uppercase.encode(),
    "0": digits.encode(),
    "a": ascii_lowercase.encode() + bytes(range(128, 256)),
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (ord(symbol) for symbol in _CHAR_CLASSES if byte in _CHAR_CLASSES[symbol]),
            byte,
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-weight learning rates ``alpha / (beta + sqrt(n))`` and L1 and L2 penalties.

    The state array has two rows: z, the adjusted sums of gradients, and n, the sums of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        z, n = state[0, buckets], state[1, buckets]
        weights = self.weights(z, n)
        gradient = (logistic(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0, buckets] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, buckets] = updated_n


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    *,
    epochs: int = 4,
    max_rows: int = 50_000,
    shard_rows: int = 4_000,
) -> np.ndarray:
    """Fit ``NUM_WEIGHTS`` weights on the texts of at most ``max_rows`` ids from ``labels`` (``doc_id``, ``label``).

    Rows with a null id, text or label are ignored; if none remain, all weights are 0. Duplicate rows count once, and
    identical texts count once per id. The result does not depend on input order or partitioning, up to rounding.
    """
    spark = docs.sparkSession
    sample = materialize(sample_labelled_docs(docs, labels, max_rows), "quality-sample")
    num_shards = math.ceil(sample.count() / shard_rows)
    if not num_shards:
        return np.zeros(NUM_WEIGHTS)
    shard_id = F.pmod(F.hash("doc_id"), F.lit(num_shards))
    sharded_df = sample.repartitionById(num_shards, shard_id).sortWithinPartitions(
        F.xxhash64("doc_id", "text")
    )
    state = np.zeros((2, NUM_WEIGHTS))
    sharded_df.persist()
    try:
        for _ in range(epochs):
            broadcast_state = spark.sparkContext.broadcast(state)
            state = (
                state
                + _run_epoch(
                    sharded_df,
                    optimizer,
                    broadcast_state,
                    min(num_shards, _NUM_STATE_PARTS),
                )
                / num_shards
            )
            broadcast_state.destroy()
    finally:
        sharded_df.unpersist()
    return optimizer.weights(*state)


def score_quality(
    docs: DataFrame, weights: np.ndarray, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``score``, the probability of label 1, to every row, replacing any column with that name.

    Null text is treated as empty and scored by its length alone. ``keep`` lists the input columns to return.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batch(batch):
        return {
            "score": logistic(
                broadcast_weights.value[0]
                + sum(
                    view.dot(broadcast_weights.value)
                    for view in _extract_feature_views(batch["text"])
                )
            )
        }

    return with_computed_columns(docs, score_batch, "score double", keep=keep)


def _run_epoch(
    sharded_df: DataFrame,
    optimizer: Ftrl,
    broadcast_state: Broadcast,
    num_reducers: int,
) -> np.ndarray:
    """Run one training pass over each partition and return the summed deltas from the broadcast state."""

    def train_partition(batches):
        state = broadcast_state.value.copy()
        for batch in slice_batches(batches):
            for label, *parts in zip(
                batch["label"].to_pylist(),
                *(view.rows() for view in _extract_feature_views(batch["text"])),
            ):
                optimizer.learn(
                    state, *map(np.concatenate, zip(_INTERCEPT, *parts)), label
                )
        parts = np.array_split(
            (state - broadcast_state.value).astype(np.float32).ravel(), _NUM_STATE_PARTS
        )
        yield {
            "part": range(_NUM_STATE_PARTS),
            "change": [part.tobytes() for part in parts],
        }

    def sum_deltas(group):
        total = sum(
            np.frombuffer(delta.as_buffer(), np.float32).astype(np.float64)
            for delta in group["change"]
        )
        return {"part": group["part"][:1], "change": [total.tobytes()]}

    schema = "part int, change binary"
    delta_sums = sorted(
        map_groups(
            map_batches(sharded_df, train_partition, schema),
            "part",
            sum_deltas,
            schema,
            num_reducers,
        ).collect()
    )
    return np.frombuffer(b"".join(row.change for row in delta_sums)).reshape(
        2, NUM_WEIGHTS
    )


def _extract_feature_views(texts: pa.Array) -> list[SparseRows]:
    words = Words(texts)
    doc_starts = words.bounds[:-1][words.counts > 0]

    def lag(hashes):
        shifted = np.roll(hashes, 1)
        shifted[doc_starts] = 0
        return shifted

    first_char_classes = _BYTE_TO_CHAR_CLASS[words.data[words.starts]]
    last_char_classes = _BYTE_TO_CHAR_CLASS[words.data[words.stops - 1]]
    shapes = mix64(
        first_char_classes << 9
        | last_char_classes << 1
        | (words.hashes == lag(words.hashes))
    )
    ngrams = [
        ngram
        for unigrams in (words.hashes, shapes)
        for ngram in (unigrams, mix64(lag(unigrams) * GOLDEN_RATIO_64 + unigrams))
    ]

    views, bucket_offset = [], 1
    for hashes, bits in zip(ngrams, VIEW_BITS):
        views.append(
            SparseRows.of_occurrences(
                (hashes >> (64 - bits)).astype(np.int32) + bucket_offset, words.bounds
            )
        )
        bucket_offset += 2**bits
    return [
        *views,
        SparseRows.of_occurrences(
            np.frexp(words.counts)[1] + bucket_offset, np.arange(len(texts) + 1)
        ),
    ]
