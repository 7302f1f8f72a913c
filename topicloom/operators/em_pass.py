"""One pass of MAP expectation-maximization for latent Dirichlet allocation (Asuncion et al., 2009).

Every token has K topic responsibilities that sum to 1. Summed by term, they give the model's weights; summed by
record, they give the record's topic counts D. Each iteration updates all responsibilities simultaneously, in
proportion to p(term | k) (D_k + alpha - 1).

Responsibilities are never stored, since the two aggregates determine them. Each aggregate has its own scan of the
records. D is computed without a shuffle and retained for the next pass. For the weights, each task streams its partial
sums directly into a shuffle. Both scans use a broadcast model; see ``sharded_pass`` for larger models.

Each row holds a serialized block of thousands of records, because with one row per record, row conversion
dominates the runtime of a pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.bags import (
    BagOfWordsBatch,
    serialize_arrays,
    sum_by_group,
    to_lists,
    deserialize_arrays,
)
from topicloom.model import ModelSlice, TopicModel
from topicloom.operators.batches import (
    Columns,
    batch_to_columns,
    map_batches,
    map_with_model,
)
from topicloom.operators.numbering import ROW_OFFSET_BITS
from topicloom.operators.term_sums import SHARD_COLUMNS, TermSums, aggregate_weights

# A block's id, its compressed vocabulary and its compressed per-record term counts.
BLOCK_COLUMNS = ("block_id", "vocabulary", "entries")
# The block columns, the per-record topic counts, and two sums evaluated on the pass's input state: ln p(token) over
# tokens, and ln p(k | record) over records and k.
STATE_SCHEMA = "block_id long, vocabulary binary, entries binary, topic_counts binary, log_likelihood double, log_mixtures double"
TERM_COLUMNS = ("terms", "counts")

# Maximum bias towards a topic that random initialization applies to all tokens of a term.
TERM_BIAS_SCALE = 0.1

# Source of the responsibilities: a random seed, or a model's p(term | k), which preserves its topic indexes.
ModelOrSeed = int | TopicModel

# A block's row, its bags of words, the topics x entries matrix of scores (unnormalized responsibilities), and the
# topics x records matrix p(k | record) used to compute them, or None if the block has no topic counts yet.
ScoredBlock = tuple[pa.RecordBatch, BagOfWordsBatch, np.ndarray, np.ndarray | None]


def pack_blocks(corpus: DataFrame, num_topics: int) -> DataFrame:
    """Pack non-empty records into ``BLOCK_COLUMNS``, ``n_terms``, ``n_tokens`` and ``carried`` (passthrough columns).

    Block ids depend on row positions, so the result must be materialized before it is reused.
    """

    def process_batches(batches):
        for batch in batches:
            batch = batch.filter(
                batch["terms"].value_lengths().fill_null(0).to_numpy() > 0
            )
            bags = BagOfWordsBatch.of_batch(batch)
            yield {
                "vocabulary": [
                    _compress(np.diff(bags.vocabulary.astype(np.int64), prepend=0))
                ],
                "entries": [_pack_bags(bags)],
                "n_terms": [len(bags.vocabulary)],
                "n_tokens": [bags.count.sum()],
                "carried": [_pack_other_columns(batch)],
            }

    schema = (
        "vocabulary binary, entries binary, n_terms long, n_tokens long, carried binary"
    )
    return map_batches(corpus, process_batches, schema, num_topics).withColumn(
        "block_id", F.monotonically_increasing_id()
    )


def assign_tasks(blocks: DataFrame, n_tasks: int) -> DataFrame:
    """Assign each block a ``task``, distributing the blocks of each input split round-robin."""
    position = F.shiftright("block_id", ROW_OFFSET_BITS) + F.col("block_id").bitwiseAND(
        (1 << ROW_OFFSET_BITS) - 1
    )
    return blocks.withColumn("task", (position % n_tasks).cast("int"))


def count_distinct_terms(blocks: DataFrame) -> int:
    terms = map_batches(blocks.select("vocabulary"), _terms_per_batch, "term long")
    return terms.distinct().count()


def get_distinct_terms(blocks: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Return the distinct terms of the given blocks in ascending order."""
    terms = np.zeros(0, np.int64)
    for block in blocks:
        # A stable sort merges two ascending runs in linear time.
        merged = np.sort(
            np.concatenate([terms, _unpack_vocabulary(block)]), kind="stable"
        )
        terms = merged[np.diff(merged, prepend=merged[:1] - 1) != 0]
    return terms


def compute_next_state(
    blocks: DataFrame, model: ModelOrSeed, num_topics: int
) -> DataFrame:
    """Return the blocks with their topic counts after one EM pass under ``model``."""
    return _run_em_pass(
        blocks,
        model,
        num_topics,
        lambda scored: (sum_by_record(*block) for block in scored),
        STATE_SCHEMA,
    )


def compute_next_weights(
    blocks: DataFrame, model: ModelOrSeed, num_topics: int, n_shards: int
) -> DataFrame:
    """Return ``term`` and ``weights`` for the same EM pass as ``compute_next_state``."""

    def sum_by_term(scored):
        term_sums = TermSums()
        for _, bags, responsibilities, _ in scored:
            _normalize_in_place(bags, responsibilities)
            term_sums.add(
                bags.vocabulary,
                sum_by_group(bags.slot, len(bags.vocabulary), responsibilities),
            )
            if term_sums.is_full:
                yield from term_sums.drain_shards(n_shards)
        yield from term_sums.drain_shards(n_shards)

    return aggregate_weights(
        _run_em_pass(blocks, model, num_topics, sum_by_term, SHARD_COLUMNS), n_shards
    )


def compute_record_mixtures(blocks: DataFrame, corpus_schema: StructType) -> DataFrame:
    """Return each record's passthrough columns, ``n_tokens`` and ``topic_weights`` (fraction of tokens per topic)."""

    def process_batches(batches):
        for block in iter_single_rows(batches):
            passthrough = pa.ipc.open_stream(
                block["carried"][0].as_buffer()
            ).read_next_batch()
            (counts,) = deserialize_arrays(block["topic_counts"][0].as_py())
            n_tokens = np.rint(counts.sum(axis=0)).astype(np.int64)
            yield {
                **batch_to_columns(passthrough),
                "n_tokens": n_tokens,
                "topic_weights": to_lists((counts / n_tokens).T),
            }

    passthrough_fields = [
        field for field in corpus_schema if field.name not in TERM_COLUMNS
    ]
    added_fields = StructType.fromDDL("n_tokens long, topic_weights array<double>")
    return map_batches(
        blocks.select("carried", "topic_counts"),
        process_batches,
        StructType([*passthrough_fields, *added_fields]),
    )


def score_block(
    block: pa.RecordBatch, part: ModelSlice | None, seed: int | None, num_topics: int
) -> ScoredBlock:
    """Compute a block's unnormalized responsibilities from a model slice, or randomly if none is given."""
    bags, mixtures = _unpack_bags(block), None
    scores = (
        _generate_random_scores(bags, seed, num_topics)
        if part is None
        else _get_term_probabilities(bags, part)
    )
    if "topic_counts" in block.schema.names:
        (mixtures,) = deserialize_arrays(block["topic_counts"][0].as_py())
        mixtures += part.settings.alpha - 1
        mixtures /= mixtures.sum(axis=0)
        for topic_scores, topic_weights in zip(scores, mixtures):
            topic_scores *= topic_weights[bags.record]
    return block, bags, scores, mixtures


def sum_by_record(
    block: pa.RecordBatch,
    bags: BagOfWordsBatch,
    scores: np.ndarray,
    mixtures: np.ndarray | None,
) -> Columns:
    """Normalize a block's scores into responsibilities in place, and return its next ``STATE_SCHEMA`` row."""
    evidence = _normalize_in_place(bags, scores)
    return {
        **{name: block[name] for name in BLOCK_COLUMNS},
        "topic_counts": [
            serialize_arrays(np.add.reduceat(scores, bags.offsets()[:-1], axis=1))
        ],
        "log_likelihood": [np.log(evidence) @ bags.count],
        "log_mixtures": [None if mixtures is None else np.log(mixtures).sum()],
    }


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(row_idx, 1) for batch in batches for row_idx in range(len(batch))
    )


def _run_em_pass(
    blocks: DataFrame,
    model: ModelOrSeed,
    num_topics: int,
    aggregate_fn: Callable[[Iterable[ScoredBlock]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    seed = None if isinstance(model, TopicModel) else model

    def process_batches(batches, part=None):
        return aggregate_fn(
            score_block(block, part, seed, num_topics)
            for block in iter_single_rows(batches)
        )

    if seed is not None:
        return map_batches(blocks, process_batches, schema)
    return map_with_model(blocks, model, process_batches, schema)


def _normalize_in_place(bags: BagOfWordsBatch, scores: np.ndarray) -> np.ndarray:
    """Normalize scores in place into count-weighted responsibilities, and return each entry's original score sum."""
    evidence = scores.sum(axis=0)
    scores *= bags.count / evidence
    return evidence


def _terms_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    return (
        {"term": get_distinct_terms(iter_single_rows([batch]))} for batch in batches
    )


def _compress(*arrays: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(serialize_arrays(*arrays))
    return sink.getvalue().to_pybytes()


def _decompress(value: pa.BinaryScalar) -> Iterator[np.ndarray]:
    return deserialize_arrays(
        pa.input_stream(value.as_buffer(), compression="zstd").read()
    )


def _pack_bags(bags: BagOfWordsBatch) -> bytes:
    arrays = (np.diff(bags.offsets()), bags.slot, bags.count)
    lengths, slot, count = (
        array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays
    )
    # Delta-encode the slots: deltas within a record are small and compress well. Negative deltas at record
    # boundaries wrap around in the unsigned dtype.
    return _compress(lengths, np.diff(slot, prepend=slot.dtype.type(0)), count)


def _unpack_bags(block: pa.RecordBatch) -> BagOfWordsBatch:
    lengths, deltas, count = _decompress(block["entries"][0])
    record_idx = np.repeat(np.arange(len(lengths)), lengths.astype(np.int64))
    slot = deltas.cumsum(dtype=deltas.dtype).astype(np.int64)
    return BagOfWordsBatch(
        len(lengths),
        _unpack_vocabulary(block),
        record_idx,
        slot,
        count.astype(np.int64),
    )


def _unpack_vocabulary(block: pa.RecordBatch) -> np.ndarray:
    (deltas,) = _decompress(block["vocabulary"][0])
    return deltas.cumsum()


def _pack_other_columns(batch: pa.RecordBatch) -> bytes:
    passthrough = batch.select(
        [name for name in batch.schema.names if name not in TERM_COLUMNS]
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, passthrough.schema, options=options) as writer:
        writer.write(passthrough)
    return sink.getvalue().to_pybytes()


def _get_term_probabilities(bags: BagOfWordsBatch, part: ModelSlice) -> np.ndarray:
    """Return p(term | k) for every entry."""
    _, probabilities = part.probabilities(bags.vocabulary)
    return np.ascontiguousarray(probabilities.T).take(bags.slot, axis=1)


def _generate_random_scores(
    bags: BagOfWordsBatch, seed: int, num_topics: int
) -> np.ndarray:
    """Generate random scores that depend on the seed, record content and term, but not on ids or partitioning.

    Per-token noise averages out in a large corpus, which would leave all topics nearly identical. To break the
    symmetry, each term also gets a small bias towards some topics that is the same in all its records.
    """
    term_hashes = _splitmix64(
        _splitmix64(bags.vocabulary.astype(np.uint64)) + np.uint64(seed % 2**64)
    )
    record_hashes = np.zeros(bags.n_records, np.uint64)
    np.add.at(
        record_hashes,
        bags.record,
        term_hashes[bags.slot] * bags.count.astype(np.uint64),
    )
    hashes = _splitmix64(record_hashes)[bags.record] + term_hashes[bags.slot]
    scores = np.empty((num_topics, len(hashes)))
    for topic in range(num_topics):
        hashes = _splitmix64(hashes)
        term_hashes = _splitmix64(term_hashes)
        scores[topic] = (
            _hash_to_uniform(hashes)
            * (1 + TERM_BIAS_SCALE * _hash_to_uniform(term_hashes))[bags.slot]
        )
    return scores


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to uniform floats in (0, 1]."""
    return ((hashes >> 11) + 1) * 2.0**-53


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys with the SplitMix64 generator (Steele, Lea and Flood, 2014)."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)
