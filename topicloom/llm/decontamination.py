"""Find and remove training documents that overlap a benchmark, using suffix arrays over shards of the training text.

Each task builds a suffix array for one shard of its documents at a time. Every suffix of every benchmark item is then
binary-searched, one more word at each step, which yields its longest exact matches and their positions.
Documents are never shuffled. The benchmark is broadcast in size-limited blocks, with one pass per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm import ragged
from topicloom.llm.frames import with_computed_columns, materialize
from topicloom.llm.suffix_array import SuffixArray
from topicloom.llm.words import NOT_PUNCTUATION, Words
from topicloom.operators.batches import Columns

SHARD_BYTES = 3 * 2**20
BLOCK_BYTES = 8 * 2**20

_NUM_BUCKETS = 2**16
_MATCHES_SCHEMA = (
    f"n_words long, hit_spans {ragged.SPANS_TYPE}, item_ids array<string>, "
    "longest_match struct<length: long, start: long, item_id: string, item_start: long>"
)
_COVERED_WORDS_SQL = """
aggregate(
    array_sort(hit_spans),
    named_struct('words', 0L, 'reach', 0L),
    (seen, span) -> named_struct(
        'words', seen.words + greatest(0, span.stop - greatest(span.start, seen.reach)),
        'reach', greatest(seen.reach, span.stop)
    )
).words
"""


class _EncodedItems(NamedTuple):
    """Items as 0-terminated sequences of 1-based token ids. ``windows`` is the minimum match length per position."""

    ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report where each document matches ``window`` consecutive words of an item, or all words of a shorter item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A to Z lower-cased. Returns ``doc_id``, ``n_words``, ``hit_spans`` (half-open ranges of word positions), the
    sorted ``item_ids`` as strings, ``longest_match`` (null if none), ``n_hit`` (matched words) and ``contaminated``.

    Null texts in either input have no words. Duplicate item ids are listed once; an item with a null id still matches
    but is not listed. Each document row is checked independently and other columns are ignored. Results are merged by
    ``doc_id`` only if the benchmark exceeds ``block_bytes``, in which case spans from different blocks may overlap.
    """
    blocks = _split_benchmark(benchmark, block_bytes)
    if len(blocks) == 1:
        matches = _search_block(docs, blocks[0], window, ["doc_id"])
    else:
        block_matches = [
            materialize(_search_block(docs, block, window, ["doc_id"]), "findings")
            for block in blocks
        ]
        by_document = reduce(DataFrame.union, block_matches).groupBy("doc_id")
        matches = by_document.agg(
            F.max("n_words").alias("n_words"),
            F.expr(
                "array_sort(array_distinct(flatten(collect_set(hit_spans)))) AS hit_spans"
            ),
            F.expr(
                "array_sort(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
            F.max("longest_match").alias("longest_match"),
        )
    return matches.withColumns(
        {"n_hit": F.expr(_COVERED_WORDS_SQL), "contaminated": F.size("hit_spans") > 0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` would not flag, with all columns unchanged."""
    original_names = docs.columns
    temp_names = [
        name if name.lower() in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(original_names)
    ]
    clean_docs = docs.toDF(*temp_names)
    for block_idx, block in enumerate(_split_benchmark(benchmark, block_bytes)):
        with_matches = _search_block(
            materialize(clean_docs, "clean") if block_idx else clean_docs, block, window
        )
        clean_docs = with_matches.where("longest_match IS NULL").select(temp_names)
    return clean_docs.toDF(*original_names)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into ranges of hash buckets, each of at most ``block_bytes`` or a single bucket."""
    items = (
        benchmark.selectExpr("CAST(item_id AS string) AS item_id", "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(_NUM_BUCKETS))
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    starts, used_bytes = [0], 0
    for bucket_id, bucket_bytes in sorted(
        items.groupBy(bucket).agg(F.sum(item_bytes)).collect()
    ):
        if used_bytes and used_bytes + bucket_bytes > block_bytes:
            starts.append(bucket_id)
            used_bytes = 0
        used_bytes += bucket_bytes
    return [
        items.where(bucket.between(start, stop - 1))
        for start, stop in zip(starts, [*starts[1:], _NUM_BUCKETS])
    ]


def _search_block(
    docs: DataFrame, block: DataFrame, window: int, keep: Sequence[str] | None = None
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    broadcast_items = docs.sparkSession.sparkContext.broadcast(
        tuple(_encode_items(block.toArrow(), window))
    )

    def search_batch(batch):
        return _search_shard(batch["text"], _EncodedItems(*broadcast_items.value))

    return with_computed_columns(
        docs, search_batch, _MATCHES_SCHEMA, keep=keep, size=SHARD_BYTES
    )


def _encode_items(block: pa.Table, window: int) -> _EncodedItems:
    block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
    words = Words(block["text"].combine_chunks(), NOT_PUNCTUATION, lower=True)
    encoded = words.to_arrow().dictionary_encode()
    item_lengths = np.repeat(words.counts, words.counts)
    windows = np.minimum(item_lengths, window)
    windows[ragged.concat_ranges(0, words.counts) + windows > item_lengths] = 0
    return _EncodedItems(
        ids=block["item_id"].combine_chunks(),
        vocabulary=encoded.dictionary,
        tokens=np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], 0),
        bounds=ragged.lengths_to_bounds(words.counts + 1),
        windows=np.insert(windows, words.bounds[1:], 0).astype(np.int32),
    )


def _search_shard(texts: pa.Array, items: _EncodedItems) -> Columns:
    words = Words(texts, NOT_PUNCTUATION, lower=True)
    num_docs = len(texts)
    token_ids = (
        pc.index_in(words.to_arrow(), items.vocabulary).fill_null(-1).to_numpy() + 1
    )
    lengths, item_positions, window_matches = _find_longest_matches(
        SuffixArray(np.insert(token_ids, words.bounds[1:], 0)), items
    )
    bounds = ragged.lengths_to_bounds(words.counts + 1)

    positions = np.flatnonzero(lengths)
    rows, starts = _to_text_offsets(positions, bounds)
    span_rows, span_starts, span_stops = ragged.merge_spans(
        rows, starts, starts + lengths[positions]
    )

    longest_first = np.lexsort((-lengths[positions], rows))
    longest_indices = longest_first[ragged.run_starts(rows[longest_first])]
    item_indices, item_starts = _to_text_offsets(
        item_positions[positions[longest_indices]], items.bounds
    )
    longest_matches = pa.StructArray.from_arrays(
        [
            lengths[positions[longest_indices]],
            starts[longest_indices],
            items.ids.take(item_indices),
            item_starts,
        ],
        ["length", "start", "item_id", "item_start"],
    )

    item_ids = [set() for _ in range(num_docs)]
    for occurrences, matched_items in window_matches:
        ids = items.ids.take(matched_items).drop_null().to_pylist()
        for row in np.unique(_to_text_offsets(occurrences, bounds)[0]):
            item_ids[row].update(ids)
    return {
        "n_words": words.counts,
        "hit_spans": ragged.struct_lists(
            num_docs, span_rows, start=span_starts, stop=span_stops
        ),
        "item_ids": [sorted(ids) for ids in item_ids],
        "longest_match": longest_matches.take(
            pc.index_in(np.arange(num_docs), pa.array(rows[longest_indices]))
        ),
    }


def _find_longest_matches(
    index: SuffixArray, items: _EncodedItems
) -> tuple[np.ndarray, np.ndarray, list]:
    """Search the shard for all item suffixes that are at least one window long.

    Returns, for each shard position, the length of the longest match starting there (0 if none qualifies) and the
    position of the matching item suffix; and for each distinct matched window, its positions and the items with it.
    """
    lengths, item_positions = np.zeros((2, len(index.tokens)), np.int64)
    window_matches = []
    suffixes = np.flatnonzero(items.windows)
    low = np.zeros(len(suffixes), np.int64)
    high = np.full(len(suffixes), len(index.tokens))
    depth = 0
    while len(suffixes):
        match_counts = high - low
        low, high = index.narrow(low, high, depth, items.tokens[suffixes + depth])
        # Past its window, a suffix is redundant if each of its matches is the tail of one that starts a word earlier.
        is_tail = np.append(
            False, (np.diff(suffixes) == 1) & ((high - low)[:-1] == match_counts[1:])
        )
        is_active = (low < high) & ~(is_tail & (items.windows[suffixes] <= depth))
        suffixes = suffixes[is_active]
        low = low[is_active]
        high = high[is_active]
        depth = depth + 1

        qualifying = np.flatnonzero(items.windows[suffixes] <= depth)
        qualifying = qualifying[np.argsort(low[qualifying], kind="stable")]
        distinct = qualifying[ragged.run_starts(low[qualifying])]
        range_sizes = high[distinct] - low[distinct]
        positions = index.order[ragged.concat_ranges(low[distinct], range_sizes)]
        lengths[positions], item_positions[positions] = depth, np.repeat(
            suffixes[distinct], range_sizes
        )

        at_window_end = qualifying[items.windows[suffixes[qualifying]] == depth]
        for group in np.split(at_window_end, ragged.run_starts(low[at_window_end]))[1:]:
            window_matches.append(
                (
                    index.order[low[group[0]] : high[group[0]]],
                    _to_text_offsets(suffixes[group], items.bounds)[0],
                )
            )
    return lengths, item_positions, window_matches


def _to_text_offsets(
    positions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert flat token positions to text indices and offsets within those texts."""
    rows = np.searchsorted(bounds, positions, "right") - 1
    return rows, positions - bounds[rows]
