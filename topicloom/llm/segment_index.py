"""Candidate pair generation for a set similarity join, using partition-based (pigeonhole) filtering.

Sets are grouped into bands by size, and each band hash-partitions the shingle universe into its own number of
segments. Two sets that meet the threshold differ in at most H shingles. A segment without an exact match accounts
for at least one difference, and a segment that still does not match after one deletion accounts for at least two.
Probing enough segments to account for H + 1 differences therefore finds every match (Deng et al., 2015). At least
twice that many probes are available, so each set selects those with the shortest posting lists.

Each set is indexed in its own band and probes for sets no larger than itself. When many sets fall just below the
threshold with each other, every choice of probes has long posting lists. The join therefore applies a bitmap filter,
whose Hamming distance is a lower bound on the set distance (Sandes et al., 2020), so it emits few false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.bags import to_lists
from topicloom.llm import ragged
from topicloom.llm.frames import map_slices, materialize, aggregate_for_skew_join
from topicloom.llm.words import Words, mix64
from topicloom.operators.batches import Columns

# Number of segments per set and band used to find pivots.
PIVOT_SEGMENTS = 8
# Minimum segments per band, so that even very small sets rarely need to probe an empty segment.
MIN_SEGMENTS = 8
# Bitmap size per set, in 64-bit words.
BITMAP_WORDS = 16

_ENTRIES_SCHEMA = (
    "key long, deleted boolean, doc_id long, component long, size long, band int, segment int, "
    "indexed boolean, levels byte, spare int"
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """A minimum Jaccard similarity, ``threshold``, over shingles of ``shingle_words`` consecutive words.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    produces a single shingle of all its words. A text with no words has no shingles and never matches.
    """

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs at least one word"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, intersection_size, union_size):
        """Check whether the size ratio meets the threshold, using exact arithmetic on numbers or columns."""
        return (
            intersection_size * self.fraction.denominator
            >= union_size * self.fraction.numerator
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as one flat array, along with the count per text."""
        words = Words(texts, lower=True)
        lengths = np.clip(words.counts, 1, self.shingle_words)
        counts = words.counts - lengths + 1
        hashes = words.sequence_hashes(
            ragged.concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
        )
        hashes, _, bounds = ragged.distinct_in_rows(
            hashes, ragged.lengths_to_bounds(counts)
        )
        return hashes, np.diff(bounds)


class _Segments(NamedTuple):
    """Segments for a batch of sets in every band they must probe, plus the segment index of each shingle."""

    row: np.ndarray
    band: np.ndarray
    number: np.ndarray
    own_band: np.ndarray
    spare: np.ndarray
    key: np.ndarray
    shingles: np.ndarray
    places: np.ndarray


def pivot_pairs(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Pair each set with one pivot from the posting list of each of its first non-empty segments.

    This connects a cluster of near-duplicates with a number of pairs linear in its size. The pivot is the member
    with the lowest fraction of ``private`` shingles, which is likely to be central to its cluster.
    """

    def extract_pivot_keys(batch):
        segments = _build_segments(batch["text"], similarity)
        non_empty = np.flatnonzero(np.bincount(segments.places))
        band_starts = ragged.run_starts(
            segments.row[non_empty], segments.band[non_empty]
        )
        selected = non_empty[
            ragged.concat_ranges(0, np.diff(band_starts, append=len(non_empty)))
            < PIVOT_SEGMENTS
        ]
        rows = batch.select(["doc_id", "size", "private"]).take(segments.row[selected])
        return {
            "key": segments.key[selected].view(np.int64),
            **{name: rows[name] for name in rows.schema.names},
        }

    postings = materialize(
        map_slices(
            sets, extract_pivot_keys, "key long, doc_id long, size long, private long"
        ),
        "pivot-lists",
    )
    rank = F.struct(
        F.col("private") / F.col("size"), F.xxhash64("doc_id", "key"), "doc_id", "size"
    )
    pivots = aggregate_for_skew_join(
        postings, "key", F.min(rank).alias("pivot"), F.count("*").alias("members")
    ).where("members > 1")
    size_cols = ("size", "pivot.size")
    id_cols = ("doc_id", "pivot.doc_id")
    pairs = postings.join(pivots, "key").where(
        similarity.reached(F.least(*size_cols), F.greatest(*size_cols))
    )
    ordered_pairs = pairs.select(
        F.greatest(*id_cols).alias("doc_id"), F.least(*id_cols).alias("other_id")
    )
    return ordered_pairs.where("doc_id > other_id").distinct()


def find_candidate_pairs(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return a superset of the similar (``doc_id``, ``other_id``) pairs whose ``component`` values differ."""
    # A set can only be the smaller side of a pair if it has enough non-private shingles to match a set of equal size.
    can_be_smaller = similarity.reached(
        F.col("size") - F.col("private"), F.col("size") + F.col("private")
    )
    docs = sets.select(
        "doc_id", "component", "size", "text", can_be_smaller.alias("indexed")
    )
    entries = _exclude_own_component_counts(
        _filter_cross_component_entries(
            map_slices(
                docs,
                lambda batch: _build_index_entries(batch, similarity),
                _ENTRIES_SCHEMA,
            )
        )
    )
    bitmaps = map_slices(
        docs,
        lambda batch: _build_bitmaps(batch, similarity),
        "doc_id long, bitmap array<long>",
    )

    # Split each posting list into its largest component and the rest, so that component is never joined to itself.
    dominant_flags = F.explode(F.expr("IF(dominant, array(false), array(false, true))"))
    probes = (
        _select_probe_keys(entries)
        .join(bitmaps, "doc_id")
        .withColumn("dominant", dominant_flags)
    )
    join_keys = ["key", "deleted", "dominant"]
    doc_cols = ["doc_id", "component", "size", "bitmap"]
    postings = (
        entries.where("indexed")
        .join(bitmaps, "doc_id")
        .select(*join_keys, F.struct(*doc_cols).alias("other"))
    )

    is_smaller = F.expr(
        "other.size < size OR other.size = size AND other.doc_id < doc_id"
    )
    size_filter = similarity.reached(F.col("other.size"), F.col("size"))
    distance = F.expr(
        " + ".join(
            f"bit_count(bitmap[{word}] ^ other.bitmap[{word}])"
            for word in range(BITMAP_WORDS)
        )
    )
    numer, denom = similarity.fraction.as_integer_ratio()
    bitmap_filter = distance.cast("long") * (denom + numer) <= F.expr(
        "size + other.size"
    ) * (denom - numer)
    pairs = probes.join(postings, join_keys).where(
        F.expr("component != other.component")
        & is_smaller
        & size_filter
        & bitmap_filter
    )
    return pairs.selectExpr("doc_id", "other.doc_id AS other_id").distinct()


def _build_segments(texts: pa.Array, similarity: JaccardSimilarity) -> _Segments:
    """Hash-partition each text's shingles into segments for every band it must probe.

    Band b covers set sizes 2^b to 2^(b+1) - 1. A subset's key is the sum of its segment hash and its shingle hashes.
    """
    shingles, sizes = similarity.hashed_sets(texts)
    numer, denom = similarity.fraction.as_integer_ratio()
    own_band = np.frexp(sizes)[1].astype(np.int64) - 1
    lowest_band = np.frexp(-(-sizes * numer // denom))[1] - 1
    n_bands = own_band - lowest_band + 1
    row, band = ragged.row_indices(n_bands), ragged.concat_ranges(lowest_band, n_bands)

    size, max_size = sizes[row], 2 ** (band + 1) - 1
    n_segments = np.maximum(max_size * (denom - numer) // numer + 1, MIN_SEGMENTS)
    max_distance = (
        (size + np.minimum(size, max_size)) * (denom - numer) // (denom + numer)
    )
    spare = 2 * n_segments - (max_distance + 1)

    shingles = shingles[
        ragged.concat_ranges(ragged.lengths_to_bounds(sizes)[row], size)
    ]
    shingle_segments = (
        shingles % np.repeat(n_segments, size).astype(np.uint64)
    ).astype(np.int64)
    segment_indices = (
        np.repeat(ragged.lengths_to_bounds(n_segments)[:-1], size) + shingle_segments
    )
    row, band, spare = (np.repeat(values, n_segments) for values in (row, band, spare))
    segment_number = ragged.concat_ranges(0, n_segments)
    key = mix64(band << 40 | segment_number)
    np.add.at(key, segment_indices, shingles)
    return _Segments(
        row,
        band,
        segment_number,
        band == own_band[row],
        spare,
        key,
        shingles,
        segment_indices,
    )


def _build_index_entries(
    batch: pa.RecordBatch, similarity: JaccardSimilarity
) -> Columns:
    """Build one entry per segment subset and one per single-shingle deletion from that subset.

    ``levels`` is the number of probes available for the entry's segment, or 0 if the entry is not used for probing.
    Posting lists for empty subsets contain a large share of all sets, so sets with enough spare probes skip them.
    """
    segments = _build_segments(batch["text"], similarity)
    levels = np.minimum(np.bincount(segments.places, minlength=len(segments.key)), 2)
    is_first = segments.number == 0
    n_empty_probes = np.add.reduceat(2 - levels, np.flatnonzero(is_first))[
        np.cumsum(is_first) - 1
    ]
    can_skip_empty = n_empty_probes <= segments.spare
    levels = np.where(can_skip_empty, levels, 2)
    spare = segments.spare - n_empty_probes * can_skip_empty

    segment_indices = np.concatenate([np.arange(len(segments.key)), segments.places])
    keys = np.concatenate(
        [segments.key, segments.key[segments.places] - segments.shingles]
    )
    levels = np.concatenate([levels, np.where(levels == 2, 2, 0)[segments.places]])
    indexed = (
        segments.own_band
        & batch["indexed"].to_numpy(zero_copy_only=False)[segments.row]
    )
    selected = np.flatnonzero(indexed[segment_indices] | (levels > 0))
    segment_indices = segment_indices[selected]
    return {
        "key": keys[selected].view(np.int64),
        "deleted": selected >= len(segments.key),
        **{
            name: batch[name].take(segments.row[segment_indices])
            for name in ("doc_id", "component", "size")
        },
        "band": segments.band[segment_indices],
        "segment": segments.number[segment_indices],
        "indexed": indexed[segment_indices],
        "levels": levels[selected],
        "spare": spare[segment_indices],
    }


def _build_bitmaps(batch: pa.RecordBatch, similarity: JaccardSimilarity) -> Columns:
    """Build an XOR bitmap per set. Each shingle flips one bit, so shared shingles cancel out in comparisons."""
    shingles, sizes = similarity.hashed_sets(batch["text"])
    words, bits = np.divmod(
        mix64(shingles) % np.uint64(64 * BITMAP_WORDS), np.uint64(64)
    )
    bitmaps = np.zeros(len(batch) * BITMAP_WORDS, np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        ragged.row_indices(sizes) * BITMAP_WORDS + words.astype(np.int64),
        np.uint64(1) << bits,
    )
    return {
        "doc_id": batch["doc_id"],
        "bitmap": to_lists(bitmaps.view(np.int64).reshape(-1, BITMAP_WORDS)),
    }


def _filter_cross_component_entries(entries: DataFrame) -> DataFrame:
    """Keep the few entries whose key can match across components, and add the lengths of its two posting lists."""
    key_stats = entries.groupBy("key").agg(
        F.expr("count_if(indexed AND NOT deleted) AS subsets"),
        F.expr("count_if(indexed AND deleted) AS deletions"),
        # Subsets that match only after a deletion from each differ by two shingles, which no probe searches for.
        F.expr(
            "min(component) < max(component) AND max(levels) > 0 AND NOT every(deleted) AS contested"
        ),
    )
    key_stats = materialize(
        key_stats.where("contested AND subsets + deletions > 0").drop("contested"),
        "keys",
    )
    return materialize(entries.join(key_stats, "key"), "segments")


def _exclude_own_component_counts(entries: DataFrame) -> DataFrame:
    """Subtract each entry's own component from its posting list lengths, and flag the largest as ``dominant``."""
    count_exprs = F.count_if(~F.col("deleted")).alias("own_subsets"), F.count_if(
        "deleted"
    ).alias("own_deletions")
    component_counts = (
        entries.where("indexed").groupBy("key", "component").agg(*count_exprs)
    )
    largest = aggregate_for_skew_join(
        component_counts,
        "key",
        F.expr("max((own_subsets + own_deletions, component)).component AS largest"),
    )
    joined = entries.join(
        component_counts.join(largest, "key"), ["key", "component"], "left"
    )
    other_counts = {
        name: F.expr(f"{name} - coalesce(own_{name}, 0)")
        for name in ("subsets", "deletions")
    }
    flagged = joined.withColumns(other_counts).selectExpr(
        *entries.columns, "component <=> largest AS dominant"
    )
    return materialize(flagged, "priced-segments")


def _select_probe_keys(entries: DataFrame) -> DataFrame:
    """Select the ``key`` and ``deleted`` values each set probes, skipping its ``spare`` most expensive probes.

    A probe's cost is the number of entries it matches in other components. Level 1 finds equal subsets, and level 2
    finds subsets that differ by one shingle. Level 2 is only valid together with level 1, so its cost includes both.
    """
    eligible = entries.where("levels > 0 AND subsets + deletions > 0").repartition(
        "doc_id"
    )
    unpivoted = eligible.selectExpr(
        "*", "stack(2, false, subsets, true, deletions) AS (of_deletions, met)"
    )
    probes = unpivoted.withColumn(
        "level", F.expr("1 + int(deleted) + int(of_deletions)")
    )
    cost = F.sum("met").over(
        Window.partitionBy("doc_id", "band", "segment").orderBy("level")
    )
    rank_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("cost"), F.desc("level"), "segment"
    )
    with_cost = probes.where("level <= levels").withColumn("cost", cost)
    selected = with_cost.withColumn("place", F.dense_rank().over(rank_window)).where(
        "place > spare AND met > 0"
    )
    return selected.selectExpr(
        "doc_id", "component", "size", "key", "of_deletions AS deleted", "dominant"
    )
