"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping of the resulting pairs.

Candidate pairs come from the segment index and are verified against the actual words. Two optimizations keep the
index small without losing any pairs: identical texts are indexed only once, and a set is pruned if it provably has
too many unshared shingles to reach the threshold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.components import component_roots, relabel
from topicloom.llm.frames import (
    map_slices,
    materialize,
    aggregate_for_skew_join,
    select_valid_texts,
)
from topicloom.llm.ragged import row_indices
from topicloom.llm.segment_index import (
    JaccardSimilarity,
    find_candidate_pairs,
    pivot_pairs,
)

# The corpus-wide prefilter looks for unshared shingles in only a fraction of the hash space: this multiple of the
# fraction needed to prune a set. That is enough for most sets, and the rest are checked in full later.
_SCREEN_MARGIN = 1.4


def find_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``n_shingles``, ``original_id`` (the smallest id with the same text) and ``component_id`` per ``doc_id``.

    ``component_id`` is the smallest id reachable through similar pairs. The pairs within a group are never fully
    enumerated: pivots connect most of it, and the full search then looks only for edges between different groups.

    A null or wordless text has no shingles and forms its own group. Rows with a null id are dropped, and other columns
    are ignored. Rows sharing an id are one document; if their texts differ, the one with the largest digest is used.
    """
    copies = find_exact_duplicates(docs, similarity)
    sets = _select_candidate_sets(docs, copies, similarity)
    pivot_edges = _verified(pivot_pairs(sets, similarity), sets, similarity)
    pivot_roots = component_roots(pivot_edges.select("doc_id", "other_id"))

    grouped = relabel(sets, "component", pivot_roots)
    remaining_sets = materialize(
        _filter_by_overlap_bound(
            grouped, _find_unshared_shingles(grouped, similarity), similarity
        ),
        "unsettled",
    )
    cross_component_edges = _verified(
        find_candidate_pairs(remaining_sets, similarity), remaining_sets, similarity
    )
    merged_roots = component_roots(
        cross_component_edges.select("component", "other_component")
    )

    groups = copies.select(
        "doc_id",
        "n_shingles",
        "original_id",
        F.col("original_id").alias("component_id"),
    )
    return relabel(
        relabel(groups, "component_id", pivot_roots), "component_id", merged_roots
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the rows with each group's smallest ``doc_id`` and rows with a null id, preserving all columns."""
    duplicate_ids = (
        find_duplicate_groups(docs, similarity)
        .where("doc_id != component_id")
        .selectExpr("doc_id AS later_id")
    )
    duplicate_ids = materialize(duplicate_ids, "duplicates")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["later_id"], "left_anti"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return each similar pair of distinct texts once: ``doc_id``, a larger ``other_id``, and their ``jaccard``.

    Each text is represented by its ``original_id`` from ``find_exact_duplicates``. The output is quadratic in the size
    of a near-duplicate group, so use ``find_duplicate_groups`` for deduplication. Nulls, wordless texts and duplicate
    ids are handled as in that function.
    """
    sets = _select_candidate_sets(
        docs, find_exact_duplicates(docs, similarity), similarity
    )
    similar_pairs = _verified(find_candidate_pairs(sets, similarity), sets, similarity)
    return similar_pairs.selectExpr(
        "least(doc_id, other_id) AS doc_id",
        "greatest(doc_id, other_id) AS other_id",
        "jaccard",
    )


def find_exact_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``digest``, ``n_shingles`` and ``original_id`` (the smallest id with the same text) per ``doc_id``."""

    def count_shingles(batch):
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "size": similarity.hashed_sets(batch["text"])[1],
        }

    texts = _with_digest(
        select_valid_texts(
            docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        )
    )
    shingle_counts = map_slices(
        texts, count_shingles, "doc_id long, digest binary, size long"
    )
    deduplicated = shingle_counts.groupBy("doc_id").agg(
        F.max(F.struct("digest", "size")).alias("text")
    )
    profiles = materialize(
        deduplicated.selectExpr("doc_id", "text.digest", "text.size AS n_shingles"),
        "profiles",
    )
    originals = (
        profiles.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original_id"))
    )
    copies = profiles.join(materialize(originals, "originals"), "digest", "left")
    return materialize(
        copies.withColumn("original_id", F.coalesce("original_id", "doc_id")), "copies"
    )


def _with_digest(texts: DataFrame) -> DataFrame:
    return texts.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _select_candidate_sets(
    docs: DataFrame, copies: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Select the distinct texts that may have a near duplicate, each in its own ``component``."""
    texts = select_valid_texts(docs)
    shingle_docs = _explode_shingles(
        texts, similarity, _SCREEN_MARGIN * (1 - similarity.threshold)
    ).groupBy("shingle")
    shingle_docs = shingle_docs.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    originals = copies.where("doc_id = original_id AND n_shingles > 0")
    sizes = originals.selectExpr(
        "doc_id", "digest", "doc_id AS component", "n_shingles AS size"
    )
    candidates = materialize(
        _filter_by_overlap_bound(
            sizes, shingle_docs.where("doc_id = last_id"), similarity
        ),
        "hopeful",
    )
    return materialize(
        _with_digest(texts)
        .join(candidates, ["doc_id", "digest"])
        .distinct()
        .drop("digest"),
        "sets",
    )


def _explode_shingles(
    df: DataFrame, similarity: JaccardSimilarity, fraction: float = 1
) -> DataFrame:
    """Explode texts into their id columns and one row per ``shingle`` in the lowest ``fraction`` of the hash space."""
    id_cols = [name for name in df.columns if name != "text"]
    max_hash = np.uint64(min(2**64 - 1, int(fraction * 2**64)))

    def explode_batch(batch):
        shingles, sizes = similarity.hashed_sets(batch["text"])
        in_range = shingles <= max_hash
        source_rows = row_indices(sizes)[in_range]
        return {
            "shingle": shingles[in_range].view(np.int64),
            **{name: batch[name].take(source_rows) for name in id_cols},
        }

    return map_slices(
        df, explode_batch, ", ".join(f"{name} long" for name in ["shingle", *id_cols])
    )


def _find_unshared_shingles(
    sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return one row per ``doc_id`` and shingle for the shingles that occur in no other component."""
    shingles = _explode_shingles(sets.select("doc_id", "component", "text"), similarity)
    shared_flags = aggregate_for_skew_join(
        shingles, "shingle", (F.min("component") < F.max("component")).alias("shared")
    )
    return shingles.join(shared_flags.where("shared"), "shingle", "left_anti")


def _filter_by_overlap_bound(
    sets: DataFrame, unshared_shingles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Drop sets whose maximum possible overlap is too small to reach the similarity threshold."""
    unshared_counts = unshared_shingles.groupBy("doc_id").agg(
        F.count("*").alias("private")
    )
    with_counts = (
        sets.drop("private")
        .join(unshared_counts, "doc_id", "left")
        .fillna(0, ["private"])
    )
    return with_counts.where(
        similarity.reached(F.col("size") - F.col("private"), F.col("size"))
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the pairs that reach the threshold, with the ``component`` of both sides and their ``jaccard``."""
    left = sets.select(
        "doc_id", "component", F.col("text").cast("binary").alias("text")
    )
    right = left.toDF("other_id", "other_component", "other_text")
    id_cols = ("doc_id", "other_id", "component", "other_component")

    def count_overlap(batch):
        intersection_sizes, union_sizes = [], []
        for text, other_text in zip(
            batch["text"].to_pylist(), batch["other_text"].to_pylist()
        ):
            shingles = similarity.shingles(text)
            other_shingles = similarity.shingles(other_text)
            intersection_sizes.append(len(shingles & other_shingles))
            union_sizes.append(
                len(shingles) + len(other_shingles) - intersection_sizes[-1]
            )
        return {
            "shared": intersection_sizes,
            "total": union_sizes,
            **{name: batch[name] for name in id_cols},
        }

    schema = ", ".join(f"{name} long" for name in (*id_cols, "shared", "total"))
    overlaps = map_slices(
        pairs.join(right, "other_id").join(left, "doc_id"), count_overlap, schema
    )
    similar_pairs = overlaps.where(similarity.reached(F.col("shared"), F.col("total")))
    return similar_pairs.selectExpr(*id_cols, "shared / total AS jaccard")
