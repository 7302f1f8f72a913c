"""Exact substring deduplication: use suffix automata to remove long passages that occur in an earlier document.

The corpus is matched against itself, and streaming every document through automata of the whole corpus would be
quadratic. Instead, reference shards hold only passages that a later document may repeat, and each passage is routed
only to the shard that can match it:

1. Every window has an *anchor*, the minimum hash of its shorter word n-grams (winnowing; Schleimer et al., 2003).
   Equal windows have equal anchors, so a shared anchor gives a candidate match (a row of ``leads``) between a later
   document and the first document with that anchor.
2. The source passages of the candidate matches are the references. Automata for the most frequently matched ones are
   broadcast, up to a budget. For the rest, each shard of candidates receives only the references it needs. Either
   way, even a passage repeated in a third of the corpus causes no task skew.
3. Later passages are streamed through the automata, whose matching statistics give the maximal repeated spans.
4. A window may be absent from its anchor's first document but still occur in another. Unmatched passages therefore
   get a second pass with whole windows as anchors, where the first document is guaranteed to match.

Hashes are used only for routing. The automata compare the actual words.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm import ragged
from topicloom.llm.frames import (
    with_computed_columns,
    distinct_texts,
    map_groups,
    map_slices,
    slice_batches,
    materialize,
    aggregate_for_skew_join,
)
from topicloom.llm.suffix_automaton import SuffixAutomaton
from topicloom.llm.words import Words
from topicloom.operators.batches import Columns, map_batches
from topicloom.session import get_fixed_shuffle_partitions, create_local_dataframe

# Positions are word offsets from the start of the document. ``base`` is the offset of the first word of ``text``.
_ANCHORS = "anchor long, doc_id long, base long, start long, stop long, recurs boolean"
_PASSAGES = "shard int, is_reference boolean, doc_id long, base long, text binary"
# ``text`` is null for repeated spans and populated for runs of unmatched windows.
_OUTCOMES = "doc_id long, start long, stop long, text binary"
_SHARDS_PER_TASK = 64
# Long documents are also split across shards, in chunks sized so that this many fit in one shard.
_STRETCHES_PER_SHARD = 16
# A text's spans are collected in groups of this many shards, which spreads a frequently matched text across tasks.
_SHARDS_PER_LIST = 64
# A text is split into words once per group of about this many spans, regardless of how many shards they go to.
_SPANS_PER_CUT = 50_000


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    *,
    shard_words: int = 100_000,
    broadcast_words: int = 250_000,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Spans are matched against the original
    input, and repeats within a document are kept. A span is removed with its trailing whitespace; all other bytes
    are preserved. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (word offsets, stop
    exclusive), replacing any columns with those names. ``keep`` lists the other input columns to return (default: all).

    Returns one row per input row. A null text stays null and has zero words. Rows with a null id are unchanged and
    never used as references. Rows that share an id are treated as one document and have the same spans removed.

    An automaton uses about 450 bytes per word. Each task builds automata over about ``shard_words`` words at a time,
    and broadcast automata cover at most ``broadcast_words`` words in total. Neither setting affects the result.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive")
    full_texts = distinct_texts(docs).withColumn("base", F.lit(0).cast("long"))
    first_pass = _find_repeated_spans(
        full_texts, min_words, math.ceil(min_words / 2), shard_words, broadcast_words
    )
    unmatched = first_pass.where("text IS NOT NULL").selectExpr(
        "doc_id", "start AS base", "text"
    )
    second_pass = _find_repeated_spans(
        unmatched, min_words, min_words, shard_words, broadcast_words
    )
    repeated = first_pass.union(second_pass).where("text IS NULL")
    spans_by_doc = repeated.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    added_schema = (
        f"text string, n_words long, n_removed long, removed_spans {ragged.SPANS_TYPE}"
    )
    return with_computed_columns(
        docs, _remove_spans, added_schema, keep=keep, notes=spans_by_doc
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_words: int,
    shard_words: int,
    broadcast_words: int,
) -> DataFrame:
    """Find and verify all candidate matches in ``texts``, returning both repeated and unmatched spans."""
    chunk_size = math.ceil(shard_words / _STRETCHES_PER_SHARD)
    anchors = map_slices(
        texts,
        lambda batch: _extract_anchors(batch, window, anchor_words, chunk_size),
        _ANCHORS,
    )
    candidates = materialize(
        _find_candidate_matches(materialize(anchors, "anchors")), "leads"
    )
    n_words = (
        candidates.selectExpr(
            "sum(greatest(stop - start, source_stop - source_start))"
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(n_words / shard_words)
    hash_shard = F.expr(f"int(pmod(hash(doc_id) + start div {chunk_size}, {n_shards}))")
    broadcast_sources = _select_broadcast_sources(
        candidates, window, shard_words, broadcast_words
    )
    routed = candidates.join(
        F.broadcast(broadcast_sources), ["source_id", "source_base"], "left"
    )
    passages = materialize(
        _passages(texts, routed.withColumn("shard", F.coalesce("shard", hash_shard))),
        "passages",
    )

    def build_and_serialize(shard):
        return {
            "shard": shard["shard"][:1],
            "automaton": [pickle.dumps(tuple(_build_automaton(shard)))],
        }

    references = passages.where("shard < 0 AND is_reference")
    n_build_tasks = math.ceil(broadcast_words / shard_words)
    automata = map_groups(
        references,
        "shard",
        build_and_serialize,
        "shard int, automaton binary",
        n_build_tasks,
    )
    automata_bc = texts.sparkSession.sparkContext.broadcast(
        {row.shard: row.automaton for row in automata.collect()}
    )

    def match_against_broadcast(batches):
        get_automaton = cache(
            lambda shard: SuffixAutomaton(*pickle.loads(automata_bc.value[shard]))
        )
        return (
            _match_passages(batch, get_automaton, window)
            for batch in slice_batches(batches)
        )

    def build_and_match(shard):
        automaton = _build_automaton(shard.filter(shard["is_reference"]))
        return _match_passages(
            shard.filter(pc.invert(shard["is_reference"])), lambda _: automaton, window
        )

    n_tasks = min(
        n_shards,
        max(
            get_fixed_shuffle_partitions(texts.sparkSession),
            n_shards // _SHARDS_PER_TASK,
        ),
    )
    broadcast_results = map_batches(
        passages.where("shard < 0 AND NOT is_reference"),
        match_against_broadcast,
        _OUTCOMES,
    )
    shuffle_results = map_groups(
        passages.where("shard >= 0"), "shard", build_and_match, _OUTCOMES, n_tasks
    )
    results = materialize(broadcast_results.union(shuffle_results), "matches")
    automata_bc.destroy()
    return results


def _find_candidate_matches(anchors: DataFrame) -> DataFrame:
    """Pair the span around each anchor with the span around the same anchor in the first document containing it.

    Only one chunk of that document becomes the reference. If the anchor occurs in several of its chunks, all are
    also emitted as candidates, so that they come back unmatched and are available to the second pass.
    """
    sources = aggregate_for_skew_join(
        anchors,
        "anchor",
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
        *(
            F.min_by(name, "doc_id").alias(f"source_{name}")
            for name in ("base", "start", "stop")
        ),
    )
    shared_anchors = sources.where("source_id < last_id").drop("last_id")
    return (
        anchors.join(shared_anchors, "anchor")
        .where("doc_id > source_id OR recurs")
        .drop("anchor", "recurs")
    )


def _extract_anchors(
    batch: pa.RecordBatch, window: int, anchor_words: int, chunk_size: int
) -> Columns:
    """Return the span covering each anchor's windows per chunk. ``recurs`` flags anchors in several chunks of a text."""
    words = Words(batch["text"])
    min_hashes = words.sequence_hashes(
        np.arange(len(words.starts) - anchor_words + 1), anchor_words
    )
    covered = 1
    hashes_per_window = window - anchor_words + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    n_windows = np.maximum(words.counts - window + 1, 0)
    rows = ragged.row_indices(n_windows)
    positions = ragged.concat_ranges(words.bounds[:-1], n_windows)
    anchors = min_hashes[positions]
    chunk_ids = ragged.concat_ranges(0, n_windows) // chunk_size

    # Adjacent windows usually share an anchor, so sort runs of equal anchors rather than individual windows.
    runs = ragged.run_starts(rows, anchors, chunk_ids)
    order = np.argsort(anchors[runs], kind="stable")
    last_positions = np.maximum.reduceat(positions, runs)[order]
    runs = runs[order]
    groups = ragged.run_starts(rows[runs], anchors[runs], chunk_ids[runs])
    first_windows = runs[groups]
    rows = rows[first_windows]
    n_chunks = np.diff(
        ragged.run_starts(rows, anchors[first_windows]), append=len(first_windows)
    )
    bases = batch["base"].to_numpy()[rows]
    shift = bases - words.bounds[rows]
    return {
        "anchor": anchors[first_windows].view(np.int64),
        "doc_id": batch["doc_id"].take(rows),
        "base": bases,
        "start": positions[first_windows] + shift,
        "stop": np.maximum.reduceat(last_positions, groups) + window + shift,
        "recurs": np.repeat(n_chunks > 1, n_chunks),
    }


def _select_broadcast_sources(
    leads: DataFrame, window: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Assign negative shard ids to the sources with the most candidates per word, within the broadcast budget."""
    extent = F.max("source_stop") - F.min("source_start")
    sources = leads.groupBy("source_id", "source_base").agg(
        extent.alias("words"), F.count("*").alias("leads")
    )
    ranked = sources.orderBy(
        F.desc(F.col("leads") / F.col("words")), "source_id", "source_base"
    )
    selected = {"source_id": [], "source_base": [], "shard": []}
    used_words = 0
    for source in ranked.limit(broadcast_words // window).collect():
        if used_words + source.words <= broadcast_words:
            selected["source_id"].append(source.source_id)
            selected["source_base"].append(source.source_base)
            selected["shard"].append(-1 - used_words // shard_words)
            used_words += source.words
    return create_local_dataframe(
        leads.sparkSession, "source_id long, source_base long, shard int", **selected
    )


def _passages(texts: DataFrame, leads: DataFrame) -> DataFrame:
    """Extract the query and reference passages of the candidate matches once per shard, merging overlapping spans."""
    queries = leads.selectExpr(
        "shard", "false AS is_reference", "doc_id", "base", "start", "stop"
    )
    references = leads.selectExpr(
        "shard", "true", "source_id", "source_base", "source_start", "source_stop"
    )
    span_lists = queries.union(references).groupBy(
        "doc_id", "base", F.expr(f"shard div {_SHARDS_PER_LIST} AS list")
    )
    span_lists = span_lists.agg(
        F.collect_set(F.struct("start", "stop", "shard", "is_reference")).alias("spans")
    )
    running_count = F.sum(F.size("spans")).over(
        Window.partitionBy("doc_id", "base").orderBy("list")
    )
    grouped = span_lists.withColumn(
        "cut", F.floor(running_count / _SPANS_PER_CUT)
    ).groupBy("doc_id", "base", "cut")
    span_groups = grouped.agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def extract_passages(batch):
        words = Words(batch["text"])
        bases = batch["base"].to_numpy()
        rows, starts, stops, shards, is_reference = _flatten_spans(
            batch["spans"], bases, words.counts
        )
        group_keys = (2 * shards.astype(np.int64) + is_reference) * len(batch) + rows
        _, first_indices, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        group_ids, starts, stops = ragged.merge_spans(
            first_indices[group_ids], starts, stops
        )
        rows = rows[group_ids]
        return {
            "shard": shards[group_ids],
            "is_reference": is_reference[group_ids],
            "doc_id": batch["doc_id"].take(rows),
            "base": bases[rows] + starts,
            "text": words.passages(
                words.bounds[rows] + starts, words.bounds[rows] + stops
            ),
        }

    return map_slices(
        texts.join(span_groups, ["doc_id", "base"]), extract_passages, _PASSAGES
    )


def _build_automaton(references: pa.RecordBatch) -> SuffixAutomaton:
    passages = sorted(
        set(zip(references["doc_id"].to_pylist(), references["text"].to_pylist()))
    )
    return SuffixAutomaton.build((doc_id, text.split()) for doc_id, text in passages)


def _match_passages(
    passages: pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    window: int,
) -> Columns:
    """Split each passage into runs of matched and unmatched windows, using its shard's automaton."""
    results = {"doc_id": [], "start": [], "stop": [], "text": []}
    for passage in passages.to_pylist():
        words = passage["text"].split()
        match_lengths = get_automaton(passage["shard"]).matching_statistics(
            words, passage["doc_id"]
        )
        is_repeated = np.array(match_lengths[window - 1 :]) >= window
        starts = ragged.run_starts(is_repeated).tolist()
        for start, next_start in zip(starts, [*starts[1:], len(is_repeated)]):
            stop = next_start + window - 1
            results["doc_id"].append(passage["doc_id"])
            results["start"].append(passage["base"] + start)
            results["stop"].append(passage["base"] + stop)
            results["text"].append(
                None if is_repeated[start] else b" ".join(words[start:stop])
            )
    return results


def _flatten_spans(
    spans: pa.ListArray, bases: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return each span's row index and fields, with offsets relative to the row and clipped to its word count."""
    rows = ragged.row_indices(spans.value_lengths().fill_null(0).to_numpy())
    starts, stops, *other_fields = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten().flatten()
    )
    starts, stops = starts - bases[rows], np.minimum(stops - bases[rows], counts[rows])
    return [values[starts < stops] for values in (rows, starts, stops, *other_fields)]


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words, n_rows = Words(batch["text"]), len(batch)
    rows, starts, stops = ragged.merge_spans(
        *_flatten_spans(batch["spans"], np.zeros(n_rows, np.int64), words.counts)
    )
    text_ends = words.text_bounds[1:] - 1
    byte_starts = words.starts[words.bounds[rows] + starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[words.bounds[rows] + stops],
        text_ends[rows],
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    for byte_start, byte_stop in zip(byte_starts, byte_stops):
        keep_mask[byte_start:byte_stop] = False
    span_bounds = np.searchsorted(rows, np.arange(n_rows + 1))
    lengths = (
        np.diff(words.text_bounds)
        - 1
        - ragged.reduce_rows(np.add, byte_stops - byte_starts, span_bounds)
    )
    texts = ragged.binary_array(
        words.data[keep_mask], ragged.lengths_to_bounds(lengths)
    ).view(pa.large_string())
    return {
        "text": pc.if_else(batch["text"].is_valid(), texts, None),
        "n_words": words.counts,
        "n_removed": ragged.reduce_rows(np.add, stops - starts, span_bounds),
        "removed_spans": ragged.struct_lists(n_rows, rows, start=starts, stop=stops),
    }
