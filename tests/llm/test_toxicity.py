"""Test toxic passage detection on synthetic texts, with nonsense words as placeholders for abusive language."""

from __future__ import annotations

import random
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    create_df,
    with_conflicting_columns,
)
from topicloom.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity

LABELS_SCHEMA = "doc_id long, label int"
TOXIC_WORDS = ("grawlix", "quimp", "nittle", "jarn")


def brute_force_maximal_segments(scores, start, stop):
    """Find the shortest maximum-sum segment, then recurse on both sides until no positive segment remains."""
    candidates = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, stop)
        for j in range(i + 1, stop + 1)
    ]
    best_sum, _, best_start, best_stop = max(candidates, default=(0, 0, 0, 0))
    if best_sum <= 0:
        return []
    return [
        *brute_force_maximal_segments(scores, start, best_start),
        (best_start, best_stop, best_sum),
        *brute_force_maximal_segments(scores, best_stop, stop),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_steps = [
        (position, prefix_sums[position], prefix_sums[position + 1])
        for position, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == brute_force_maximal_segments(
        scores, 0, len(scores)
    )


def test_detects_toxic_passages_at_any_position_without_flagging_edge_cases(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        words = generate_words(rng, 150, 800) + rng.choices(
            TOXIC_WORDS, k=3 * (doc_id % 8 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    labels = [
        (doc_id, int(doc_id % 8 == 0)) for doc_id in range(400 + len(EDGE_CASE_TEXTS))
    ] + [(None, 1), (1, None), (2, 0)]
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS])),
        create_df(spark, LABELS_SCHEMA, labels),
    )

    clean_doc = generate_words(rng, 30_000, 800)
    toxic_doc = [
        *clean_doc[:100],
        *TOXIC_WORDS,
        *clean_doc[100:],
        "GRAWLIX,",
        "w1",
        "quimp!",
    ]
    test_df = documents(
        spark, [" ".join(toxic_doc), " ".join(clean_doc), *EDGE_CASE_TEXTS]
    )
    rows = collect_by_id(score_toxicity(with_conflicting_columns(test_df), model))
    toxic_row = rows.pop(0)
    assert toxic_row.score > 0.9 and [
        passage[:2] for passage in toxic_row.passages
    ] == [(100, 104), (30_004, 30_007)]
    assert all(
        0 <= row.score < 0.1 and not row.passages and row.label == "extra"
        for row in rows.values()
    )


def test_handles_single_class_and_empty_inputs(spark):
    docs_df = documents(spark, ["a b", "c d"])
    untrained_model = fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, []))
    assert [
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    ] == [0, 0]
    assert (
        score_toxicity(
            docs_df,
            fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, [(0, 0), (1, 0)])),
        )
        .first()
        .score
        < 0.3
    )
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []
