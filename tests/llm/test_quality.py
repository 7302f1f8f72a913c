"""Test the quality classifier on synthetic texts. Low-quality examples are deliberately corrupted."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    create_df,
    with_conflicting_columns,
)
from topicloom.llm.quality import Ftrl, fit_quality, score_quality

LABELS_SCHEMA = "doc_id long, label int"


def test_ftrl_without_regularization_matches_adagrad():
    rng = np.random.default_rng(1)
    optimizer = Ftrl(alpha=0.3, beta=1, l1=0, l2=0)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_gradient_sum = np.zeros(4)
    for features, label in zip(rng.normal(size=(50, 4)), rng.integers(2, size=50)):
        optimizer.learn(state, np.arange(4), features, label)
        gradient = (1 / (1 + np.exp(-weights @ features)) - label) * features
        squared_gradient_sum += gradient**2
        weights -= 0.3 / (1 + np.sqrt(squared_gradient_sum)) * gradient
    assert optimizer.weights(*state) == pytest.approx(weights)
    assert not Ftrl(l1=1000).weights(*state).any()


def test_learns_word_order_and_shape_features_regardless_of_partitioning(spark):
    rng = random.Random(1)

    def generate_text(kind):
        words = generate_words(rng, rng.randint(10, 40), 200)
        repeated_words = [word for word in words for _ in range(3)]
        scrambled_words = words + ["order", "good", "in"] * 5
        return " ".join(
            [repeated_words, scrambled_words, words + ["in", "good", "order"] * 5][
                min(kind, 2)
            ]
        )

    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*(generate_text(doc_id % 4) for doc_id in range(800)), *EDGE_CASE_TEXTS],
        )
    )
    edge_case_labels = [(None, 1), (2, None), (3, 1)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 4 > 1)) for doc_id in range(600)] + edge_case_labels,
    )
    weights = fit_quality(docs_df, labels_df, max_rows=500, shard_rows=200)
    repartitioned_weights = fit_quality(
        docs_df.repartition(5), labels_df, max_rows=500, shard_rows=200
    )
    np.testing.assert_allclose(repartitioned_weights, weights, atol=1e-6)
    rows = collect_by_id(score_quality(docs_df, weights))
    assert all(
        (rows[doc_id].score > 0.5) == (doc_id % 4 > 1) for doc_id in range(600, 800)
    )
    assert (
        all(0 <= row.score <= 1 for row in rows.values())
        and rows[800].score == rows[801].score
    )


def test_handles_empty_labels_and_documents(spark):
    untrained_weights = fit_quality(
        documents(spark, ["a"]), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        score_quality(documents(spark, ["a"]), untrained_weights).first().score == 0.5
    )
    assert score_quality(documents(spark, []), untrained_weights).collect() == []
