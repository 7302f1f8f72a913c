"""Tests for large-vocabulary training: no pass collects the model to the driver, and results match the broadcast path."""

from __future__ import annotations

import pytest

from tests.comparing import QUERIES, assert_same_rows, collect_rows
from topicloom.model import TopicModel
from topicloom.operators.training import TrainingRun

# Number of fully trained models that each query broadcasts for scoring.
SCORING_MODELS = {
    "fit_topics_on_dictionary": 0,
    "tune_topic_model": 6,
    "train_then_predict": 1,
    "fit_topics": 0,
    "train_daily_models": 0,
    "training_convergence": 0,
    "training_mixtures": 0,
    "retrain_from_model": 0,
    "doc_topics": 0,
    "explore_topics": 0,
}


@pytest.mark.parametrize("name", SCORING_MODELS)
def test_only_scoring_models_are_broadcast(spark, odd, monkeypatch, name):
    run_to = TrainingRun.run_to
    broadcast = TopicModel.broadcast
    broadcast_models = set()
    # Two iterations are enough because later passes use the same code path.
    monkeypatch.setattr(
        TrainingRun, "run_to", lambda run, iterations: run_to(run, min(iterations, 2))
    )
    expected = collect_rows(QUERIES[name](spark, odd.folder))
    monkeypatch.setattr(
        "topicloom.operators.training.MAX_PASS_BROADCAST_BYTES", 0, raising=False
    )
    monkeypatch.setattr(
        TopicModel,
        "broadcast",
        lambda model: broadcast_models.add(model) or broadcast(model),
    )
    assert_same_rows(QUERIES[name](spark, odd.folder), expected)
    assert len(broadcast_models) == SCORING_MODELS[name]
