"""Test that a job's total model broadcast size is bounded, regardless of the number of iterations and fits."""

from __future__ import annotations

from threading import Lock

import pytest

from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from topicloom.functions.topics import explode_topics
from topicloom.model import LdaSettings, TopicModel
from topicloom.operators.evaluation import trace_convergence
from topicloom.operators.records import with_terms
from topicloom.operators.training import TrainingRun, fit_with_mixtures
from topicloom.plans import enrichment, training
from topicloom.sources.logs import LogSource
from topicloom.sources.models import build_catalog_path
from topicloom.sources.tables import Tables

SETTINGS = LdaSettings(num_topics=3, alpha=1.1, beta=1.1)
# Large enough for two three-topic models of the sample logs, but not for three.
BROADCAST_LIMIT_BYTES = 30_000


@pytest.fixture
def tables(spark, odd) -> Tables:
    return Tables(spark, odd.folder)


@pytest.fixture
def gathered(monkeypatch) -> dict[TopicModel, int]:
    """Record each broadcast model's size in bytes, capping a job's training broadcasts at ``BROADCAST_LIMIT_BYTES``."""
    original_broadcast = TopicModel.broadcast
    sizes = {}
    lock = Lock()

    def broadcast_and_record_size(model):
        with lock:
            broadcast_var = original_broadcast(model)
            sizes[model] = sum(array.nbytes for array in broadcast_var.value)
        return broadcast_var

    monkeypatch.setattr(
        "topicloom.operators.training.MAX_JOB_BROADCAST_BYTES",
        BROADCAST_LIMIT_BYTES,
        raising=False,
    )
    monkeypatch.setattr(TopicModel, "broadcast", broadcast_and_record_size)
    return sizes


def test_dictionary_training_iterations_share_broadcast_limit(
    tables, gathered, tmp_path
):
    training.train_on_dictionary(tables.log, str(tmp_path / "model"), SETTINGS, 3)
    assert sum(gathered.values()) <= BROADCAST_LIMIT_BYTES


def test_train_then_predict_broadcasts_only_saved_model_when_over_limit(
    tables, gathered, tmp_path
):
    output, model, quarantine = (
        str(tmp_path / name) for name in ("output", "model", "quarantine")
    )
    enrichment.train_then_predict(
        tables.log, tables.feed, output, model, SETTINGS, 3, quarantine=quarantine
    )
    assert len(gathered) == 1


def test_training_records_join_mixtures_without_broadcast(spark):
    with TrainingRun(
        spark.range(20).selectExpr("id", "array(id, id % 3) AS terms"),
        SETTINGS,
        start=7,
    ) as run:
        run.step()
        assert "Broadcast" not in get_query_plan(run.mixtures())
        assert_same_rows(
            run.mixtures().select("id", "n_tokens"),
            [(record_id, 2) for record_id in range(20)],
        )


def test_hashed_training_iterations_share_broadcast_limit(tables, gathered, tmp_path):
    training.train_model(tables.log, str(tmp_path / "model"), SETTINGS, 3)
    assert sum(gathered.values()) <= BROADCAST_LIMIT_BYTES


def test_daily_models_share_broadcast_limit(tables, gathered, tmp_path):
    lines = tables.log.lines.selectExpr(
        "record_id", "line", "explode(array(1, 2, 3)) AS n"
    )
    daily_lines = lines.selectExpr(
        "record_id * 4 + n AS record_id",
        "line",
        "'bids/2024-02-0' || n || '/00/log' AS file_path",
    )
    training.train_daily_models(
        LogSource(daily_lines),
        build_catalog_path(tables.folder, "coarse"),
        str(tmp_path),
        SETTINGS,
        1,
    )
    assert sum(gathered.values()) <= BROADCAST_LIMIT_BYTES


def test_convergence_trace_stays_within_broadcast_limit(tables, gathered):
    trace = trace_convergence(
        with_terms(tables.log.records(), SETTINGS),
        SETTINGS,
        7,
        2,
        min_gain_per_token=0.0,
    )
    assert trace.count() == 3 and sum(gathered.values()) <= BROADCAST_LIMIT_BYTES


def test_large_initial_model_is_not_broadcast_for_small_corpus(
    spark, gathered, monkeypatch
):
    def compute_mixtures():
        initial_model = TopicModel(
            SETTINGS,
            spark.range(2000).selectExpr(
                "id AS term", "array(1D, id, id % 5) AS weights"
            ),
        )
        fit = fit_with_mixtures(
            spark.range(20).selectExpr("id", "array(id, id % 3) AS terms"),
            SETTINGS,
            1,
            initial_model,
        )
        return collect_rows(explode_topics(fit.mixtures, "id", weight="topic_weights"))

    sharded_mixtures = compute_mixtures()
    assert not gathered
    monkeypatch.undo()
    assert_same_rows(sharded_mixtures, compute_mixtures())


def test_retraining_stays_within_broadcast_limit_across_checkpoints(
    tables, gathered, tmp_path
):
    paths = (
        build_catalog_path(tables.folder, "coarse"),
        str(tmp_path / "model"),
        str(tmp_path / "progress"),
    )
    training.retrain(tables.log, *paths, SETTINGS, 3, save_every=1)
    assert sum(gathered.values()) <= BROADCAST_LIMIT_BYTES


def test_explore_topics_stays_within_broadcast_limit(tables, gathered, tmp_path):
    training.explore_topics(
        tables.log, quarantine=str(tmp_path / "quarantine"), iterations=3
    )
    assert sum(gathered.values()) <= BROADCAST_LIMIT_BYTES
