"""Tests for sharded training, used when the model is too large to broadcast on every iteration."""

from __future__ import annotations

import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.comparing import assert_same_rows, collect_rows
from topicloom.functions.topics import explode_topics
from topicloom.model import LdaSettings, TopicModel
from topicloom.operators import training
from topicloom.operators.training import (
    CheckpointConfig,
    TrainingRun,
    fit_model,
    fit_with_mixtures,
)
from topicloom.session import create_local_dataframe
from topicloom.sources.models import WEIGHTS_SCHEMA
from topicloom.storage.scratch import get_scratch_root

SETTINGS = LdaSettings(num_topics=2, alpha=1.5, beta=1.1, num_terms=4096)


def create_corpus_df(spark):
    return spark.range(0, 600, 1, 6).selectExpr(
        "id", "array(id, id, id + 1, 1000 + id % 7) AS terms"
    )


def collect_weight_rows(model: TopicModel):
    return collect_rows(explode_topics(model.weights, "term", weight="weights"))


def force_model_sharding(monkeypatch):
    monkeypatch.setattr(training, "MAX_PASS_BROADCAST_BYTES", 0, raising=False)
    monkeypatch.setattr(training, "MAX_TOKENS_PER_TASK", 500)
    monkeypatch.setattr("topicloom.operators.term_sums.PIECE_CELLS", 64, raising=False)
    monkeypatch.setattr(
        TopicModel, "broadcast", lambda _: pytest.fail("the model was gathered")
    )


@pytest.mark.parametrize("from_model", [False, True])
def test_sharded_fit_matches_broadcast_fit(spark, monkeypatch, from_model):
    # The initial model has its own prior and a term absent from the corpus. Most tasks see none of its terms.
    weights_df = create_local_dataframe(
        spark, WEIGHTS_SCHEMA, term=[3, 2000], weights=[[900.0, 1.0], [5.0, 70.0]]
    )
    model_or_seed = (
        TopicModel(LdaSettings(2, 3.0, 4.0, 4096), weights_df) if from_model else 7
    )
    broadcast_fit = fit_with_mixtures(
        create_corpus_df(spark), SETTINGS, 2, model_or_seed
    )
    force_model_sharding(monkeypatch)
    sharded_fit = fit_with_mixtures(create_corpus_df(spark), SETTINGS, 2, model_or_seed)
    assert_same_rows(
        collect_weight_rows(sharded_fit.model), collect_weight_rows(broadcast_fit.model)
    )
    assert_same_rows(
        *(
            explode_topics(fit.mixtures, "id", weight="topic_weights")
            for fit in (sharded_fit, broadcast_fit)
        )
    )


def test_training_keeps_only_last_iteration_on_disk_and_resumes_from_checkpoint(
    spark, monkeypatch, tmp_path
):
    expected_rows = collect_weight_rows(
        fit_model(create_corpus_df(spark), SETTINGS, 3, start=7)
    )
    force_model_sharding(monkeypatch)
    scratch_root = Path(urlparse(get_scratch_root(spark)).path)
    checkpoint_config = CheckpointConfig(str(tmp_path), "key", save_every=2)
    with TrainingRun(create_corpus_df(spark), SETTINGS, 7, checkpoint_config) as run:
        run.run_to(1)
        assert len(list(scratch_root.glob("passes-*/*"))) == 2 and not list(
            scratch_root.glob("passes-*/*/kind=sums")
        )
        run.step()
    with TrainingRun(create_corpus_df(spark), SETTINGS, 7, checkpoint_config) as run:
        assert run.iteration == 2
        run.step()
        assert_same_rows(collect_weight_rows(run.model), expected_rows)
    assert not list(scratch_root.glob("passes-*/*"))


@pytest.mark.parametrize(("repeats", "waves"), [(1, 1), (6, 2)])
def test_task_count_exceeds_core_count_only_when_corpus_is_large_relative_to_model(
    spark, monkeypatch, repeats, waves
):
    num_cores = spark.sparkContext.defaultParallelism
    corpus_df = spark.range(0, num_cores * repeats, 1, num_cores).selectExpr(
        "sequence(0L, 1999L) AS terms"
    )
    expected_rows = collect_weight_rows(fit_model(corpus_df, SETTINGS, 1, start=7))
    force_model_sharding(monkeypatch)
    with TrainingRun(corpus_df, SETTINGS, 7) as run:
        run.run_to(1)
        assert run.n_tasks == waves * num_cores
        assert_same_rows(collect_weight_rows(run.model), expected_rows)
