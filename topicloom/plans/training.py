"""Jobs that train and save models.

Restartable jobs save each model with a run key derived from all of its inputs and settings. A restart skips models
with a matching key and trains the rest, so it never reuses a model trained on different input or settings.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.hashing import DEFAULT_BUCKETS, fingerprint
from topicloom.functions.lines import require_folder_date
from topicloom.model import LdaSettings, TopicModel
from topicloom.operators.corpus import encode_records, build_indexed_dictionary
from topicloom.operators.records import with_terms
from topicloom.operators.training import DEFAULT_SEED, CheckpointConfig, fit_model
from topicloom.plans.restarts import (
    fingerprint_content,
    is_trained,
    fingerprint_model,
    run_key,
)
from topicloom.session import run_concurrently
from topicloom.sources.logs import LogSource
from topicloom.sources.models import (
    WEIGHTS_SCHEMA,
    check_model_path,
    load_model,
    get_model_input_paths,
    save_model,
    get_weights_folder,
)
from topicloom.storage.files import join_path
from topicloom.storage.scratch import scratch_table


def train_model(
    source: LogSource,
    model_path: str,
    settings: LdaSettings,
    iterations: int,
    seed: int = DEFAULT_SEED,
) -> TopicModel:
    """Fit and save a randomly initialized model over hash buckets. The result is deterministic for a given seed."""
    source.check_outputs(model_path)
    check_model_path(source.spark, model_path)
    model = fit_model(
        with_terms(source.spread_records(), settings), settings, iterations, seed
    )
    return save_model(model, model_path, {"iterations": iterations, "seed": seed})


def explore_topics(
    source: LogSource,
    *,
    quarantine: str | None,
    num_topics: int = 3,
    iterations: int = 20,
    num_buckets: int = DEFAULT_BUCKETS,
    seed: int = DEFAULT_SEED,
) -> TopicModel:
    """Fit a small exploratory model with default priors and return it without saving."""
    settings = LdaSettings.with_default_priors(num_topics, num_buckets)
    source.check_outputs(quarantine)
    source.screen(quarantine)
    return fit_model(
        with_terms(source.spread_records(), settings), settings, iterations, seed
    )


def train_on_dictionary(
    source: LogSource,
    model_path: str,
    settings: LdaSettings,
    iterations: int,
    seed: int = DEFAULT_SEED,
) -> TopicModel:
    """Fit a model with one term per keyword and save it with its ``dictionary`` attached.

    The dictionary size overrides the number of terms in ``settings``.
    """
    source.check_outputs(model_path)
    check_model_path(source.spark, model_path)
    records = source.pinned().records()
    dictionary = build_indexed_dictionary(records)
    settings = replace(settings, num_terms=max(dictionary.count(), 1), hashed=False)
    model = fit_model(encode_records(records, dictionary), settings, iterations, seed)
    return save_model(
        model,
        model_path,
        {"iterations": iterations, "seed": seed},
        {"dictionary": dictionary},
    )


def retrain(
    source: LogSource,
    base_model_path: str,
    model_path: str,
    checkpoint_path: str,
    settings: LdaSettings,
    iterations: int,
    save_every: int = 5,
) -> TopicModel:
    """Warm-start training from a saved model, preserving its topic indices, and save the result separately.

    State is checkpointed to ``checkpoint_path`` every ``save_every`` iterations, and a restart resumes from there.
    """
    spark = source.spark
    source.check_outputs(
        model_path,
        checkpoint_path,
        other_inputs=get_model_input_paths(spark, base_model_path),
    )
    check_model_path(spark, model_path)
    base_model = load_model(spark, base_model_path, settings.num_topics)
    corpus = with_terms(source.spread_records(), settings)
    key = run_key(
        settings,
        iterations,
        fingerprint_model(base_model),
        fingerprint_content(corpus, "terms"),
    )
    if is_trained(spark, model_path, key):
        return load_model(spark, model_path)
    model = fit_model(
        corpus,
        settings,
        iterations,
        base_model,
        CheckpointConfig(checkpoint_path, key, save_every),
    )
    return save_model(model, model_path, {"iterations": iterations, "run_key": key})


def daily_model_path(root: str, day: date) -> str:
    return join_path(root, f"folder_day={day}")


def train_daily_models(
    source: LogSource,
    base_model_path: str,
    root: str,
    settings: LdaSettings,
    iterations: int,
) -> DataFrame:
    """Train one model per ``folder_day``, each warm-started from the same model so that topics are comparable.

    The logs are parsed once and partitioned by day, so each fit reads only its own partition. Returns the saved
    weights for all days as ``folder_day``, ``term`` and ``weights``.
    """
    spark = source.spark
    source.check_outputs(
        root, other_inputs=get_model_input_paths(spark, base_model_path)
    )
    base_model = load_model(spark, base_model_path, settings.num_topics)
    base_fingerprint = fingerprint_model(base_model)
    day = require_folder_date(F.col("file_path")).alias("folder_day")
    corpus = with_terms(source.spread_records(), settings, day).where("size(terms) > 0")
    corpus = scratch_table(corpus, "daily-corpus", "folder_day")
    daily_fingerprints = dict(
        corpus.groupBy("folder_day").agg(fingerprint("terms")).collect()
    )

    def train_day(day: date) -> str:
        path = daily_model_path(root, day)
        key = run_key(settings, iterations, base_fingerprint, daily_fingerprints[day])
        if not is_trained(spark, path, key):
            records = corpus.where(F.col("folder_day") == day)
            model = fit_model(
                records,
                settings,
                iterations,
                base_model,
                n_fits=len(daily_fingerprints),
            )
            save_model(model, path, {"iterations": iterations, "run_key": key})
        return get_weights_folder(spark, path)

    paths = run_concurrently(
        spark,
        train_day,
        sorted(daily_fingerprints),
        corpus.rdd.getNumPartitions() / max(len(daily_fingerprints), 1),
    )
    reader = spark.read.schema(f"{WEIGHTS_SCHEMA}, folder_day date")
    return (reader.option("basePath", root) if paths else reader).parquet(*paths)
