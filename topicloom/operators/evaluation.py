"""Evaluate model fit on held-out traffic, and on the training corpus during training."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.hashing import string_hash
from topicloom.model import LdaSettings, TopicModel
from topicloom.operators.em_pass import ModelOrSeed
from topicloom.operators.records import with_terms
from topicloom.operators.scoring import with_completion_score
from topicloom.operators.training import TrainingRun, check_iterations
from topicloom.operators.vocabulary import total
from topicloom.session import create_local_dataframe
from topicloom.storage.scratch import materialize

# Size of one term id in a broadcast hash table.
BROADCAST_TERM_BYTES = 64
SALTS = 4096


def perplexity(
    corpus: DataFrame, model: TopicModel, *group_cols: str, known_only: bool = False
) -> DataFrame:
    """Return the held-out token count ``n_scored`` and ``perplexity`` (null if no tokens are scored) per group."""
    scored = with_completion_score(
        corpus.select(*group_cols, "terms"), model, known_only
    )
    mean_score = F.try_divide(F.sum("log_score"), F.sum("n_scored"))
    return scored.groupBy(*group_cols).agg(
        total("n_scored").alias("n_scored"), F.exp(-mean_score).alias("perplexity")
    )


def compare_perplexity(
    records: DataFrame, models: Mapping[str, TopicModel], day_col: str
) -> DataFrame:
    """Compute ``perplexity`` per ``model_name`` and day. Records are parsed and hashed once per bucket count."""
    corpora, reports = {}, []
    for name, model in models.items():
        num_buckets = model.settings.num_buckets
        if num_buckets not in corpora:
            corpora[num_buckets] = materialize(
                with_terms(records, model.settings, day_col)
            )
        reports.append(
            perplexity(corpora[num_buckets], model, day_col).select(
                F.lit(name).alias("model_name"), "*"
            )
        )
    return reduce(DataFrame.union, reports)


def flag_known_tokens(tokens: DataFrame, **models: TopicModel) -> DataFrame:
    """Add a boolean column per named model, indicating whether the token's bucket is in its vocabulary.

    ``tokens`` must have ``record_id`` and ``keyword`` columns.
    """
    hashed = tokens.withColumn(
        "hash", F.when(F.col("keyword").isNotNull(), string_hash(F.col("keyword")))
    )
    flagged = salted = hashed.withColumn(
        "salt", F.pmod(F.hash("record_id"), F.lit(SALTS))
    )
    for name, model in models.items():
        term = F.pmod("hash", F.lit(model.settings.num_buckets)).cast("long")
        vocab = model.weights.select("term", F.lit(True).alias(name))
        join_keys = ["term"]
        if model.fits_budget(BROADCAST_TERM_BYTES * len(models)):
            vocab = F.broadcast(vocab)
        else:
            # Salt the join to spread hot buckets across tasks. Replicate model terms only for the salts that occur.
            vocab = (
                salted.select(term.alias("term"), "salt").distinct().join(vocab, "term")
            )
            join_keys = ["term", "salt"]
        flagged = flagged.withColumn("term", term).join(vocab, join_keys, "left")
    return flagged.fillna(False, list(models)).drop("hash", "salt", "term")


def compute_coverage(
    records: DataFrame, models: Mapping[str, TopicModel], day_col: str
) -> DataFrame:
    """Count records, tokens, unknown tokens, unknown keywords and records with no known token, per model and day."""
    tokens = records.select(
        "record_id", day_col, F.explode_outer("keywords").alias("keyword")
    )
    models_by_flag = {f"known_{i}": model for i, model in enumerate(models.values())}

    # Both counts are aggregated to a few rows per day, one per flag combination, before being exploded per model.
    flagged = flag_known_tokens(tokens, **models_by_flag)
    by_record = flagged.groupBy("record_id", day_col).agg(
        *(F.bool_or(flag).alias(flag) for flag in models_by_flag)
    )
    record_counts = by_record.groupBy(day_col, *models_by_flag).agg(
        F.count(F.lit(1)).alias("records")
    )
    keywords = tokens.groupBy(day_col, "keyword").agg(
        F.count("keyword").alias("n"), F.min("record_id").alias("record_id")
    )
    by_keyword = flag_known_tokens(keywords, **models_by_flag)
    keyword_counts = by_keyword.groupBy(day_col, *models_by_flag).agg(
        F.count("keyword").alias("keywords"), F.sum("n").alias("tokens")
    )
    per_model = F.explode(
        F.map_from_arrays(
            F.lit(list(models)).cast("array<string>"), F.array(*models_by_flag)
        )
    )
    counts = record_counts.unionByName(keyword_counts, allowMissingColumns=True)
    is_unknown = ~F.col("known").cast("boolean")
    return (
        counts.select("*", per_model.alias("model_name", "known"))
        .groupBy("model_name", day_col)
        .agg(
            total("records").alias("n_records"),
            total("tokens").alias("n_tokens"),
            total(F.when(is_unknown, F.col("tokens"))).alias("n_unknown_tokens"),
            total(F.when(is_unknown, F.col("keywords"))).alias("n_unknown_keywords"),
            total(F.when(is_unknown, F.col("records"))).alias("n_blind_records"),
        )
    )


def trace_convergence(
    corpus: DataFrame,
    settings: LdaSettings,
    init: ModelOrSeed,
    max_iterations: int,
    min_gain_per_token: float,
) -> DataFrame:
    """Train until convergence or ``max_iterations``; return ``log_likelihood`` and ``objective`` per ``iteration``.

    The objective is the log posterior that EM maximizes, so it never decreases. Each pass yields the likelihood of
    its input state, so training runs one pass ahead of the reported iteration.
    """
    check_iterations(max_iterations)
    likelihoods, objectives = [], []
    with TrainingRun(corpus, settings, init, n_passes=max_iterations + 2) as training:
        training.step()
        min_gain = min_gain_per_token * training.model.topic_totals.sum()
        for iteration in range(max_iterations + 1):
            log_topics = _sum_log_probabilities(training.model)
            training.step()
            sums = training.cache_blocks().agg(
                total("log_likelihood"), total("log_mixtures")
            )
            log_likelihood, log_mixtures = sums.first()
            likelihoods.append(log_likelihood)
            objectives.append(
                log_likelihood
                + (settings.alpha - 1) * log_mixtures
                + (settings.beta - 1) * log_topics
            )
            if iteration > 0 and objectives[-1] - objectives[-2] <= min_gain:
                break
    return create_local_dataframe(
        corpus.sparkSession,
        "iteration int, log_likelihood double, objective double",
        iteration=range(len(objectives)),
        log_likelihood=likelihoods,
        objective=objectives,
    )


def _sum_log_probabilities(model: TopicModel) -> float:
    """Sum ln p(term | k) over all V terms and K topics, as a zero-weight baseline plus a correction for the weights."""
    smoothing = model.settings.beta - 1
    num_terms = model.settings.num_terms
    if model.fits_broadcast:
        correction = np.log1p(model.broadcast().value[1] / smoothing).sum()
    else:
        weights = model.weights.select(F.explode("weights").alias("weight"))
        correction = weights.agg(total(F.log1p(F.col("weight") / smoothing))).first()[0]
    return (
        correction
        + num_terms
        * np.log(smoothing / (model.topic_totals + num_terms * smoothing)).sum()
    )
