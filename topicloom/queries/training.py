"""Topic model training queries. Models and other outputs go to new directories under the checkpoint directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.lines import extract_lowercase_words
from topicloom.functions.topics import format_flags, explode_topics
from topicloom.model import LdaSettings
from topicloom.operators.enrichment import append_flags, join_mixtures
from topicloom.operators.evaluation import trace_convergence
from topicloom.operators.inspection import weight_rows
from topicloom.operators.records import with_terms
from topicloom.operators.training import FitResult, fit_with_mixtures
from topicloom.plans import enrichment, selection, training, updating
from topicloom.queries.common import COARSE, LIVE, term_bucket
from topicloom.sources.logs import repartition_if_needed
from topicloom.sources.models import build_catalog_path, load_attachment
from topicloom.sources.tables import Tables
from topicloom.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

WEAK_PRIORS = LdaSettings(num_topics=20, alpha=1.1, beta=1.1)
DEFAULT_PRIORS = LdaSettings.with_default_priors(num_topics=20)
STRONG_PRIORS = LdaSettings(num_topics=20, alpha=5.0, beta=5.0)
# Random initialization needs more iterations than a warm start from a saved model.
COLD_ITERATIONS, WARM_ITERATIONS = 30, 10


def train_and_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the training job on the archive for one iteration, and return each line with its weights and flags."""
    weights_path = new_scratch_path(spark, "weights")
    enrichment.train_and_enrich(
        Tables(spark, sf_dir).log,
        new_scratch_path(spark, "enriched"),
        new_scratch_path(spark, "model"),
        STRONG_PRIORS,
        iterations=1,
        quarantine=new_scratch_path(spark, "quarantine"),
        weights_output=weights_path,
    )
    enriched = append_flags(spark.read.parquet(weights_path))
    return enriched.select(
        F.col("line").alias("record_line"), "n_tokens", "topic_weights", "enriched_line"
    )


def train_then_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the archive, save and reload the model, and flag the new records with it."""
    tables = Tables(spark, sf_dir)
    flagged = enrichment.train_then_predict(
        tables.log,
        tables.feed,
        new_scratch_path(spark, "enriched"),
        new_scratch_path(spark, "model"),
        WEAK_PRIORS,
        COLD_ITERATIONS,
        quarantine=new_scratch_path(spark, "quarantine"),
    )
    return flagged.select(
        "record_id", "n_tokens", "n_known", format_flags(F.col("flags")).alias("flags")
    )


def explore_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a three-topic model with default priors and return its topic-term matrix."""
    model = training.explore_topics(
        Tables(spark, sf_dir).log, quarantine=new_scratch_path(spark, "quarantine")
    )
    log.info(
        "learned %d topics over a vocabulary of %d buckets",
        model.settings.num_topics,
        model.settings.num_terms,
    )
    return weight_rows(model.weights, term_bucket())


def fit_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a 20-topic model from scratch, save it, and return its topic-term matrix."""
    model = training.train_model(
        Tables(spark, sf_dir).log,
        new_scratch_path(spark, "model"),
        WEAK_PRIORS,
        COLD_ITERATIONS,
    )
    return weight_rows(model.weights, term_bucket())


def fit_topics_on_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a 20-topic model on unhashed keywords for interpretability, and return the saved topic-term matrix."""
    path = new_scratch_path(spark, "model")
    model = training.train_on_dictionary(
        Tables(spark, sf_dir).log, path, WEAK_PRIORS, COLD_ITERATIONS
    )
    dictionary = load_attachment(spark, path, "dictionary").withColumnRenamed(
        "term_index", "term"
    )
    return weight_rows(model.weights.join(dictionary, "term"), "keyword")


def fit_text_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a model on free-text documents, which need no log parsing, and return their topic weights and flags."""
    # A few long documents span many splits but few row groups, and each row group is read by a single task.
    documents = repartition_if_needed(
        Tables(spark, sf_dir).read("documents"), max_splits_per_core=4
    )
    records = documents.select(
        F.col("doc_id").alias("record_id"),
        extract_lowercase_words(F.col("text")).alias("keywords"),
    )
    fit_result = fit_with_mixtures(
        with_terms(records, DEFAULT_PRIORS, "record_id"), DEFAULT_PRIORS, iterations=20
    )
    topics = explode_topics(
        fit_result.mixtures,
        "record_id",
        "n_tokens",
        weight="topic_weights",
        flag="flags",
    )
    return topics.select(
        F.col("record_id").alias("doc_id"), "topic", "n_tokens", "weight", "flag"
    )


def training_mixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each archived record's viewer ID and the per-topic weights and flags computed during training."""
    mixtures = _refit(Tables(spark, sf_dir), WARM_ITERATIONS, "viewer_id").mixtures
    topics = explode_topics(
        mixtures, "record_id", "viewer_id", weight="topic_weights", flag="flags"
    )
    return topics.select("record_id", "topic", "viewer_id", "weight", "flag")


def doc_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each archived record's share of tokens per topic after one iteration from the live model."""
    return explode_topics(
        _refit(Tables(spark, sf_dir), iterations=1).mixtures,
        "record_id",
        weight="topic_weights",
    )


def join_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each archived record's file path and byte offset with its flags after one iteration from the live model."""
    tables = Tables(spark, sf_dir)
    locations = tables.log.lines.select("record_id", "file_path", "byte_offset")
    joined = join_mixtures(locations, _refit(tables, iterations=1).mixtures)
    return joined.select(
        *locations.columns, "n_tokens", format_flags(F.col("flags")).alias("flags")
    )


def retrain_from_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run resumable training on the archive, warm-started from the live model, and return the saved weights."""
    model = training.retrain(
        Tables(spark, sf_dir).log,
        build_catalog_path(sf_dir, LIVE),
        new_scratch_path(spark, "model"),
        new_scratch_path(spark, "progress"),
        DEFAULT_PRIORS,
        WARM_ITERATIONS,
    )
    return explode_topics(model.weights, term_bucket(), weight="weights")


def training_convergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the objective after each iteration from the live model, until it improves by at most 0.001 per token."""
    tables = Tables(spark, sf_dir)
    corpus = with_terms(tables.log.spread_records(), DEFAULT_PRIORS)
    trace = trace_convergence(
        corpus,
        DEFAULT_PRIORS,
        tables.model(LIVE),
        max_iterations=30,
        min_gain_per_token=0.001,
    )
    return trace.withColumnRenamed("iteration", "round_no")


def train_daily_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save one model per archived day, warm-started from the live model, and report its topic sizes."""
    source = Tables(spark, sf_dir).log
    base_model_path = build_catalog_path(sf_dir, LIVE)
    weights = training.train_daily_models(
        source,
        base_model_path,
        new_scratch_path(spark, "models"),
        DEFAULT_PRIORS,
        WARM_ITERATIONS,
    )
    by_topic = explode_topics(weights, "folder_day", weight="weights").groupBy(
        "folder_day", "topic"
    )
    return by_topic.agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.sum("weight").alias("total_weight"),
        F.max("weight").alias("max_weight"),
    )


def tune_topic_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-search 3 and 20 topics with three sets of priors by perplexity on new records, and save the best model."""
    tables = Tables(spark, sf_dir)
    candidates = selection.prior_grid(
        {3: build_catalog_path(sf_dir, COARSE), 20: build_catalog_path(sf_dir, LIVE)}
    )
    return selection.tune(
        tables.log,
        tables.feed,
        new_scratch_path(spark, "tuning"),
        candidates,
        WARM_ITERATIONS,
    )


def topic_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train with three random seeds and report which topics appear in every run."""
    return selection.topic_stability(
        Tables(spark, sf_dir).log, WEAK_PRIORS, COLD_ITERATIONS, seeds=(1, 2, 3)
    )


def update_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the live model with the new records, publish a new version, and return the changes."""
    feed = Tables(spark, sf_dir).feed
    base_model_path = build_catalog_path(sf_dir, LIVE)
    path = updating.update_model(
        feed, base_model_path, new_scratch_path(spark, "models")
    )
    changes = explode_topics(
        load_attachment(spark, path, "changes"),
        "term",
        "is_new",
        added="added",
        weight="weights",
    )
    return changes.select(term_bucket(), "topic", "added", "weight", "is_new")


def _refit(tables: Tables, iterations: int, *keep: str) -> FitResult:
    corpus = with_terms(tables.log.spread_records(), DEFAULT_PRIORS, "record_id", *keep)
    return fit_with_mixtures(corpus, DEFAULT_PRIORS, iterations, tables.model(LIVE))
