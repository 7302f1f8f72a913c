"""Queries on saved models: persistence, topic inspection and evaluation on new traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.times import received_day
from topicloom.functions.topics import explode_topics
from topicloom.model import TopicModel
from topicloom.operators import evaluation, inspection
from topicloom.operators.alignment import match_topics
from topicloom.operators.records import with_buckets
from topicloom.operators.vocabulary import build_bucket_labels
from topicloom.queries.common import COARSE, LIVE, PREVIOUS, term_bucket
from topicloom.session import run_concurrently
from topicloom.sources import models as store
from topicloom.sources.tables import Tables
from topicloom.storage.scratch import new_scratch_path

LEADING_TERMS = 10


def save_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the coarse model from the catalog to a new directory, and return the saved weights."""
    saved_model = store.save_model(
        Tables(spark, sf_dir).model(COARSE), new_scratch_path(spark, "model")
    )
    return explode_topics(saved_model.weights, term_bucket(), weight="weights")


def load_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and validate the live model from a directory as a scoring job would, and return its weights."""
    return explode_topics(
        _round_trip_model(Tables(spark, sf_dir).model(LIVE)).weights,
        term_bucket(),
        weight="weights",
    )


def model_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each model's settings and size after validation and a save/load round trip."""
    catalog = Tables(spark, sf_dir).models()
    return inspection.summarize(
        dict(zip(catalog, run_concurrently(spark, _round_trip_model, catalog.values())))
    )


def topic_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unnormalized weight of each known bucket, per model and topic."""
    return explode_topics(
        Tables(spark, sf_dir).model_weights,
        "model_name",
        term_bucket(),
        weight="weights",
    )


def topic_term_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the term probabilities, topic shares and term ranks of every model."""
    tables = Tables(spark, sf_dir)
    matrix = inspection.term_probabilities(tables.model_weights, tables.model_settings)
    return matrix.select(
        "model_name", "topic", term_bucket(), "probability", "topic_share", "term_rank"
    )


def topic_top_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten buckets by weight per topic, each labeled with its most frequent archived keyword."""
    tables = Tables(spark, sf_dir)
    top_terms = inspection.leading_keywords(
        tables.model_weights, build_bucket_labels(tables.log.records()), LEADING_TERMS
    )
    return top_terms.select(
        "model_name", "topic", "term_rank", term_bucket(), "keyword", "n_keywords"
    )


def topic_coherence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute coherence from the co-occurrence of each topic's top ten terms in the archive; closer to 0 is better."""
    tables = Tables(spark, sf_dir)
    return inspection.coherence(
        tables.model_weights, with_buckets(tables.log.spread_records()), LEADING_TERMS
    )


def align_model_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match the previous model's topics to the live model's topics by similarity."""
    tables = Tables(spark, sf_dir)
    return match_topics(tables.model(PREVIOUS), tables.model(LIVE)).toDF(
        "previous_topic", "live_topic", "similarity"
    )


def heldout_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's daily perplexity on new records. An increase indicates that retraining is needed."""
    tables = Tables(spark, sf_dir)
    records = tables.feed.spread_records().select("keywords", received_day())
    return evaluation.compare_perplexity(records, tables.models(), "received_day")


def model_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's daily out-of-vocabulary counts on new records."""
    tables = Tables(spark, sf_dir)
    records = tables.feed.records().select("record_id", "keywords", received_day())
    return evaluation.compute_coverage(records, tables.models(), "received_day")


def _round_trip_model(model: TopicModel) -> TopicModel:
    spark = model.weights.sparkSession
    path = new_scratch_path(spark, "model")
    store.save_model(model, path)
    return store.load_model(spark, path)
