"""Queries that run a streaming job over all available feed files and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.queries.common import LIVE
from topicloom.sources.models import build_catalog_path
from topicloom.sources.tables import Tables
from topicloom.storage.scratch import new_scratch_path
from topicloom.streaming.clicks import (
    count_clicks_per_topic,
    read_clicked_records,
    start_click_join,
)
from topicloom.streaming.enrichment import read_enriched_records, start_enrichment
from topicloom.streaming.keywords import StreamingDictionary, UnseenKeywordMonitor
from topicloom.streaming.topics import HourlyTopics, ViewerProfiles
from topicloom.streaming.training import OnlineTraining


def stream_predict_and_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate incoming records and append the live model's two-pass flags."""
    feed_path, model_path, checkpoint_path = _get_stream_paths(spark, sf_dir)
    output_path = new_scratch_path(spark, "enriched")
    start_enrichment(
        spark,
        feed_path,
        output_path,
        model_path,
        checkpoint_path,
        new_scratch_path(spark, "quarantine"),
    ).awaitTermination()
    return read_enriched_records(spark, output_path)


def stream_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return running keyword counts with each keyword's first and last request time."""
    feed_path, _, checkpoint_path = _get_stream_paths(spark, sf_dir)
    dictionary = StreamingDictionary(spark, new_scratch_path(spark, "dictionary"))
    dictionary.start(feed_path, checkpoint_path).awaitTermination()
    return dictionary.read()


def stream_unseen_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return keywords outside the live model's vocabulary that occur in at least three records in a day."""
    feed_path, model_path, checkpoint_path = _get_stream_paths(spark, sf_dir)
    monitor = UnseenKeywordMonitor(spark, new_scratch_path(spark, "unseen-keywords"))
    monitor.start(feed_path, model_path, checkpoint_path).awaitTermination()
    return monitor.read()


def stream_hourly_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate records, flags and mean weight per topic and request hour, dropping records over two hours late."""
    feed_path, model_path, checkpoint_path = _get_stream_paths(spark, sf_dir)
    hourly_topics = HourlyTopics(
        spark, new_scratch_path(spark, "hourly-topics"), model_path
    )
    hourly_topics.start(feed_path, checkpoint_path).awaitTermination()
    return hourly_topics.read()


def stream_viewer_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each viewer's running topic profile."""
    feed_path, model_path, checkpoint_path = _get_stream_paths(spark, sf_dir)
    profiles = ViewerProfiles(
        spark, new_scratch_path(spark, "viewer-profiles"), model_path
    )
    profiles.start(feed_path, checkpoint_path).awaitTermination()
    return profiles.read()


def stream_topic_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clicked bids per day and topic using a stream-stream join of bids and clicks."""
    feed_path, model_path, checkpoint_path = _get_stream_paths(spark, sf_dir)
    outcomes_path = Tables(spark, sf_dir).path("ad_outcomes")
    output_path = new_scratch_path(spark, "clicked")
    start_click_join(
        spark, feed_path, outcomes_path, output_path, model_path, checkpoint_path
    ).awaitTermination()
    return count_clicks_per_topic(read_clicked_records(spark, output_path))


def stream_train_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the live model incrementally on incoming bids, and summarize the topics of each published version."""
    feed_path, model_path, checkpoint_path = _get_stream_paths(spark, sf_dir)
    training = OnlineTraining(spark, new_scratch_path(spark, "models"))
    training.start(feed_path, model_path, checkpoint_path).awaitTermination()
    return training.history()


def _get_stream_paths(spark: SparkSession, sf_dir: str) -> tuple[str, str, str]:
    """Return the paths of the feed, the live model and a new checkpoint directory."""
    return (
        Tables(spark, sf_dir).path("bid_feed"),
        build_catalog_path(sf_dir, LIVE),
        new_scratch_path(spark, "progress"),
    )
