"""Aggregate topic statistics: the stability, redundancy and predictive value of topic flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.lines import require_folder_date
from topicloom.functions.times import received_day
from topicloom.operators import sketches, topic_stats
from topicloom.operators.clicks import (
    compute_click_rates,
    fit_click_model,
    evaluate_click_model,
)
from topicloom.operators.records import with_terms
from topicloom.operators.scoring import with_mixtures, with_two_pass_flags
from topicloom.plans.clicks import build_click_examples
from topicloom.queries.common import LIVE, PREVIOUS, infer_mixtures
from topicloom.sources.tables import Tables

TOP_RECORDS = 10
PERCENTILES = (10, 50, 90, 99)


def topic_top_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most representative archived records for each topic."""
    tables = Tables(spark, sf_dir)
    model = tables.model(LIVE)
    mixtures = infer_mixtures(tables.log, model, "record_id").where("n_known > 0")
    return topic_stats.get_top_records_per_topic(
        mixtures, model.settings.num_topics, TOP_RECORDS
    )


def topic_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each topic's mean weight and flag rate between archived and new records."""
    tables = Tables(spark, sf_dir)
    model = tables.model(LIVE)
    log_mixtures = infer_mixtures(tables.log, model)
    feed_mixtures = infer_mixtures(tables.feed, model)
    return topic_stats.topic_drift(
        log_mixtures, feed_mixtures, model.settings.num_topics
    )


def topic_flag_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count flag co-occurrences per topic pair. A high lift indicates that one of the two features is redundant."""
    tables = Tables(spark, sf_dir)
    model = tables.model(LIVE)
    flags = ("flags", model.settings.num_topics)
    overlaps = topic_stats.compute_flag_overlaps(
        infer_mixtures(tables.log, model), flags, flags
    ).where("topic_a < topic_b")
    lift = "try_divide(double(n_both) * n_records, double(n_a) * n_b) AS lift"
    return overlaps.selectExpr("topic_a", "topic_b", "n_a", "n_b", "n_both", lift)


def model_swap_flag_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the new records' flags under the previous and live models, per topic pair."""
    tables = Tables(spark, sf_dir)
    previous_model = tables.model(PREVIOUS)
    live_model = tables.model(LIVE)
    previous_mixtures = infer_mixtures(
        tables.feed, previous_model, "keywords"
    ).withColumnRenamed("flags", "before")
    scored = with_mixtures(
        with_terms(previous_mixtures, live_model.settings, "before"), live_model
    )
    old_flags = ("before", previous_model.settings.num_topics)
    new_flags = ("flags", live_model.settings.num_topics)
    return topic_stats.compute_flag_overlaps(scored, old_flags, new_flags).selectExpr(
        "topic_a AS previous_topic",
        "topic_b AS live_topic",
        "n_both",
        "n_a - n_both AS n_lost",
        "n_b - n_both AS n_gained",
        "try_divide(n_both, n_a + n_b - n_both) AS overlap",
    )


def scoring_rule_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the new records flagged by the two-pass rule, converged inference, both or neither, per topic."""
    tables = Tables(spark, sf_dir)
    model = tables.model(LIVE)
    num_topics = model.settings.num_topics
    scored = with_two_pass_flags(
        infer_mixtures(tables.feed, model).selectExpr("terms", "flags AS converged"),
        model,
    )
    overlaps = topic_stats.compute_flag_overlaps(
        scored, ("flags", num_topics), ("converged", num_topics)
    )
    return overlaps.where("topic_a = topic_b").selectExpr(
        "topic_a AS topic",
        "n_both",
        "n_a - n_both AS n_two_pass_only",
        "n_b - n_both AS n_converged_only",
        "n_records - n_a - n_b + n_both AS n_neither",
    )


def topic_click_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute click-through rates per topic and flag value for archived bids with impressions."""
    tables = Tables(spark, sf_dir)
    model = tables.model(LIVE)
    return compute_click_rates(
        build_click_examples(tables.log, tables.read("ad_outcomes"), model),
        model.settings.num_topics,
    )


def click_model_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a click model on the archive's topic flags and evaluate it on each day's new bids."""
    tables = Tables(spark, sf_dir)
    model = tables.model(LIVE)
    outcomes = tables.read("ad_outcomes")
    click_model = fit_click_model(
        build_click_examples(tables.log, outcomes, model), model.settings.num_topics
    )
    return evaluate_click_model(
        build_click_examples(tables.feed, outcomes, model, received_day()),
        click_model,
        "received_day",
    )


def approx_topic_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct viewers per topic in the archive."""
    tables = Tables(spark, sf_dir)
    day = require_folder_date(F.col("file_path")).alias("folder_day")
    daily_sketches = sketches.build_daily_reach_sketches(
        infer_mixtures(tables.log, tables.model(LIVE), day, "viewer_id"), "folder_day"
    )
    return sketches.with_running_distinct(
        daily_sketches, "folder_day", "day_viewers", "viewers_so_far", "topic"
    )


def approx_weight_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of each topic's weight over archived records, to help evaluate the flag threshold."""
    tables = Tables(spark, sf_dir)
    return sketches.estimate_weight_percentiles(
        infer_mixtures(tables.log, tables.model(LIVE)).where("n_known > 0"), PERCENTILES
    )
