"""Per-record and per-viewer topic weights, flags and scores from the live model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.topics import format_flags, explode_topics
from topicloom.operators import scoring
from topicloom.operators.enrichment import enrich
from topicloom.operators.records import with_terms
from topicloom.plans import backfill, clicks, enrichment, features
from topicloom.queries.common import LIVE, infer_mixtures
from topicloom.sources.logs import read_enriched, write_lines
from topicloom.sources.models import build_catalog_path
from topicloom.sources.tables import Tables
from topicloom.storage.files import join_path
from topicloom.storage.scratch import new_scratch_path


def predict_and_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the prediction job on the new lines, including duplicates, and return its text output."""
    tables = Tables(spark, sf_dir)
    output_path = new_scratch_path(spark, "enriched")
    enrichment.predict_and_enrich(
        tables.feed,
        output_path,
        build_catalog_path(sf_dir, LIVE),
        tables.model_settings[LIVE].num_topics,
        quarantine=new_scratch_path(spark, "quarantine"),
    )
    return read_enriched(spark, output_path)


def predict_topic_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each new record's two-pass score and flag per topic. The score is null where the rule is undefined."""
    tables = Tables(spark, sf_dir)
    model = tables.model(LIVE)
    scored = scoring.with_two_pass_flags(
        with_terms(tables.feed.spread_records(), model.settings, "record_id"), model
    )
    topics = explode_topics(
        scored, "record_id", "is_defined", score="topic_scores", flag="flags"
    )
    return topics.select("record_id", "topic", "score", "flag", "is_defined")


def backfill_enriched_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill every archived day with converged flags, one directory per day, and return the output."""
    source = Tables(spark, sf_dir).log
    output_path = new_scratch_path(spark, "enriched")
    backfill.backfill_days(
        source,
        output_path,
        build_catalog_path(sf_dir, LIVE),
        quarantine=new_scratch_path(spark, "quarantine"),
    )
    return backfill.read_backfill(spark, output_path)


def topic_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each archived record's converged flags: 1 for topics with a weight of at least ``1 / num_topics``."""
    tables = Tables(spark, sf_dir)
    flagged = infer_mixtures(tables.log, tables.model(LIVE), "record_id")
    return flagged.select("record_id", format_flags(F.col("flags")).alias("flags"))


def append_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the converged flags to each new record's line as an extra field."""
    tables = Tables(spark, sf_dir)
    enriched = enrich(
        tables.feed.spread_records(), tables.model(LIVE), "record_id", rule="converged"
    )
    return enriched.select("record_id", "enriched_line")


def write_enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the lines of ``append_flags`` as text with a blank line after each, and read them back."""
    output_path = new_scratch_path(spark, "enriched")
    write_lines(
        append_flags(spark, sf_dir), "enriched_line", output_path, blank_lines=True
    )
    return read_enriched(spark, output_path)


def infer_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each new record's converged weight and flag for every topic."""
    tables = Tables(spark, sf_dir)
    mixtures = infer_mixtures(tables.feed, tables.model(LIVE), "record_id")
    return explode_topics(mixtures, "record_id", weight="topic_weights", flag="flags")


def record_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each new record's log-likelihood bound, in total and per in-vocabulary token."""
    tables = Tables(spark, sf_dir)
    bounds = _compute_likelihood_bounds(tables, tables.feed.spread_records())
    return bounds.withColumn("bound_per_token", F.try_divide("log_bound", "n_known"))


def doc_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each archived record's log-likelihood bound, as a baseline for new records."""
    tables = Tables(spark, sf_dir)
    return _compute_likelihood_bounds(tables, tables.log.spread_records())


def keyword_topics_in_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a topic to each keyword of a new record, in the context of that record."""
    tables = Tables(spark, sf_dir)
    model = tables.model(LIVE)
    records = with_terms(
        tables.feed.spread_records(), model.settings, "record_id", "keywords"
    )
    return scoring.assign_keyword_topics(records, model)


def viewer_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each viewer's topic mixture from the pooled keywords of all their archived bids."""
    tables = Tables(spark, sf_dir)
    model = tables.model(LIVE)
    records = tables.log.where(F.col("viewer_id").isNotNull()).records()
    mixtures = scoring.infer_pooled_mixtures(
        with_terms(records, model.settings, "viewer_id"), model, "viewer_id"
    )
    topics = explode_topics(
        mixtures, "viewer_id", "n_records", weight="topic_weights", flag="flags"
    )
    return topics.select("viewer_id", "topic", "n_records", "weight", "flag")


def click_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a logistic click model on the flags of archived bids with impressions, save it, and score new records."""
    tables = Tables(spark, sf_dir)
    path = join_path(new_scratch_path(spark, "click-model"), "model.json")
    model = tables.model(LIVE)
    clicks.train_click_model(tables.log, tables.read("ad_outcomes"), model, LIVE, path)
    return clicks.score_clicks(tables.feed, model, LIVE, path)


def extract_bid_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode archived and new bids as sparse click features: flagged topics, then frequent values of other fields."""
    tables = Tables(spark, sf_dir)
    output_dir = new_scratch_path(spark, "features")
    common_args = (
        tables.read("ad_outcomes"),
        tables.model(LIVE),
        LIVE,
        join_path(output_dir, "numbering"),
    )
    features.save_feature_index(tables.log, *common_args)
    log_features, feed_features = (
        features.write_features(
            source, *common_args, join_path(output_dir, name)
        ).select(F.lit(name).alias("source"), "*")
        for name, source in (("log", tables.log), ("feed", tables.feed))
    )
    return log_features.union(feed_features)


def _compute_likelihood_bounds(tables: Tables, records: DataFrame) -> DataFrame:
    model = tables.model(LIVE)
    scored = scoring.with_likelihood_bound(
        with_terms(records, model.settings, "record_id"), model
    )
    return scored.select("record_id", "n_known", "log_bound")
