"""Join the bid and click streams, and write the clicked records with their topic flags."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.times import is_on_time
from topicloom.functions.topics import explode_topics
from topicloom.operators.batches import batch_to_columns, map_batches
from topicloom.operators.records import parse_records, with_terms
from topicloom.operators.scoring import with_mixtures
from topicloom.sources.models import load_model, get_model_input_paths
from topicloom.storage.files import check_no_path_overlap
from topicloom.streaming.runner import (
    MicroBatch,
    StreamingJob,
    StreamOptions,
    read_batches,
)

CLICK_WINDOW_MINUTES = 30


def start_click_join(
    spark: SparkSession,
    feed_path: str,
    outcomes_path: str,
    output_path: str,
    model_path: str,
    checkpoint_path: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream-stream join that writes one row per record clicked within 30 minutes of its request.

    Late bids and clicks are dropped, and only clicked records are scored. The join has no watermark, so a match is
    found regardless of which side arrives first or how far apart the two are delivered.
    """
    check_no_path_overlap(
        spark,
        [feed_path, outcomes_path, *get_model_input_paths(spark, model_path)],
        [output_path, checkpoint_path],
    )
    job = StreamingJob(spark, checkpoint_path, options)
    model = load_model(spark, model_path)

    bids_df = parse_records(
        job.read(feed_path, "bid_feed").where(is_on_time("logged_at")),
        options.line_format,
    )
    bids_df = bids_df.select(
        "record_id",
        "logged_at",
        F.col("logged_at").cast("date").alias("logged_day"),
        "keywords",
    )
    clicks_df = job.read(outcomes_path, "ad_outcomes").where(
        (F.col("outcome") == "click") & is_on_time("happened_at")
    )
    clicks_df = _drop_redundant_clicks(
        clicks_df.select("record_id", "happened_at")
    ).withColumnRenamed("record_id", "bid")

    in_window = f"happened_at >= logged_at AND happened_at <= logged_at + INTERVAL {CLICK_WINDOW_MINUTES} MINUTES"
    matched_df = job.without_copies(bids_df).join(
        clicks_df, F.expr(f"record_id = bid AND {in_window}")
    )
    clicked_df = matched_df.select(bids_df.columns).dropDuplicates(["record_id"])

    def process_batch(batch: MicroBatch) -> None:
        scored_df = with_mixtures(
            with_terms(batch.rows, model.settings, "record_id", "logged_day"), model
        )
        batch.write(scored_df.select("record_id", "logged_day", "flags"), output_path)

    return job.start(clicked_df, process_batch)


def read_clicked_records(spark: SparkSession, output_path: str) -> DataFrame:
    return read_batches(
        spark, output_path, "record_id long, logged_day date, flags array<int>"
    )


def count_clicks_per_topic(clicked_df: DataFrame) -> DataFrame:
    """Count clicked records (``n_clicked``) per ``logged_day`` and flagged ``topic``."""
    flagged_topics_df = explode_topics(clicked_df, "logged_day", flag="flags").where(
        "flag = 1"
    )
    return flagged_topics_df.groupBy("logged_day", "topic").agg(
        F.count(F.lit(1)).alias("n_clicked")
    )


def _drop_redundant_clicks(clicks_df: DataFrame) -> DataFrame:
    """Within each Arrow batch, keep only the first and last click per record and time bucket.

    Buckets are as long as the click window, so a window spans the end of one bucket and the start of the next. If it
    contains any click, it also contains a retained one. This reduces skew from heavily clicked bids before the
    shuffle without changing which bids match.
    """
    bucket_duration = np.timedelta64(CLICK_WINDOW_MINUTES, "m")

    def select_boundary_clicks(batches):
        for batch in batches:
            record_ids = batch["record_id"].to_numpy()
            event_times = batch["happened_at"].to_numpy()
            sort_indices = np.lexsort((event_times, record_ids))
            buckets = (
                event_times[sort_indices] - np.datetime64(0, "us")
            ) // bucket_duration
            is_boundary = np.ones(len(sort_indices) + 1, bool)
            is_boundary[1:-1] = (np.diff(record_ids[sort_indices]) != 0) | (
                np.diff(buckets) != 0
            )
            yield batch_to_columns(
                batch.take(sort_indices[is_boundary[:-1] | is_boundary[1:]])
            )

    return map_batches(clicks_df, select_boundary_clicks, clicks_df.schema)
