"""Append topic flags to bid lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicloom.operators.enrichment import enrich
from topicloom.operators.records import get_malformed_lines, parse_records
from topicloom.sources.models import load_model, get_model_input_paths
from topicloom.storage.files import check_no_path_overlap
from topicloom.streaming.runner import (
    MicroBatch,
    StreamingJob,
    StreamOptions,
    read_batches,
)


def start_enrichment(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    model_path: str,
    checkpoint_path: str,
    quarantine_path: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Write deduplicated records with the same topic flags as the batch job, and quarantine malformed lines."""
    check_no_path_overlap(
        spark,
        [feed_path, *get_model_input_paths(spark, model_path)],
        [output_path, checkpoint_path, quarantine_path],
    )
    job = StreamingJob(spark, checkpoint_path, options)
    model = load_model(spark, model_path)
    line_format = options.line_format

    def process_batch(batch: MicroBatch) -> None:
        enriched_df = enrich(
            parse_records(batch.rows, line_format),
            model,
            "record_id",
            line_format=line_format,
        )
        batch.write(enriched_df.select("record_id", "enriched_line"), output_path)
        batch.write(get_malformed_lines(batch.rows, line_format), quarantine_path)

    lines_df = job.read(feed_path, "bid_feed").select(
        "record_id", "received_at", "line"
    )
    return job.start(job.without_copies(lines_df), process_batch)


def read_enriched_records(spark: SparkSession, output_path: str) -> DataFrame:
    return read_batches(spark, output_path, "record_id long, enriched_line string")
