"""Validate log files before training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.lines import MALFORMED_STATUSES, STATUSES
from topicloom.operators.records import with_keyword_field
from topicloom.operators.vocabulary import total
from topicloom.sources.logs import LogSource, with_line_numbers_and_ids
from topicloom.storage.scratch import materialize


def audit_log_files(source: LogSource, quarantine: str) -> DataFrame:
    """Count each file's lines by status, and overwrite ``quarantine`` with malformed lines and rejection reasons.

    The logs are scanned once: well-formed lines are aggregated to counts, while malformed ones keep all their columns.
    Malformed lines from text files also include their ``line_number``.
    """
    source.check_outputs(quarantine)
    status = source.line_format.status(F.col("line"), F.col("keyword_field"))
    classified = with_keyword_field(source.lines, source.line_format).withColumn(
        "status", status
    )
    rejected = F.when(
        F.col("status").isin(*MALFORMED_STATUSES), F.struct(*source.lines.columns)
    )
    location_cols = ["file_path"] if source.stable_ids else ["file_path", "split_start"]
    grouped = classified.groupBy(*location_cols, "status", rejected.alias("rejected"))
    line_counts = materialize(
        grouped.agg(F.count(F.lit(1)).alias("n"), F.min("record_id").alias("first_id"))
    )
    malformed = line_counts.where(F.col("rejected").isNotNull()).select(
        "rejected.*", F.col("status").alias("reason")
    )
    (
        malformed
        if source.stable_ids
        else with_line_numbers_and_ids(malformed, line_counts)
    ).write.mode("overwrite").parquet(quarantine)
    status_counts = (
        total(F.when(F.col("status") == name, F.col("n"))).alias(f"n_{name}")
        for name in STATUSES
    )
    return line_counts.groupBy("file_path").agg(
        total("n").alias("n_lines"), *status_counts
    )
