"""Enrich an archive by daily partition, so that a long backfill can be interrupted and resumed."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.hashing import fingerprint
from topicloom.functions.lines import extract_folder_date, require_folder_date
from topicloom.model import TopicModel
from topicloom.operators.enrichment import enrich
from topicloom.operators.records import get_malformed_lines
from topicloom.plans.restarts import fingerprint_model, run_key
from topicloom.sources.logs import LogSource
from topicloom.sources.models import load_model, get_model_input_paths
from topicloom.storage.files import (
    exists,
    join_path,
    read_parquet_or_empty,
    read_json,
    write_json,
)

log = logging.getLogger(__name__)

FINISHED = "_finished.json"


def backfill_days(
    source: LogSource,
    output: str,
    model_path: str,
    *,
    quarantine: str | None,
    days: Iterable[date] | None = None,
    redo: bool = False,
    days_per_pass: int = 7,
) -> list[date]:
    """Write the records for ``days`` (default: all) with their converged flags to ``output``/folder_day=DAY.

    Each day gets a completion marker once its records and malformed lines are written. Completed days are skipped
    unless ``redo`` is set, or the model or the day's files have changed. Other days' partitions and text files are
    never touched. Days are processed in batches of ``days_per_pass``, which limits the work lost to an interruption.
    Returns the days written.
    """
    spark = source.spark
    source.check_outputs(
        output, quarantine, other_inputs=get_model_input_paths(spark, model_path)
    )
    model = load_model(spark, model_path)
    key = run_key(fingerprint_model(model), source.line_format)
    summaries = _summarize_day_files(source, days)

    def build_marker(day: date) -> dict:
        return {"run_key": key, "files": summaries[day].files}

    pending_days = sorted(
        day
        for day in summaries
        if redo
        or read_json(spark, _day_path(output, day, FINISHED)) != build_marker(day)
    )
    for offset in range(0, len(pending_days), days_per_pass):
        batch_days = pending_days[offset : offset + days_per_pass]
        # The path range is redundant with the day filter, but it can be pushed down to skip row groups in a table scan.
        path_range = min(summaries[day].first_path for day in batch_days), max(
            summaries[day].last_path for day in batch_days
        )
        batch_source = (
            source.where(F.col("file_path").between(*path_range))
            if source.stable_ids
            else source
        )
        _write_days(batch_source, batch_days, model, output, quarantine)
        for day in batch_days:
            write_json(spark, _day_path(output, day, FINISHED), build_marker(day))
            log.info("finished %s", day)
    return pending_days


def read_backfill(spark: SparkSession, output: str) -> DataFrame:
    """Read ``record_id``, ``folder_day`` and ``enriched_line`` for all records backfilled so far."""
    backfilled = read_parquet_or_empty(
        spark, output, "record_id long, enriched_line string, folder_day date"
    )
    return backfilled.select("record_id", "folder_day", "enriched_line")


def _day_path(root: str, day: date, *parts: str) -> str:
    return join_path(root, f"folder_day={day}", *parts)


def _summarize_day_files(source: LogSource, days: Iterable[date] | None) -> dict:
    """Map each requested folder day to a fingerprint of its files and their minimum and maximum paths."""
    files = (
        source.files()
        if days is None
        else source.files().where(
            extract_folder_date(F.col("file_path")).isin(list(days))
        )
    )
    summaries = files.groupBy(require_folder_date(F.col("file_path")).alias("day")).agg(
        fingerprint("file_path", "version").alias("files"),
        F.min("file_path").alias("first_path"),
        F.max("file_path").alias("last_path"),
    )
    return {summary.day: summary for summary in summaries.collect()}


def _write_days(
    source: LogSource,
    days: list[date],
    model: TopicModel,
    output: str,
    quarantine: str | None,
) -> None:
    day = extract_folder_date(F.col("file_path"))
    source = source.where(day.isin(days)).pinned()
    if quarantine is None:
        source.screen(None)
    else:
        _overwrite_day_partitions(
            get_malformed_lines(source.lines, source.line_format).withColumn(
                "folder_day", day
            ),
            quarantine,
            days,
        )
    records = source.records().withColumn("folder_day", day)
    enriched = enrich(
        records,
        model,
        "record_id",
        "folder_day",
        rule="converged",
        line_format=source.line_format,
    )
    _overwrite_day_partitions(
        enriched.select("record_id", "enriched_line", "folder_day"), output, days
    )


def _overwrite_day_partitions(df: DataFrame, root: str, days: list[date]) -> None:
    """Overwrite the partitions for ``days`` with ``df``."""
    # Truncate the partitions first: a dynamic overwrite would leave stale data for a day that no longer has any rows.
    for day in days:
        if exists(df.sparkSession, _day_path(root, day)):
            df.drop("folder_day").limit(0).write.mode("overwrite").parquet(
                _day_path(root, day)
            )
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "folder_day"
    ).parquet(root)
