"""Keyword dictionaries, stored as a text snapshot or as a table with daily incremental updates.

The keyword field is split without trimming, so keywords that differ only in surrounding whitespace are distinct.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.times import received_day
from topicloom.operators.vocabulary import count_keywords, total
from topicloom.sources.logs import LogSource
from topicloom.storage.files import exists, join_path
from topicloom.storage.scratch import scratch_table
from topicloom.storage.stored_table import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DictionaryReport:
    n_lines: int
    n_malformed: int
    n_keywords: int


def write_entries(counts: DataFrame, path: str) -> int:
    """Write the counts to a new directory as unescaped ``(keyword,n)`` lines and return the number of lines."""
    observation = Observation()
    entries = counts.select(
        F.concat(
            F.lit("("), "keyword", F.lit(","), F.col("n").cast("string"), F.lit(")")
        )
    )
    entries.observe(observation, F.count(F.lit(1)).alias("n")).write.mode(
        "errorifexists"
    ).text(path)
    return observation.get["n"]


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Parse a text dictionary into ``keyword``, ``n`` and the raw ``entry``."""
    count_str = F.rtrim(F.substring_index("entry", ",", -1), F.lit(")"))
    keyword = F.substr(
        "entry", F.lit(2), F.length("entry") - F.length(count_str) - len("(,)")
    )
    return (
        spark.read.text(path)
        .toDF("entry")
        .select(keyword.alias("keyword"), count_str.cast("long").alias("n"), "entry")
    )


def build_dictionary(
    source: LogSource, output: str, *, quarantine: str | None
) -> DictionaryReport:
    """Count every keyword and write the entries as text. If ``output`` exists, fail before writing anything.

    Malformed lines pass through the aggregation as separate grouping keys, so the logs are scanned only once.
    """
    source.check_outputs(output, quarantine)
    if exists(source.spark, output):
        raise FileExistsError(f"{output} already exists")
    lines = source.parsed_lines().select("record_id", "keyword_field", "rejected")
    lines = (
        lines.groupBy(lines.columns).count()
        if source.has_copies
        else lines.withColumn("count", F.lit(1))
    )
    keywords = F.posexplode_outer(
        source.line_format.raw_keywords(F.col("keyword_field"))
    ).alias("place", "keyword")
    grouped = lines.select("rejected", "count", keywords).groupBy("keyword", "rejected")
    # Count each line only on its first exploded row to avoid double counting.
    counts = grouped.agg(
        F.count(F.lit(1)).alias("n"), F.expr("sum(if(place > 0, 0, count)) AS n_lines")
    )
    staged_counts = scratch_table(counts, "tally")
    n_malformed = source.set_aside(staged_counts, quarantine)
    n_keywords = write_entries(staged_counts.where("keyword IS NOT NULL"), output)
    n_lines = staged_counts.agg(total("n_lines")).first()[0]
    log.info("%d lines hold %d distinct keywords", n_lines, n_keywords)
    return DictionaryReport(n_lines, n_malformed, n_keywords)


class IncrementalDictionary:
    """A table of ``keyword``, ``n``, ``n_added`` (count from merges) and ``added_on`` (date first added by a merge).

    The table, its merged dates and their record ID lists are committed atomically, so a record is counted at most once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    @property
    def merged_days(self) -> list[date]:
        return [
            date.fromisoformat(day) for day in self._table.notes.get("merged_days", [])
        ]

    def read(self) -> DataFrame:
        return self._table.read()

    def start_from(self, archive: LogSource) -> None:
        """Initialize the dictionary from the archive's keyword counts, unless it already exists."""
        archive.check_outputs(self._table.path)
        if not self._table.parts:
            counts = count_keywords(archive.records(), of="raw_keywords")
            self._table.commit(
                counts.selectExpr("*", "0L AS n_added", "date(NULL) AS added_on"),
                {"merged_days": []},
            )

    def merge(self, feed: LogSource, through: date) -> list[date]:
        """Merge pending records received on or before ``through``, one date at a time, and return those dates.

        A merged date is reprocessed if a file newer than those of the last merge has late-arriving rows for it. These
        are deduplicated against the saved record IDs, so older lines are not reread and no record is counted twice.
        """
        feed.check_outputs(self._table.path)
        merged_days = self.merged_days
        id_folders = self._table.notes.get("id_folders", {})
        through = max([through, *merged_days])
        file_mtime = F.col("_metadata.file_modification_time")
        is_new_file = F.unix_micros(file_mtime) > self._table.notes.get(
            "newest_file", 0
        )
        is_late = is_new_file & received_day().cast("string").isin(list(id_folders))
        # Spark cannot prune Parquet row groups on TIMESTAMP_NTZ, so scan only received_at to exclude older files.
        min_pending_mtime, max_mtime, late_days = feed.lines.agg(
            F.unix_micros(
                F.min(F.when(_is_unmerged(merged_days, through) | is_late, file_mtime))
            ),
            F.unix_micros(F.max(file_mtime)),
            F.collect_set(F.when(is_late, received_day())),
        ).first()
        if min_pending_mtime is None:
            return []
        complete_days = [day for day in merged_days if day not in late_days]
        pending = feed.where(_is_unmerged(complete_days, through)).where(
            file_mtime >= F.timestamp_micros(F.lit(min_pending_mtime))
        )
        if late_days:
            pending = replace(
                pending,
                lines=pending.lines.join(
                    self._merged_ids(late_days), "record_id", "left_anti"
                ),
            )
        counts = count_keywords(
            pending.records().withColumn("day", received_day()),
            "day",
            of="raw_keywords",
        )
        counts = scratch_table(counts, "daily-counts", "day")
        days = sorted(row.day for row in counts.select("day").distinct().collect())
        id_folder = self._store_ids(pending) if days else None
        for batch_day in days:
            # Advance the file watermark only with the last date, so an earlier failure cannot lose late records.
            watermark_update = (
                {"newest_file": max_mtime} if batch_day == days[-1] else {}
            )
            id_folders = {
                **id_folders,
                str(batch_day): [*id_folders.get(str(batch_day), []), id_folder],
            }
            self._merge_day(
                counts.where(F.col("day") == batch_day),
                batch_day,
                {"id_folders": id_folders, **watermark_update},
            )
        return days

    def _store_ids(self, feed: LogSource) -> str:
        """Write record IDs by date to a new directory and return its name. Partitions are ignored until committed."""
        folder_name = f"ids-{uuid.uuid4().hex}"
        ids = feed.lines.select(F.col("record_id").cast("long"), received_day())
        ids.write.partitionBy("received_day").parquet(
            join_path(self._table.path, folder_name)
        )
        return folder_name

    def _merged_ids(self, days: list[date]) -> DataFrame:
        partitions = [
            f"{folder}/received_day={day}"
            for day in days
            for folder in self._table.notes["id_folders"][str(day)]
        ]
        paths = (join_path(self._table.path, partition) for partition in partitions)
        return self._table.spark.read.schema("record_id long").parquet(*paths)

    def _merge_day(self, counts: DataFrame, day: date, notes: dict) -> None:
        df = counts.selectExpr("keyword", "n", "n AS n_added", "day AS added_on")
        if self._table.parts:
            df = df.unionByName(self.read())
        not_in_archive = F.sum("n") == F.sum("n_added")
        merged = df.groupBy("keyword").agg(
            F.sum("n").alias("n"),
            F.sum("n_added").alias("n_added"),
            F.when(not_in_archive, F.min("added_on")).alias("added_on"),
        )
        days = sorted(map(str, {*self.merged_days, day}))
        self._table.commit(merged, {**self._table.notes, **notes, "merged_days": days})
        log.info("merged %s", day)


def _is_unmerged(merged_days: list[date], through: date) -> Column:
    """Build a filter for unmerged rows, using plain comparisons on ``received_at`` to allow predicate pushdown."""
    received_at = F.col("received_at")
    one_day = timedelta(days=1)

    def start_of_day(day: date) -> Column:
        return F.lit(day).cast("timestamp_ntz")

    range_starts, range_ends = (
        [day for day in merged_days if day + offset not in merged_days]
        for offset in (-one_day, one_day)
    )
    condition = received_at < start_of_day(through + one_day)
    for start, end in zip(range_starts, range_ends):
        condition &= (received_at < start_of_day(start)) | (
            received_at >= start_of_day(end + one_day)
        )
    return condition
