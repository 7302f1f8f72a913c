"""Read log lines from text files or Parquet tables, and write output lines as text."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.functions.hashing import fingerprint
from topicloom.functions.lines import (
    LineFormat,
    extract_folder_date,
    classify_malformed_line,
)
from topicloom.operators.records import parse_records, with_keyword_field
from topicloom.session import bind_to_session, clone_session
from topicloom.storage.files import (
    CreatedFileTracker,
    list_folder,
    join_path,
    move_into,
    parent_folder,
    check_no_path_overlap,
)
from topicloom.storage.scratch import scratch_table

log = logging.getLogger(__name__)

# Inputs with more splits than this are never repartitioned, regardless of cluster size.
MAX_SPLITS_TO_REPARTITION = 16
# A text line's ID holds its folder date in the high bits and its offset within that day in this many low bits.
DAY_OFFSET_BITS = 41

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class MalformedLinesError(ValueError):
    """Raised when input lines are missing the keyword field and no quarantine path is configured."""


@dataclass(frozen=True)
class LineCounts:
    """Total and malformed line counts, with an order-independent ``fingerprint`` of the lines."""

    n_lines: int
    n_malformed: int
    fingerprint: str = field(default="", compare=False)


def repartition_if_needed(
    df: DataFrame, scan_df: DataFrame | None = None, max_splits_per_core: float = 0.5
) -> DataFrame:
    """Repartition ``df`` evenly if ``scan_df`` (default: ``df``) has too few splits to use the available cores.

    Larger inputs are returned unchanged, so only small inputs are shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = (df if scan_df is None else scan_df).rdd.getNumPartitions()
    is_small = n_splits <= min(max_splits_per_core * n_cores, MAX_SPLITS_TO_REPARTITION)
    return df.repartition(max(n_cores, n_splits)) if is_small else df


@dataclass(frozen=True)
class LogSource:
    """A DataFrame with at least ``record_id`` and ``line`` columns, plus metadata about its source.

    ``paths`` are the input paths, which outputs must not overlap. ``has_copies`` means IDs may be duplicated, as
    with at-least-once delivery. ``stable_ids`` means IDs are persisted rather than generated during the scan.
    ``whole_files`` means the DataFrame contains every line of the text files under ``paths``.
    """

    lines: DataFrame
    paths: tuple[str, ...] = ()
    line_format: LineFormat = LineFormat()
    has_copies: bool = False
    stable_ids: bool = True
    whole_files: bool = False

    @classmethod
    def from_text(
        cls,
        spark: SparkSession,
        paths: str | Sequence[str],
        line_format: LineFormat = LineFormat(),
    ) -> LogSource:
        """Read text from files, folders (recursively) or globs, decompressing as needed.

        Sorting by ``file_path``, ``split_start`` and ``record_id`` restores the input order. Invalid UTF-8 bytes
        are replaced with U+FFFD.
        """
        paths = (paths,) if isinstance(paths, str) else tuple(paths)
        lines_df = spark.read.text(list(paths), recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.make_valid_utf8("value").alias("line"),
        )
        return cls(
            _with_scan_ids(lines_df),
            paths,
            line_format,
            stable_ids=False,
            whole_files=True,
        )

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        line_format: LineFormat = LineFormat(),
        has_copies: bool = False,
    ) -> LogSource:
        return cls(
            spark.read.schema(schema).parquet(path), (path,), line_format, has_copies
        )

    @classmethod
    def open(
        cls, spark: SparkSession, path_spec: str, line_format: LineFormat = LineFormat()
    ) -> LogSource:
        """Read comma-separated paths or globs as Parquet if ``path_spec`` or its files end in .parquet, else as text.

        A table with a ``received_at`` column is assumed to come from a queue and may therefore contain duplicates.
        """
        paths = re.split(r",(?![^{]*})", path_spec)
        if not path_spec.rstrip("/").endswith(".parquet"):
            text_source = cls.from_text(spark, paths, line_format)
            if not any(
                file.file_path.endswith(".parquet")
                for file in text_source.files().take(1)
            ):
                return text_source
        lines_df = spark.read.parquet(*paths)
        return cls(
            lines_df,
            tuple(paths),
            line_format,
            has_copies="received_at" in lines_df.columns,
        )

    @property
    def spark(self) -> SparkSession:
        return self.lines.sparkSession

    def records(self) -> DataFrame:
        """Return one row per ID with a well-formed line. See ``parse_records`` for the added columns."""
        return parse_records(self.lines, self.line_format, drop_copies=self.has_copies)

    def spread_records(self) -> DataFrame:
        """Return the records, repartitioned if needed for compute-heavy work such as training or scoring."""
        return repartition_if_needed(self.records(), self.lines)

    def parsed_lines(self) -> DataFrame:
        """Return every line with its ``keyword_field``, so jobs can detect malformed lines without a second scan.

        ``rejected`` is null for well-formed lines. Otherwise it holds the row as JSON, for use by ``set_aside``.
        """
        rejected_json = F.when(
            F.col("keyword_field").isNull(),
            F.to_json(F.struct(*self.lines.columns), _TIMESTAMP_FORMAT_OPTIONS),
        )
        return with_keyword_field(self.lines, self.line_format).withColumn(
            "rejected", rejected_json
        )

    def files(self) -> DataFrame:
        """Return each ``file_path`` with a ``version`` for change detection. Text files are listed, not read."""
        if not self.whole_files:
            return self.lines.groupBy("file_path").agg(
                F.count(F.lit(1)).alias("version")
            )
        files_df = self.spark.read.load(
            list(self.paths), "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "path AS file_path", "xxhash64(length, modificationTime) AS version"
        )

    def where(self, condition: Column) -> LogSource:
        if self.stable_ids:
            return replace(self, lines=self.lines.where(condition), whole_files=False)
        # ID generation blocks predicate pushdown, so regenerate IDs after filtering to let the scan prune files.
        return replace(
            self,
            lines=_with_scan_ids(self.lines.drop("record_id").where(condition)),
            whole_files=False,
        )

    def pinned(self) -> LogSource:
        """Return the same lines with stable IDs that are safe to persist and use as join keys.

        Text lines are materialized and passed through ``with_line_numbers_and_ids``.
        """
        if self.stable_ids:
            return self
        lines_df = scratch_table(self.lines, "lines")
        counts_df = lines_df.selectExpr(
            "file_path", "split_start", "record_id AS first_id", "1 AS n"
        )
        return replace(
            self, lines=with_line_numbers_and_ids(lines_df, counts_df), stable_ids=True
        )

    def check_outputs(
        self, *output_paths: str | None, other_inputs: Sequence[str] = ()
    ) -> None:
        """Raise if any output path overlaps an input or another output."""
        check_no_path_overlap(self.spark, [*self.paths, *other_inputs], output_paths)

    def check_worth_replacing(self, *output_paths: str | None) -> None:
        """Raise if an output already contains data but the input has no tokens, e.g. due to a wrong separator."""
        non_empty_paths = [
            path
            for path in output_paths
            if path is not None and list_folder(self.spark, path)
        ]
        if (
            non_empty_paths
            and parse_records(self.lines, self.line_format)
            .where("size(keywords) > 0")
            .isEmpty()
        ):
            raise ValueError(
                f"the input has no usable record, so {non_empty_paths[0]} is left as it is"
            )

    def screen(self, quarantine_path: str | None) -> LineCounts:
        """Run a validation scan that counts and fingerprints all lines and passes malformed ones to ``set_aside``."""
        metrics = Observation()
        observed_df = self.lines.observe(
            metrics,
            F.count(F.lit(1)).alias("n"),
            fingerprint("line").alias("fingerprint"),
        )
        n_malformed = self.set_aside(
            replace(self, lines=observed_df).parsed_lines(), quarantine_path
        )
        return LineCounts(metrics.get["n"], n_malformed, metrics.get["fingerprint"])

    def set_aside(self, df: DataFrame, quarantine_path: str | None) -> int:
        """Overwrite ``quarantine_path`` with the ``rejected`` lines and return their count.

        In strict mode (``quarantine_path`` is None), raise if any line was rejected.
        """
        rejected_struct = F.from_json(
            "rejected", self.lines.schema, _TIMESTAMP_FORMAT_OPTIONS
        )
        malformed_df = df.where("rejected IS NOT NULL").select(
            F.inline(F.array(rejected_struct))
        )
        if quarantine_path is None:
            location_column = (
                "file_path" if "file_path" in malformed_df.columns else "record_id"
            )
            n_malformed, example = malformed_df.agg(
                F.count(F.lit(1)), F.min(location_column)
            ).first()
            if n_malformed:
                raise MalformedLinesError(
                    f"{n_malformed} lines have no field {self.line_format.keyword_position}, "
                    f"for example at {location_column} {example}"
                )
            return 0
        write_metrics = Observation()
        malformed_df = malformed_df.withColumn(
            "reason", classify_malformed_line(F.col("line"))
        )
        malformed_df = (
            malformed_df
            if self.stable_ids
            else malformed_df.drop("record_id", "split_start")
        )
        malformed_df.observe(write_metrics, F.count(F.lit(1)).alias("n")).write.mode(
            "overwrite"
        ).parquet(quarantine_path)
        if n_malformed := write_metrics.get["n"]:
            log.info("%d lines are malformed; see %s", n_malformed, quarantine_path)
        return n_malformed

    def write_screened(
        self,
        df: DataFrame,
        column: str,
        path: str,
        quarantine_path: str | None,
        blank_lines: bool = False,
    ) -> None:
        """Combine ``write_lines`` and ``set_aside`` in a single pass over a DataFrame derived from ``parsed_lines``.

        Accepted and rejected rows are written to a staging folder next to ``path``. The accepted output is moved
        into place only after the rejected rows have been handled.
        """
        # One concurrent writer per output partition lets Spark skip the per-task sort on the partition column.
        spark = clone_session(
            self.spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
        )
        parent = parent_folder(spark, path)
        file_tracker = CreatedFileTracker(spark, parent)
        staging_path = join_path(
            parent, file_tracker.claim(f"_draft-{uuid.uuid4().hex}")
        )
        flagged_df = df.select(
            F.coalesce("rejected", column), F.isnull("rejected").alias("accepted")
        )
        accepted_path, rejected_path = (
            join_path(staging_path, f"accepted={value}") for value in ("true", "false")
        )
        try:
            bind_to_session(spark, flagged_df).write.partitionBy("accepted").text(
                staging_path, lineSep=_line_separator(blank_lines)
            )
            rejected_folders = (
                [rejected_path] if list_folder(spark, rejected_path) else []
            )
            self.set_aside(
                self.spark.read.text(rejected_folders).selectExpr(
                    "nullif(value, '') AS rejected"
                ),
                quarantine_path,
            )
            empty_writer = df.select(column).limit(0).write.mode("overwrite")
            empty_writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).text(path)
            move_into(spark, accepted_path, list_folder(spark, accepted_path), path)
            move_into(
                spark,
                staging_path,
                {"_SUCCESS"}.intersection(list_folder(spark, staging_path)),
                path,
            )
        finally:
            file_tracker.remove_all_but()


def with_line_numbers_and_ids(lines_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Assign a 1-based ``line_number`` and a ``record_id`` that are independent of how the files were split.

    ``counts_df`` must cover all lines of the same scan. Each row holds the count ``n`` and the ``first_id`` of a group
    of lines sharing ``file_path`` and ``split_start``. A line's ID depends only on files with the same folder date.
    """
    split_keys = ["file_path", "split_start"]
    splits_df = counts_df.groupBy(split_keys).agg(
        F.sum("n").alias("n"), F.min("first_id").alias("first_id")
    )
    splits_df = splits_df.withColumn(
        "day",
        F.coalesce(F.unix_date(extract_folder_date(F.col("file_path"))), F.lit(0)).cast(
            "long"
        ),
    )

    def compute_offset(partition_key: str) -> Column:
        return (
            F.sum("n").over(Window.partitionBy(partition_key).orderBy(split_keys))
            - F.col("n")
            - F.col("first_id")
        )

    offsets_df = splits_df.select(
        *split_keys,
        (compute_offset("file_path") + 1).alias("to_number"),
        (compute_offset("day") + F.shiftleft("day", DAY_OFFSET_BITS)).alias("to_id"),
    )
    # The offsets are safe to broadcast: one row per split, comparable in size to the scan's own plan.
    joined_df = lines_df.join(F.broadcast(offsets_df), split_keys)
    other_columns = [
        name for name in lines_df.columns if name not in ("record_id", *split_keys)
    ]
    return joined_df.selectExpr(
        "record_id + to_id record_id",
        "file_path",
        "record_id + to_number line_number",
        *other_columns,
    )


def _with_scan_ids(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(F.monotonically_increasing_id().alias("record_id"), "*")


def _line_separator(blank_lines: bool) -> str:
    return "\n\n" if blank_lines else "\n"


def write_lines(
    df: DataFrame, column: str, path: str, blank_lines: bool = False
) -> None:
    """Overwrite the folder ``path`` with the text in ``column``, optionally adding a blank line after each line."""
    df.select(column).write.mode("overwrite").text(
        path, lineSep=_line_separator(blank_lines)
    )


def read_enriched(
    spark: SparkSession, path: str, line_format: LineFormat = LineFormat()
) -> DataFrame:
    """Read enriched text into ``enriched_line`` and ``flags`` (the last field), skipping blank lines."""
    lines_df = spark.read.text(path).where(F.col("value") != "")
    flags = F.substring_index("value", line_format.field_separator, -1)
    return lines_df.select(F.col("value").alias("enriched_line"), flags.alias("flags"))
