"""Shared sources, deduplication, state store settings and triggers for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.lines import LineFormat
from topicloom.operators.batches import batch_to_columns, map_batches
from topicloom.operators.records import parse_records
from topicloom.session import default_settings, get_fixed_shuffle_partitions
from topicloom.sources.tables import SCHEMAS
from topicloom.storage.files import is_file, join_path, read_parquet_or_empty, read_json

STATE_STORE_SETTINGS = {
    # Keep state on disk instead of the JVM heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per partition instead of four for stream-stream joins.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
BATCH_BYTES_PER_PARTITION = 256 << 20


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Without a ``trigger_interval`` such as "1 minute", the job processes the available files and stops.
    Micro-batches are limited to ``max_files_per_batch`` files if set, and by size in bytes otherwise.
    """

    trigger_interval: str | None = None
    max_files_per_batch: int | None = None
    line_format: LineFormat = LineFormat()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, the last batch may be replayed with the same batch ID and rows."""

    rows: DataFrame
    number: int
    stream_id: str

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to this batch's partition of a Parquet table, overwriting any earlier attempt."""
        df.write.mode("overwrite").parquet(
            join_path(path, f"stream={self.stream_id}", f"batch={self.number}")
        )

    def check_continues(self, metadata: dict, path: str) -> None:
        """Raise if stored totals were built under another progress folder, whose batch numbers mean nothing here."""
        if metadata.get("stream_id", self.stream_id) != self.stream_id:
            raise ValueError(f"{path} belongs to a stream with another progress folder")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows written to ``path`` by ``MicroBatch.write``."""
    return read_parquet_or_empty(spark, path, schema).drop("stream", "batch")


class StreamingJob:
    """A streaming job that uses ``progress`` as its checkpoint location."""

    def __init__(self, spark: SparkSession, progress: str, options: StreamOptions):
        self.spark = spark
        self.progress = progress
        self.options = options

    def read(self, path: str, table_name: str) -> DataFrame:
        """Read a Parquet directory or single file as a stream, using the declared schema of ``table_name``."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        if self.options.max_files_per_batch:
            reader = reader.option(
                "maxFilesPerTrigger", self.options.max_files_per_batch
            )
        else:
            reader = reader.option(
                "maxBytesPerTrigger",
                BATCH_BYTES_PER_PARTITION * get_fixed_shuffle_partitions(self.spark),
            )
        if is_file(self.spark, path):
            # File stream sources require a directory or glob, so wrap the file name in a glob with one alternative.
            parent_dir, separator, file_name = str(path).rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return reader.parquet(path)

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate by ``record_id``. All IDs stay in the on-disk state store, so rows may arrive in any order."""
        return drop_nearby_duplicates(df).dropDuplicates(["record_id"])

    def records(self, feed_path: str, *columns: str | Column) -> DataFrame:
        """Return valid, deduplicated feed records with ``record_id``, ``received_at`` and ``columns``."""
        records = parse_records(
            self.read(feed_path, "bid_feed"), self.options.line_format
        )
        return self.without_copies(records.select("record_id", "received_at", *columns))

    def start(
        self, df: DataFrame, batch_handler: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Start the query. ``batch_handler`` is called for every non-empty batch and must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so stateful operators commit exactly once, however much of it the handler reads.
            try:
                if batch_df.persist().count():
                    batch_handler(
                        MicroBatch(
                            batch_df,
                            batch_id,
                            read_json(self.spark, join_path(self.progress, "metadata"))[
                                "id"
                            ],
                        )
                    )
            finally:
                batch_df.unpersist()

        interval = self.options.trigger_interval
        writer = df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.progress
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # Each shuffle partition gets a state store, and the partition count is fixed for the life of the checkpoint.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                get_fixed_shuffle_partitions(self.spark)
            )
        }
        with default_settings(self.spark, STATE_STORE_SETTINGS | shuffle_settings):
            return writer.start()


def drop_nearby_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id`` within each Arrow batch.

    A streaming ``dropDuplicates`` does no map-side aggregation, so without this step a heavily duplicated
    record would skew the shuffle by sending all of its duplicates to the same task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(
                batch["record_id"].to_numpy(), return_index=True
            )
            yield batch_to_columns(batch.take(first_indices))

    return map_batches(df, deduplicate_batches, df.schema)
