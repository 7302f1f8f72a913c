"""Running aggregates stored in a Parquet table and updated exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from topicloom.storage.stored_table import StoredTable
from topicloom.streaming.runner import MicroBatch

# Number of parts at one level that are compacted into a single part at the next level.
FAN_IN = 8


class RunningAggregates:
    """A table with one row per key, whose other columns are mergeable aggregates such as sums.

    Upserts write only the changed keys, which are merged with the stored rows on read. Write cost therefore scales
    with batch size rather than table size, and compaction keeps the part count logarithmic in the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merges: Mapping[str, Column],
    ):
        self._table = StoredTable(spark, path)
        self._schema = schema
        self._keys = keys
        self._merges = [agg_expr.alias(name) for name, agg_expr in merges.items()]

    def merged(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key."""
        return df.groupBy(*self._keys).agg(*self._merges)

    def read(self) -> DataFrame:
        if not self._table.parts:
            return self._table.spark.read.schema(self._schema).parquet()
        return (
            self._table.read()
            if len(self._table.parts) == 1
            else self.merged(self._table.read())
        )

    def includes(self, batch: MicroBatch) -> bool:
        batch.check_continues(self._table.notes, self._table.path)
        return batch.number <= self._table.notes.get("batch", -1)

    def upsert(self, batch: MicroBatch, changes: DataFrame) -> None:
        """Insert new keys and merge aggregates for existing keys. ``changes`` must have one row per key."""
        if self.includes(batch):
            return
        n_upserts = self._table.notes.get("n_upserts", 0) + 1
        parts, compaction_level = self._table.parts, 0
        while n_upserts % FAN_IN ** (compaction_level + 1) == 0:
            compaction_level += 1
        n_retained_parts = len(parts) - compaction_level * (FAN_IN - 1)
        if compaction_level:
            changes = self.merged(
                changes.unionByName(self._table.read(parts[n_retained_parts:]))
            )
        metadata = {
            "stream_id": batch.stream_id,
            "batch": batch.number,
            "n_upserts": n_upserts,
        }
        self._table.commit(changes, metadata, keep=parts[:n_retained_parts])
