"""Globally ordered row indexes and prefix sums, computed without shuffling all rows to a single partition.

Rows are range-partitioned on the full sort key, so even a very large file or group of equal counts is split across
partitions. Each row's result is its partition-local value plus the totals of all preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.session import create_local_dataframe
from topicloom.storage.scratch import materialize

# Number of low bits in which monotonically_increasing_id() stores a row's offset within its partition.
ROW_OFFSET_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add ``output_col`` with row indexes 0 to n - 1, ordered by ``order_by``, which must have no ties."""
    row_index = F.col("_start") + F.col("_id").bitwiseAND((1 << ROW_OFFSET_BITS) - 1)
    return _with_partition_offsets(df, order_by, F.lit(1)).select(
        *df.columns, row_index.alias(output_col)
    )


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str | Column], count_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the exclusive prefix sum of ``count_col``. ``order_by`` must have no ties."""
    window = (
        Window.partitionBy("_range")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.col("_start") + F.sum(count_col).over(window) - F.col(count_col)
    return _with_partition_offsets(df, order_by, F.col(count_col)).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def index_lines(lines: DataFrame) -> DataFrame:
    """Return each line's ``record_id`` and ``record_index``, ordered by file and then by position within the file."""
    position_cols = [
        name
        for name in ("byte_offset", "line_number", "split_start")
        if name in lines.columns
    ]
    order_by = ["file_path", *position_cols, "record_id"]
    return with_row_index(lines.select(order_by), order_by, "record_index").select(
        "record_id", "record_index"
    )


def _with_partition_offsets(
    df: DataFrame, order_by: Sequence[str | Column], count_col: Column
) -> DataFrame:
    """Add ``_range`` (partition id), an increasing ``_id`` and ``_start`` (``count_col`` sum of earlier partitions)."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so materialize to ensure that counting and indexing see the same partitions.
    indexed = materialize(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    indexed = indexed.withColumn("_range", F.shiftright("_id", ROW_OFFSET_BITS))
    partition_totals = sorted(indexed.groupBy("_range").agg(F.sum(count_col)).collect())
    offsets = create_local_dataframe(
        df.sparkSession,
        "_range long, _start long",
        _range=[partition_id for partition_id, _ in partition_totals],
        _start=list(accumulate((total for _, total in partition_totals), initial=0))[
            :-1
        ],
    )
    # The broadcast table has only one row per shuffle partition.
    return indexed.join(F.broadcast(offsets), "_range")
