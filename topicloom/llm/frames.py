"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.llm.ragged import run_starts
from topicloom.operators.batches import Columns, batch_to_columns, map_batches
from topicloom.session import bind_to_session, clone_session
from topicloom.storage.scratch import new_scratch_path

BatchTransform = Callable[[pa.RecordBatch], Columns]

# Text is processed in slices of about this size, which bounds the memory used by a task's temporary arrays.
SLICE_BYTES = 2**20
_BYTES_PER_ROW = 64
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Larger batches would be sliced anyway, and both the JVM and the Python worker retain their buffers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows where either is null."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    ).dropna()


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return the result of ``select_valid_texts`` with duplicate rows removed."""
    return select_valid_texts(deduplicate_rows(docs.select("doc_id", "text"), "doc_id"))


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate identical rows with a non-null ``key``, so that duplicates cannot skew that key's partition.

    Duplicate keys are found from the key column alone. Only their rows are compared, starting on the map side.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().where("count > 1").select(key).dropna(), "recurring"
    )
    if duplicate_keys.isEmpty():
        return df
    deduplicated = materialize(
        df.join(duplicate_keys, key, "left_semi").distinct(), "distinct"
    )
    return df.join(duplicate_keys, key, "left_anti").unionByName(deduplicated)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``size`` bytes of text plus one row."""
    for batch in batches:
        row_bytes = np.full(len(batch), _BYTES_PER_ROW)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = run_starts((np.cumsum(row_bytes) - row_bytes) // size).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def map_slices(
    rows: DataFrame,
    compute: BatchTransform,
    schema: StructType | str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each slice of ``rows`` and return the resulting columns."""
    return map_batches(
        rows, lambda batches: map(compute, slice_batches(batches, size)), schema
    )


def map_groups(
    rows: DataFrame,
    key: str,
    compute: BatchTransform,
    schema: StructType | str,
    num_partitions: int,
) -> DataFrame:
    """Apply ``compute`` to each whole group. The caller must number the groups and bound their size.

    Groups are assigned round-robin to a fixed number of partitions, because byte size is a poor predictor of cost.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_group(group):
        return pa.table(
            dict(compute(pa.concat_batches(group.to_batches()))), schema=arrow_schema
        )

    with_int_key = rows.withColumn(key, F.col(key).cast("int"))
    return (
        with_int_key.repartitionById(max(1, num_partitions), key)
        .groupBy(key)
        .applyInArrow(process_group, schema)
    )


def set_aside(
    rows: DataFrame, used_cols: Sequence[str], added_cols: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Give all columns except ``used_cols`` positional names to avoid collisions with intermediate columns.

    Also returns a mapping from new to original names for the columns to keep: all except those in ``added_cols``.
    """
    temp_names = [
        name.lower() if name.lower() in used_cols else f"_{i}"
        for i, name in enumerate(rows.columns)
    ]
    return rows.toDF(*temp_names), {
        new: old
        for new, old in zip(temp_names, rows.columns)
        if old.lower() not in added_cols
    }


def with_computed_columns(
    docs: DataFrame,
    compute: BatchTransform,
    added_ddl: str,
    *,
    keep: Sequence[str] | None = None,
    notes: DataFrame | None = None,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` returns and ``added_ddl`` declares to ``docs``, replacing any of the same name.

    Spark cannot prune columns through a Python UDF, so ``keep`` lists the input columns to return (default: all).
    ``notes`` must have at most one row per ``doc_id``; it is left-joined so that ``compute`` can read its columns.
    """
    added_schema = StructType.fromDDL(added_ddl)
    rows, original_names = set_aside(docs, ("doc_id", "text"), added_schema.names)
    original_names = {
        temp_name: name
        for temp_name, name in original_names.items()
        if keep is None or name in keep
    }
    rows = rows.select(*dict.fromkeys(["doc_id", "text", *original_names]))
    schema = StructType(
        [*(rows.schema[temp_name] for temp_name in original_names), *added_schema]
    )
    if notes is not None:
        rows = rows.join(notes, "doc_id", "left")
    result = map_slices(
        rows, lambda batch: {**batch_to_columns(batch), **compute(batch)}, schema, size
    )
    return result.toDF(*original_names.values(), *added_schema.names)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, releasing upstream shuffle files immediately."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    bind_to_session(clone_session(spark, _MATERIALIZE_CONF), rows).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by an integer key, for joining back to rows that may be skewed on that key.

    Spark splits a skewed join partition only if it shuffles both sides. Recomputing the key with a no-op XOR hides
    the aggregate's existing partitioning from the optimizer.
    """
    return rows.groupBy(key).agg(*aggregates).withColumn(key, F.col(key).bitwiseXOR(0))


def resolve_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``. Other values are ignored, and conflicts resolve to 1."""
    non_null = labels.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "CAST(label AS int) AS label"
    ).dropna()
    return (
        non_null.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return distinct ``doc_id``, ``text`` and ``label`` rows for up to ``max_rows`` labelled ids, sampled by hash."""
    sampled_labels = (
        resolve_binary_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return distinct_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
