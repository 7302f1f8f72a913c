"""Co-locate record batches with the model rows they need in the same task.

There are two strategies, both transparent to the batch function:

* Broadcast: a model within the broadcast budget is sent to every executor, so the records are not shuffled.
* Join: a larger model remains a DataFrame. Records are split into fixed-size blocks, and each block is joined with
  the model rows for its distinct terms. A term that occurs in every record is thus shuffled once per block, not once
  per token, and no task holds more than one block at a time.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import topicloom
from topicloom.model import ModelSlice, TopicModel, to_sorted_arrays
from topicloom.storage.scratch import materialize

# Pickle the package's functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(topicloom)

Columns = Mapping[str, object]
BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]]
ModelBatchFunction = Callable[[Iterable[pa.RecordBatch], ModelSlice], Iterable[Columns]]

FREEZE_SETTING = "spark.topicloom.freezeWorkerHeap"
RECORDS_PER_BLOCK = 10_000
# Batches of long records are split into slices whose tokens need about this many numeric values (16 MB).
NUMBERS_PER_SLICE = 2_000_000


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.schema.names, batch.columns))


def map_batches(
    df: DataFrame,
    func: BatchFunction,
    schema: StructType | str,
    values_per_token: int = 10,
) -> DataFrame:
    """Apply ``func`` once per partition. It yields mappings of column name to array; omitted columns are null."""
    schema = _as_struct(schema)
    arrow_schema = to_arrow_schema(schema)
    gc_freeze_enabled = (
        df.sparkSession.conf.get(FREEZE_SETTING, "true").lower() == "true"
    )

    def process_partition(batches):
        if gc_freeze_enabled:
            _exclude_libraries_from_gc()
        return _to_batches(
            func(_split_batches(batches, values_per_token)), arrow_schema
        )

    return df.mapInArrow(process_partition, schema)


def map_with_model(
    records: DataFrame,
    model: TopicModel,
    func: ModelBatchFunction,
    schema: StructType | str,
) -> DataFrame:
    """Like ``map_batches`` for rows with a ``terms`` array; ``func`` also receives the model rows for those terms.

    Materialized input may include a precomputed ``block`` column for the join strategy.
    """
    if not model.fits_broadcast:
        return _map_with_joined_model(records, model, func, _as_struct(schema))
    settings = model.settings
    totals = model.topic_totals
    model_bc = model.broadcast()

    def apply_with_model(batches):
        return func(batches, ModelSlice(settings, totals, *model_bc.value))

    return map_batches(records, apply_with_model, schema, settings.num_topics)


def with_model_columns(
    records: DataFrame,
    model: TopicModel,
    func: Callable[[pa.RecordBatch, ModelSlice], Columns],
    added: str,
) -> DataFrame:
    """Add the columns that ``func`` computes for each batch of ``records``. ``added`` is their DDL schema.

    Spark cannot prune columns through a Python UDF, so select the required columns beforehand.
    """
    added_schema = _as_struct(added)
    passthrough_fields = [
        field for field in records.schema if field.name not in added_schema.names
    ]

    def add_columns(batches, model_slice):
        for batch in batches:
            yield {**batch_to_columns(batch), **func(batch, model_slice)}

    return map_with_model(
        records, model, add_columns, StructType([*passthrough_fields, *added_schema])
    )


def _map_with_joined_model(
    records: DataFrame, model: TopicModel, func: ModelBatchFunction, schema: StructType
) -> DataFrame:
    settings = model.settings
    totals = model.topic_totals
    arrow_schema = to_arrow_schema(schema)
    blocks = records
    if "block" not in records.columns:
        # Block ids depend on row positions, so materialize them before two branches of the plan read them.
        blocks = materialize(
            records.selectExpr(
                "*", f"monotonically_increasing_id() div {RECORDS_PER_BLOCK} block"
            )
        )
    block_terms = blocks.select(
        F.col("block").alias("for_block"), F.explode("terms").alias("term")
    ).distinct()
    block_weights = block_terms.join(model.weights, "term")

    def process_block(block, weights):
        model_slice = ModelSlice(
            settings, totals, *to_sorted_arrays(weights, settings.num_topics)
        )
        results = func(
            _split_batches(
                block.drop_columns("block").to_batches(), settings.num_topics
            ),
            model_slice,
        )
        return pa.Table.from_batches(_to_batches(results, arrow_schema), arrow_schema)

    return (
        blocks.groupBy("block")
        .cogroup(block_weights.groupBy("for_block"))
        .applyInArrow(process_block, schema)
    )


def _exclude_libraries_from_gc() -> None:
    """Freeze the worker's heap once, so that garbage collection skips objects that are already loaded.

    Workers run a collection after every task, and scanning all of pandas and Arrow takes longer than a short task.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _split_batches(
    batches: Iterable[pa.RecordBatch], values_per_token: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with a bounded token count. A record is never split."""
    max_tokens = 1 + NUMBERS_PER_SLICE // values_per_token
    for batch in batches:
        if "terms" not in batch.schema.names:
            yield batch
            continue
        offsets = batch["terms"].offsets.to_numpy().astype("int64")
        start = 0
        while start < len(batch):
            end = min(
                len(batch), int(offsets.searchsorted(offsets[start] + max_tokens))
            )
            yield batch.slice(start, end - start)
            start = end


def _to_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        n_rows = len(next(iter(columns.values())))
        arrays = [
            (
                columns[field.name]
                if field.name in columns
                else pa.nulls(n_rows, field.type)
            )
            for field in schema
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
