"""Persist datasets derived from the logs so that downstream jobs need not parse the raw lines."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructType

from topicloom.functions.bags import BagOfWordsBatch
from topicloom.functions.hashing import DEFAULT_BUCKETS
from topicloom.functions.lines import require_folder_date
from topicloom.operators.batches import map_batches
from topicloom.operators.corpus import (
    build_indexed_dictionary,
    compute_term_frequencies,
)
from topicloom.operators.records import with_buckets
from topicloom.operators.sketches import (
    build_daily_vocabulary_sketches,
    estimate_distinct_count,
)
from topicloom.sources.logs import LogSource
from topicloom.storage.files import join_path

VECTOR_SCHEMA = StructType().add("record_id", LongType()).add("features", VectorUDT())
SKETCH_SCHEMA = "n_tokens long, sketch binary, folder_day date"


def build_corpus(
    source: LogSource, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> None:
    """Write ``record_id`` and ``features``, a sparse vector of bucket counts compatible with ``pyspark.ml``.

    Records without tokens get an empty vector. No shuffle is required. ``path`` must not already exist.
    """
    source.check_outputs(path)
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize_batches(batches):
        for batch in batches:
            bags = BagOfWordsBatch.of_batch(batch)
            arrays_by_field = {
                "type": pa.array(
                    np.zeros(len(batch), np.int8)
                ),  # VectorUDT type 0 is a sparse vector
                "size": pa.array(np.full(len(batch), num_buckets, np.int32)),
                "indices": bags.as_lists(bags.vocabulary[bags.slot].astype(np.int32)),
                "values": bags.as_lists(bags.count.astype(np.float64)),
            }
            arrays = [arrays_by_field[field.name].cast(field.type) for field in fields]
            yield {
                "record_id": batch["record_id"],
                "features": pa.StructArray.from_arrays(arrays, fields=fields),
            }

    corpus = with_buckets(source.spread_records(), "record_id", num_buckets=num_buckets)
    map_batches(corpus, vectorize_batches, VECTOR_SCHEMA).write.parquet(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved corpus as ``record_id``, ``terms`` and ``counts`` for training or scoring."""
    vector = F.unwrap_udt("features")
    terms, counts = (
        vector[field].cast("array<long>") for field in ("indices", "values")
    )
    return (
        spark.read.schema(VECTOR_SCHEMA)
        .parquet(path)
        .select("record_id", terms.alias("terms"), counts.alias("counts"))
    )


def build_dictionary_corpus(source: LogSource, path: str) -> DataFrame:
    """Write the indexed ``dictionary`` and the collision-free ``corpus`` to a new directory and return the corpus."""
    source.check_outputs(path)
    records = source.pinned().records()
    dictionary = build_indexed_dictionary(records)
    corpus = compute_term_frequencies(records, dictionary)
    for name, df in (("dictionary", dictionary), ("corpus", corpus)):
        df.write.parquet(join_path(path, name))
    return source.spark.read.schema(corpus.schema).parquet(join_path(path, "corpus"))


def store_vocabulary_sketches(source: LogSource, path: str) -> DataFrame:
    """Write one vocabulary sketch per ``folder_day``, overwriting only those partitions, and return the full table."""
    source.check_outputs(path)
    records = source.records().withColumn(
        "folder_day", require_folder_date(F.col("file_path"))
    )
    writer = build_daily_vocabulary_sketches(records, "folder_day").write.partitionBy(
        "folder_day"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return source.spark.read.schema(SKETCH_SCHEMA).parquet(path)


def estimate_vocabulary(
    spark: SparkSession, path: str, start_date: date, end_date: date
) -> int:
    """The number of distinct keywords in a range of days, from the stored summaries alone."""
    sketches = (
        spark.read.schema(SKETCH_SCHEMA)
        .parquet(path)
        .where(F.col("folder_day").between(start_date, end_date))
    )
    return sketches.agg(estimate_distinct_count()).first()[0] or 0
