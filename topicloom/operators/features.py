"""Sparse features for click prediction: a bid's topic flags, followed by its other fields, one-hot encoded."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.lines import LineFormat
from topicloom.model import TopicModel
from topicloom.operators.corpus import look_up
from topicloom.operators.numbering import with_row_index
from topicloom.operators.records import with_terms
from topicloom.operators.scoring import with_mixtures


def build_feature_index(
    records: DataFrame, first_index: int, min_records: int, line_format: LineFormat
) -> DataFrame:
    """Assign a ``feature_index`` to each (``field``, ``text``) pair that occurs in ``n`` >= ``min_records`` records.

    Indexes are contiguous from ``first_index``, ordered by field position and then by text. Empty fields and the
    keyword field are excluded.
    """
    fields = records.select(_explode_fields(line_format)).where(
        _is_feature_pair(line_format)
    )
    counts = (
        fields.groupBy("field", "text")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_records)
    )
    indexed = with_row_index(counts, ["field", "text"], "feature_index")
    return indexed.withColumn("feature_index", F.col("feature_index") + first_index)


def encode_bids(
    records: DataFrame,
    model: TopicModel,
    feature_pairs: DataFrame,
    line_format: LineFormat,
) -> DataFrame:
    """Encode flagged topics and (field, text) pairs as sorted ``feature_indexes`` per ``record_id``.

    ``n_unindexed`` counts the record's pairs that are missing from ``feature_pairs``.
    """
    flagged = with_mixtures(
        with_terms(records, model.settings, "record_id", "line"), model
    )
    topics = F.array_compact(
        F.transform("flags", lambda flag, topic: F.when(flag == 1, topic.cast("long")))
    )
    join_key = F.concat_ws(":", "field", "text").alias("keyword")
    # The keyword field's row holds the topics. Its join key is the record id, which matches no pair and avoids skew.
    is_pair = F.col("field") != line_format.keyword_position
    fields = flagged.select("record_id", "flags", _explode_fields(line_format)).where(
        _is_feature_pair(line_format) | ~is_pair
    )
    keyed = fields.select(
        "record_id",
        F.when(is_pair, join_key)
        .otherwise(F.col("record_id").cast("string"))
        .alias("keyword"),
        F.when(~is_pair, topics).alias("topics"),
    )
    indexed = look_up(
        keyed, feature_pairs.select(join_key, "n", "feature_index"), keep_unlisted=True
    )
    indexes = F.concat(
        F.first("topics", ignorenulls=True),
        F.sort_array(F.collect_list("feature_index")),
    )
    n_unindexed = F.count_if(F.col("topics").isNull() & F.col("feature_index").isNull())
    return indexed.groupBy("record_id").agg(
        indexes.alias("feature_indexes"), n_unindexed.alias("n_unindexed")
    )


def _explode_fields(line_format: LineFormat) -> Column:
    return F.posexplode_outer(
        F.split("line", re.escape(line_format.field_separator))
    ).alias("field", "text")


def _is_feature_pair(line_format: LineFormat) -> Column:
    return (F.col("field") != line_format.keyword_position) & (F.col("text") != "")
