"""Approximate statistics from mergeable sketches, whose size is independent of the input size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from topicloom.functions.topics import explode_topics
from topicloom.operators.records import explode_tokens

# 2^14 HyperLogLog registers take 16 KiB and have a standard error of 0.8%.
HLL_BITS = 14
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def build_daily_vocabulary_sketches(records: DataFrame, day_col: str) -> DataFrame:
    """Per value of the column ``day``: the exact ``n_tokens`` and a ``sketch`` of the distinct keywords."""
    # Hash the keywords because the sketch ignores empty strings, and the empty keyword must be counted.
    return _build_hll_sketches(
        explode_tokens(records, day_col), [day_col], F.xxhash64("keyword"), "n_tokens"
    )


def build_daily_reach_sketches(flagged: DataFrame, day_col: str) -> DataFrame:
    """Return the exact ``n_flagged`` record count and an HLL ``sketch`` of their viewers for each topic and day."""
    flagged_topics = explode_topics(flagged, day_col, "viewer_id", flag="flags").where(
        "flag = 1"
    )
    return _build_hll_sketches(
        flagged_topics, ["topic", day_col], F.col("viewer_id"), "n_flagged"
    )


def estimate_distinct_count() -> Column:
    """Return an aggregate that merges ``sketch`` values, e.g. over a date range, and estimates the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))


def with_running_distinct(
    sketches: DataFrame, day_col: str, daily_col: str, running_col: str, *keys: str
) -> DataFrame:
    """Replace ``sketch`` with daily and cumulative distinct count estimates. The window has one row per day."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(day_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_count = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))
    return sketches.withColumns(
        {daily_col: F.hll_sketch_estimate("sketch"), running_col: running_count}
    ).drop("sketch")


def find_frequent_keywords(records: DataFrame, min_share: float) -> DataFrame:
    """Return ``keyword``, ``approx_n`` and ``total_tokens`` for every keyword above ``min_share`` of all tokens.

    The count error is less than an eighth of that share, so no keyword below half of it is reported.
    """
    # The error of a frequent-items sketch with m counters is at most 3.5 / m of the total.
    n_counters = math.ceil(3.5 * 8 / min_share)
    cutoff = 0.75 * min_share
    partial_sketches = _group_for_merge(explode_tokens(records)).agg(
        F.expr(f"approx_top_k_accumulate(keyword, {n_counters}) AS sketch"),
        F.count(F.lit(1)).alias("n"),
    )
    # Spark fails when combining zero sketches. Group by a constant so that empty input produces no groups instead.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n").alias("total_tokens"),
    )
    top_keywords = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    estimates = merged.select(
        F.inline(top_keywords).alias("keyword", "approx_n"), "total_tokens"
    )
    return estimates.where(F.col("approx_n") >= cutoff * F.col("total_tokens"))


def estimate_weight_percentiles(
    mixtures: DataFrame, percentiles: Sequence[int], rank_error: float = 0.0005
) -> DataFrame:
    """Return ``topic``, ``pct`` and the estimated ``weight`` percentile, within ``rank_error`` of the true rank."""
    # A KLL sketch of size k has a rank error below 3 / k with 99% confidence, and very rarely reaches twice that.
    sketch = F.kll_sketch_agg_double("weight", math.ceil(3 / rank_error))
    partial_sketches = _group_for_merge(
        explode_topics(mixtures, weight="topic_weights"), "topic"
    ).agg(sketch.alias("sketch"))
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), probabilities
    )
    by_topic = partial_sketches.groupBy("topic").agg(quantiles.alias("weights"))
    return by_topic.select(
        "topic",
        F.inline(F.arrays_zip(F.lit(list(percentiles)), "weights")).alias(
            "pct", "weight"
        ),
    )


def _group_for_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        *keys, "merge_group"
    )


def _build_hll_sketches(
    df: DataFrame, keys: Sequence[str], value: Column, count_col: str
) -> DataFrame:
    sketch = F.hll_sketch_agg(value, HLL_BITS)
    partial_sketches = _group_for_merge(df, *keys).agg(
        F.count(F.lit(1)).alias("n"), sketch.alias("sketch")
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("n").alias(count_col), F.hll_union_agg("sketch").alias("sketch")
    )
