"""Statistics over scored records, which have ``topic_weights`` and ``flags`` columns.

Each task pre-aggregates its records to a few values per topic, so a topic's records never end up in one partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.bags import to_matrix
from topicloom.functions.topics import explode_topics, sum_per_topic
from topicloom.operators.batches import map_batches
from topicloom.operators.vocabulary import total

RANKING_DECIMALS = 6


def compute_topic_sums(scored: DataFrame, num_topics: int, *keys: str) -> DataFrame:
    """Group by ``keys`` and return ``n_records``, with ``flags`` and ``topic_weights`` summed element-wise."""
    sums = [
        sum_per_topic(name, num_topics).alias(name)
        for name in ("flags", "topic_weights")
    ]
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"), *sums)


def compute_topic_means(topic_sums: DataFrame, *keys: str) -> DataFrame:
    """Explode ``compute_topic_sums`` output to ``keys``, ``topic``, ``n_records``, ``n_flagged``, ``mean_weight``."""
    exploded = explode_topics(
        topic_sums, *keys, "n_records", n_flagged="flags", weight="topic_weights"
    )
    mean_weight = F.try_divide("weight", "n_records").alias("mean_weight")
    return exploded.select(*keys, "topic", "n_records", "n_flagged", mean_weight)


def topic_drift(
    archived_records: DataFrame, new_records: DataFrame, num_topics: int
) -> DataFrame:
    """Compare each topic's mean weight and flag rate in archived and new records. An empty input gives null metrics."""
    log_stats, feed_stats = (
        compute_topic_means(compute_topic_sums(scored, num_topics)).selectExpr(
            "topic",
            f"mean_weight AS {prefix}_weight",
            f"try_divide(n_flagged, n_records) AS {prefix}_flag_rate",
        )
        for prefix, scored in (("log", archived_records), ("feed", new_records))
    )
    ratio = F.try_divide("feed_weight", "log_weight").alias("weight_ratio")
    joined = log_stats.join(feed_stats, "topic")
    return joined.select(
        "topic", "log_weight", "feed_weight", ratio, "log_flag_rate", "feed_flag_rate"
    )


def compute_flag_overlaps(
    flagged: DataFrame, flags_a: tuple[str, int], flags_b: tuple[str, int]
) -> DataFrame:
    """Count co-occurrences between two flag arrays, each specified as (column name, number of topics).

    Returns one row per (``topic_a``, ``topic_b``) pair, with ``n_records``, the number of records flagged for
    each topic (``n_a``, ``n_b``) and ``n_both``. All counts for a batch come from one matrix multiplication.
    """
    size_a, size_b = flags_a[1], flags_b[1]

    def count_cooccurrences(batches):
        # Appending a column of ones to both matrices also yields the marginal counts and the record count.
        counts = np.zeros((size_a + 1, size_b + 1), np.int64)
        for batch in batches:
            ones = np.ones((len(batch), 1))
            a, b = (
                np.hstack([to_matrix(batch[column], size), ones])
                for column, size in (flags_a, flags_b)
            )
            counts += (a.T @ b).astype(np.int64)
        a, b = np.divmod(np.arange(size_a * size_b), size_b)
        yield {
            "cell": a * size_b + b,
            "n_records": np.full(len(a), counts[-1, -1]),
            "n_a": counts[a, -1],
            "n_b": counts[-1, b],
            "n_both": counts[a, b],
        }

    count_cols = ("n_records", "n_a", "n_b", "n_both")
    schema = ", ".join(f"{name} long" for name in ("cell", *count_cols))
    partial_counts = map_batches(
        flagged.select(*dict.fromkeys([flags_a[0], flags_b[0]])),
        count_cooccurrences,
        schema,
    )
    all_cells = flagged.sparkSession.range(0, size_a * size_b, 1, 1).toDF("cell")
    by_cell = partial_counts.unionByName(all_cells, allowMissingColumns=True).groupBy(
        "cell"
    )
    return by_cell.agg(*(total(name).alias(name) for name in count_cols)).selectExpr(
        f"int(cell div {size_b}) AS topic_a",
        f"int(cell % {size_b}) AS topic_b",
        *count_cols,
    )


def get_top_records_per_topic(
    mixtures: DataFrame, num_topics: int, top_n: int
) -> DataFrame:
    """Return each topic's ``top_n`` records by weight, compared at six decimals. Ties are broken by the lowest ID."""

    def select_candidates(batches):
        # Keep every row that could tie with the batch's n-th largest weight after rounding, so the ranking is exact.
        for batch in batches:
            weights = to_matrix(batch["topic_weights"], num_topics)
            cutoff_index = max(len(batch) - top_n, 0)
            thresholds = (
                np.partition(weights, cutoff_index, axis=0)[cutoff_index]
                - 2 * 10.0**-RANKING_DECIMALS
            )
            row_indices, topics = np.nonzero(weights >= thresholds)
            record_columns = {
                name: batch[name].take(row_indices) for name in ("record_id", "n_known")
            }
            yield {
                "topic": topics.astype(np.int32),
                "weight": weights[row_indices, topics],
                **record_columns,
            }

    records = mixtures.select("record_id", "n_known", "topic_weights")
    candidates = map_batches(
        records,
        select_candidates,
        "topic int, record_id long, weight double, n_known long",
    )
    window = Window.partitionBy("topic").orderBy(
        F.round("weight", RANKING_DECIMALS).desc(), "record_id"
    )
    ranked = candidates.withColumn("record_rank", F.row_number().over(window)).where(
        F.col("record_rank") <= top_n
    )
    return ranked.select("topic", "record_rank", "record_id", "weight", "n_known")
