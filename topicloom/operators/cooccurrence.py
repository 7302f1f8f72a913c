"""Exact keyword co-occurrence counts, computed without exploding each record into keyword pairs.

1. A pair cannot be more frequent than either keyword, so keywords below the threshold are filtered out first.
2. Records with the same set of remaining keywords are deduplicated into one weighted row.
3. Each pair is keyed by its less frequent keyword, the anchor. A record emits one array of more frequent partners
   per anchor (a "stripe"; Lin and Dyer, 2010). The most frequent keywords, which would be the hot keys, thus have
   the shortest stripes, and high-volume anchors are also salted across several tasks.
4. Each task sums the stripes of its anchors and emits only the pairs that can still reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.bags import flatten
from topicloom.operators.batches import Columns, map_batches
from topicloom.operators.corpus import encode_records, look_up, index_keywords
from topicloom.operators.vocabulary import count_keywords
from topicloom.storage.scratch import materialize

STRIPES_PER_TASK = 1_000_000


def find_frequent_pairs(records: DataFrame, min_records: int) -> DataFrame:
    """Return ``keyword_a`` < ``keyword_b``, ``n_both`` and ``lift`` for pairs in at least ``min_records`` records."""
    keyword_sets = materialize(
        records.select("record_id", F.array_distinct("keywords").alias("keywords"))
    )
    n_records = keyword_sets.count()
    dictionary = index_keywords(
        count_keywords(keyword_sets).where(F.col("n") >= min_records)
    )
    partial_counts = map_batches(
        _build_stripes(keyword_sets, dictionary),
        partial(_sum_stripes, min_records),
        "anchor long, partner long, n long",
    )
    pairs = partial_counts.groupBy("anchor", "partner").agg(F.sum("n").alias("n_both"))
    pairs = pairs.where(F.col("n_both") >= min_records)
    for side in ("anchor", "partner"):
        pairs = look_up(
            pairs.withColumnRenamed(side, "term_index"), dictionary, "term_index"
        ).drop("term_index")
        pairs = pairs.withColumnsRenamed(
            {"keyword": f"{side}_keyword", "n": f"{side}_n"}
        )
    return pairs.select(
        F.least("anchor_keyword", "partner_keyword").alias("keyword_a"),
        F.greatest("anchor_keyword", "partner_keyword").alias("keyword_b"),
        "n_both",
        (
            F.col("n_both")
            * float(n_records)
            / (F.col("anchor_n").cast("double") * F.col("partner_n"))
        ).alias("lift"),
    )


def _build_stripes(keyword_sets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build stripes with ``anchor``, its record count, its partners (``terms``) and ``weight``, sorted by anchor."""
    weighted_sets = (
        encode_records(keyword_sets, dictionary)
        .groupBy("terms")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    stripes = (
        weighted_sets.withColumn("salt", F.hash("terms"))
        .select("*", F.posexplode("terms").alias("place", "term_index"))
        .where("place > 0")
        .selectExpr("term_index", "slice(terms, 1, place) AS terms", "weight", "salt")
    )
    stripes = look_up(stripes, dictionary, "term_index").drop("keyword")
    stripes = stripes.withColumnsRenamed(
        {"term_index": "anchor", "n": "anchor_records"}
    )
    salt_bucket = F.pmod("salt", F.ceil(F.col("anchor_records") / STRIPES_PER_TASK))
    return (
        stripes.repartition("anchor", salt_bucket)
        .drop("salt")
        .sortWithinPartitions("anchor")
    )


def _sum_stripes(
    min_records: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        stripe_idx, partners = flatten(batch["terms"])
        weights = batch["weight"].to_numpy()
        anchors, first_idx, anchor_idx = np.unique(
            batch["anchor"].to_numpy(), return_index=True, return_inverse=True
        )
        stride = partners.max() + 1
        pair_keys, pair_idx = np.unique(
            anchor_idx[stripe_idx] * stride + partners, return_inverse=True
        )
        counts = np.bincount(pair_idx, weights[stripe_idx]).astype(np.int64)
        # Prune on an upper bound: assume the partner occurs in all of the anchor's records outside this batch.
        n_outside_batch = batch["anchor_records"].to_numpy()[first_idx] - np.bincount(
            anchor_idx, weights
        )
        mask = counts + n_outside_batch[pair_keys // stride] >= min_records
        yield {
            "anchor": anchors[pair_keys[mask] // stride],
            "partner": pair_keys[mask] % stride,
            "n": counts[mask],
        }
