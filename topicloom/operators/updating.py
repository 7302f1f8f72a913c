"""Incrementally update a saved model with new records, without retraining. Topic IDs are preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.model import TopicModel
from topicloom.operators.scoring import compute_expected_counts


def compute_updated_weights(
    model: TopicModel, corpus: DataFrame, retention: float = 1.0
) -> DataFrame:
    """Return the ``added`` counts, updated ``weights`` and ``is_new`` flag for each ``term`` in the model or corpus.

    Existing weights are scaled by ``retention``. Below 1 this is an online EM step (Cappé and Moulines, 2009),
    which lets the model adapt to changing traffic; at 1 the existing weights do not decay.
    """
    if not 0 <= retention <= 1:
        raise ValueError(f"retention must lie between 0 and 1, not {retention!r}")
    zeros = F.array_repeat(F.lit(0.0), model.settings.num_topics)
    counts = compute_expected_counts(corpus.select("terms"), model).withColumnRenamed(
        "weights", "added"
    )
    old_weights = F.coalesce("weights", zeros)
    added_counts = F.coalesce("added", zeros)
    return counts.join(model.weights, "term", "full").select(
        "term",
        added_counts.alias("added"),
        F.zip_with(
            old_weights, added_counts, lambda weight, delta: weight * retention + delta
        ).alias("weights"),
        F.col("weights").isNull().alias("is_new"),
    )
