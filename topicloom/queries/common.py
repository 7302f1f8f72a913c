"""Model names and helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.model import TopicModel
from topicloom.operators.records import with_terms
from topicloom.operators.scoring import with_mixtures
from topicloom.sources.logs import LogSource

# Catalog model names: the production model, its predecessor, and a three-topic model.
LIVE = "live"
PREVIOUS = "previous"
COARSE = "coarse"


def infer_mixtures(
    source: LogSource, model: TopicModel, *keep_cols: str | Column
) -> DataFrame:
    """Return ``keep_cols`` plus the converged topic mixture and flags for every record."""
    return with_mixtures(
        with_terms(source.spread_records(), model.settings, *keep_cols), model
    )


def term_bucket() -> Column:
    return F.col("term").cast("int").alias("term_bucket")
