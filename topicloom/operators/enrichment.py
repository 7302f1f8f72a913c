"""Enrich records with their topic flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.lines import LineFormat
from topicloom.functions.topics import format_flags
from topicloom.model import TopicModel
from topicloom.operators.records import with_terms
from topicloom.operators.scoring import with_mixtures, with_two_pass_flags

SCORING_RULES = {"two-pass": with_two_pass_flags, "converged": with_mixtures}


def join_mixtures(
    records: DataFrame, mixtures: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Join records one-to-one with their training mixtures.

    Records without tokens have no mixture and are dropped unless ``keep_unmatched`` is set.
    """
    return records.join(mixtures, "record_id", "left" if keep_unmatched else "inner")


def append_flags(
    flagged: DataFrame, line_format: LineFormat = LineFormat()
) -> DataFrame:
    """Add ``enriched_line``: the ``line`` with its comma-separated ``flags`` appended as an extra field."""
    return flagged.withColumn(
        "enriched_line",
        line_format.with_field(F.col("line"), format_flags(F.col("flags"))),
    )


def enrich(
    records: DataFrame,
    model: TopicModel,
    *keep_cols: str,
    rule: str = "two-pass",
    line_format: LineFormat = LineFormat(),
) -> DataFrame:
    """Score parsed records with one of ``SCORING_RULES``; return ``keep_cols``, the scores and ``enriched_line``."""
    if rule not in SCORING_RULES:
        raise ValueError(f"rule must be one of {sorted(SCORING_RULES)}, not {rule!r}")
    return append_flags(
        SCORING_RULES[rule](
            with_terms(records, model.settings, *keep_cols, "line"), model
        ),
        line_format,
    )
