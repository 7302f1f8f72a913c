"""Post-enrichment step: encode archived and new bids as click-prediction features using a shared feature index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicloom.model import TopicModel
from topicloom.operators.clicks import build_click_labels, label_impressions
from topicloom.operators.features import encode_bids, build_feature_index
from topicloom.sources.logs import LogSource
from topicloom.storage.stored_table import StoredTable

MIN_RECORDS_PER_PAIR = 5


def save_feature_index(
    archive: LogSource,
    outcomes: DataFrame,
    model: TopicModel,
    model_name: str,
    path: str,
    min_records: int = MIN_RECORDS_PER_PAIR,
) -> None:
    """Index frequent pairs in archived impressions, offset by the topic count, and save them with the model name."""
    _require_stored_ids(archive)
    archive.check_outputs(path)
    impressions = label_impressions(
        archive.records().select("record_id", "line"), outcomes
    )
    feature_index = build_feature_index(
        impressions, model.settings.num_topics, min_records, archive.line_format
    )
    StoredTable(archive.spark, path).commit(
        feature_index, _build_model_metadata(model, model_name)
    )


def write_features(
    source: LogSource,
    outcomes: DataFrame,
    model: TopicModel,
    model_name: str,
    index_path: str,
    output: str,
) -> DataFrame:
    """Encode the records in ``source`` using only the saved feature index and overwrite the ``output`` table.

    Returns that table: ``record_id``, ``label`` (1 if clicked, null if there was no impression), ``feature_indexes``
    and ``n_unindexed``, the number of the record's pairs missing from the index.
    """
    _require_stored_ids(source)
    source.check_outputs(output, other_inputs=[index_path])
    index_table = StoredTable(source.spark, index_path)
    feature_index = index_table.read()
    if index_table.notes != _build_model_metadata(model, model_name):
        raise ValueError(
            f"the numbering was made for {index_table.notes}, not for {_build_model_metadata(model, model_name)}"
        )
    encoded = encode_bids(
        source.spread_records(), model, feature_index, source.line_format
    )
    labelled = encoded.join(build_click_labels(outcomes), "record_id", "left")
    features = labelled.selectExpr(
        "record_id", "int(clicked) AS label", "feature_indexes", "n_unindexed"
    )
    features.write.mode("overwrite").parquet(output)
    return source.spark.read.schema(features.schema).parquet(output)


def _build_model_metadata(model: TopicModel, model_name: str) -> dict:
    return {"topic_model": model_name, "num_topics": model.settings.num_topics}


def _require_stored_ids(source: LogSource) -> None:
    if not source.stable_ids:
        raise ValueError(
            "records need stored ids in order to be matched with their outcomes"
        )
