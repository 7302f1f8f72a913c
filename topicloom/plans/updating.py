"""Publish new model versions as new records arrive."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from topicloom.model import TopicModel
from topicloom.operators.records import with_terms
from topicloom.operators.updating import compute_updated_weights
from topicloom.sources.logs import LogSource
from topicloom.sources.models import (
    ModelVersions,
    load_model,
    get_model_input_paths,
    save_model,
)
from topicloom.storage.scratch import materialize

log = logging.getLogger(__name__)


def update_model(feed: LogSource, base_model_path: str, root: str) -> str:
    """Incrementally update the latest model version with unprocessed records and return the resulting path.

    The first version builds on the model at ``base_model_path``. Each version is published atomically with the IDs
    of its ``records`` and its ``changes``, so reruns and restarts never apply a record twice.
    If there are no new records, no further version is published.
    """
    spark = feed.spark
    if not feed.stable_ids:
        raise ValueError("records need stored ids in order to be added only once")
    feed.check_outputs(root, other_inputs=get_model_input_paths(spark, base_model_path))
    versions = ModelVersions(spark, root)
    latest_version = versions.latest()
    model = load_model(
        spark, versions.path(latest_version) if latest_version else base_model_path
    )
    records = feed.records()
    if latest_version:
        # IDs increase over time, so this range filter lets the scan skip the files of most earlier versions.
        in_range = F.col("record_id").between(
            *feed.lines.agg(F.min("record_id"), F.max("record_id")).first()
        )
        records = records.join(
            versions.attachments("records").where(in_range), "record_id", "left_anti"
        )
    corpus = materialize(with_terms(records, model.settings, "record_id"))
    if latest_version and corpus.isEmpty():
        log.info("version %d has seen all records", latest_version)
        return versions.path(latest_version)
    changes = materialize(compute_updated_weights(model, corpus))
    updated_model = TopicModel(model.settings, changes.select("term", "weights"))
    attachments = {"records": corpus.select("record_id"), "changes": changes}
    save_model(
        updated_model, versions.path(latest_version + 1), attachments=attachments
    )
    return versions.path(latest_version + 1)
