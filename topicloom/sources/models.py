"""Save and load topic models.

A model is a ``StoredTable`` of ``term`` and ``weights``, with its settings in the commit metadata. Saves are atomic:
new files are written alongside the previous model and committed last, so either the old or the new model loads after
an interruption. Nothing is deleted. Attached tables, such as the dictionary, are also written before the commit.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.model import LdaSettings, TopicModel
from topicloom.sources.tables import Tables
from topicloom.storage.files import (
    list_folder,
    join_path,
    check_no_path_overlap,
    write_json,
)
from topicloom.storage.stored_table import StoredTable

# Written first, so that even a partially written model folder can be identified.
MARKER_FILE = "_topic_model.json"
WEIGHTS_SCHEMA = "term long, weights array<double>"


class InvalidModelError(ValueError):
    """Raised when a model is missing, is partially written or has invalid weights."""


def build_catalog_path(tables_folder: str, model_name: str) -> str:
    """Build the model path used to load a model from the catalog tables."""
    return f"{tables_folder}#{model_name}"


def _parse_catalog_path(spark: SparkSession, path: str) -> tuple[Tables, str] | None:
    match = re.fullmatch(r"(.+)#([^/]+)", str(path))
    return (Tables(spark, match[1]), match[2]) if match else None


def get_model_input_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths read when loading the model at ``path``. Job outputs must not overlap them."""
    catalog_entry = _parse_catalog_path(spark, path)
    return (
        [catalog_entry[0].path("topic_models"), catalog_entry[0].path("model_terms")]
        if catalog_entry
        else [path]
    )


def check_model_path(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is non-empty and does not hold a complete or partially written model."""
    names = list_folder(spark, path)
    if names and not any(name.startswith(MARKER_FILE) for name in names):
        raise FileExistsError(f"{path} is not a model folder: it holds {names[-1]}")


def save_model(
    model: TopicModel,
    path: str,
    metadata: dict | None = None,
    attachments: Mapping[str, DataFrame] | None = None,
) -> TopicModel:
    """Validate the model, commit it to ``path``, and return it reloaded from there.

    A model with no terms never replaces a non-empty model.
    """
    spark = model.weights.sparkSession
    attachments = attachments or {}
    check_model_path(spark, path)
    check_no_path_overlap(
        spark, {file.rpartition("/")[0] for file in model.weights.inputFiles()}, [path]
    )
    n_terms = _validate_and_count_terms(model, "the model to be saved")
    table = StoredTable(spark, path)
    if not n_terms and table.notes.get("n_terms"):
        raise InvalidModelError(
            f"the model to be saved has no terms, so the one at {path} is kept"
        )
    if not table.parts:
        write_json(spark, join_path(path, MARKER_FILE), {"format": 2})
    attachment_metadata = {}
    for name, df in attachments.items():
        attachment_metadata[name] = {
            "folder": f"{name}-{uuid.uuid4().hex}",
            "schema": df.schema.jsonValue(),
        }
        df.write.parquet(join_path(path, attachment_metadata[name]["folder"]))
    commit_metadata = {
        "settings": asdict(model.settings),
        "n_terms": n_terms,
        "notes": metadata or {},
        "attachments": attachment_metadata,
    }
    table.commit(
        model.weights.selectExpr("CAST(term AS long) AS term", "weights"),
        commit_metadata,
    )
    return _open(table)


def load_model(
    spark: SparkSession, path: str, num_topics: int | None = None
) -> TopicModel:
    """Load and validate a model. If given, ``num_topics`` must match the model's topic count.

    ``path`` is a model folder, a ``build_catalog_path`` result, or a ``ModelVersions`` root (loads the latest version).
    """
    if catalog_entry := _parse_catalog_path(spark, path):
        tables, name = catalog_entry
        model, n_saved_terms = tables.model(name), None
    else:
        versions = ModelVersions(spark, path)
        if latest_version := versions.latest():
            path = versions.path(latest_version)
        model = _open(_require_complete_table(spark, path))
        n_saved_terms = model.max_terms
    if num_topics not in (None, model.settings.num_topics):
        raise ValueError(
            f"the model at {path} has {model.settings.num_topics} topics, not {num_topics}"
        )
    n_terms = _validate_and_count_terms(model, f"the model at {path}")
    if n_saved_terms not in (None, n_terms):
        raise InvalidModelError(
            f"the model at {path} was saved with {n_saved_terms} terms but has {n_terms}"
        )
    return TopicModel(model.settings, model.weights, n_terms)


def load_attachment(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a table that was saved with the model."""
    folder, schema = _resolve_attachment(spark, path, name)
    return spark.read.schema(schema).parquet(folder)


def get_weights_folder(spark: SparkSession, path: str) -> str:
    """Return the folder that holds the model's current weights as plain Parquet files."""
    return join_path(path, *_require_complete_table(spark, path).parts)


def load_model_metadata(spark: SparkSession, path: str) -> dict | None:
    """Return the metadata of the committed model at ``path``, or None if there is no such model."""
    return StoredTable(spark, path).notes.get("notes")


class ModelVersions:
    """Models in ``version=1``, ``version=2``, ... under a root folder. Publishing leaves older versions untouched."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, version: int) -> str:
        return join_path(self.root, f"version={version}")

    def notes(self, version: int) -> dict | None:
        return load_model_metadata(self.spark, self.path(version))

    def numbers(self) -> list[int]:
        """List committed versions, oldest first. Versions are written in order, so only the last can be incomplete."""
        matches = (
            re.fullmatch(r"version=(\d+)", name)
            for name in list_folder(self.spark, self.root)
        )
        versions = sorted(int(match[1]) for match in matches if match)
        return (
            versions
            if not versions or self.notes(versions[-1]) is not None
            else versions[:-1]
        )

    def latest(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(self.numbers(), default=0)

    def attachments(self, name: str) -> DataFrame:
        """Return the union of the named attachment across all committed versions."""
        folders, schemas = zip(
            *(
                _resolve_attachment(self.spark, self.path(version), name)
                for version in self.numbers()
            )
        )
        return self.spark.read.schema(schemas[-1]).parquet(*folders)


def _resolve_attachment(
    spark: SparkSession, path: str, name: str
) -> tuple[str, StructType]:
    attachment_metadata = _require_complete_table(spark, path).notes["attachments"]
    if name not in attachment_metadata:
        raise InvalidModelError(f"the model at {path} has no {name}")
    return join_path(path, attachment_metadata[name]["folder"]), StructType.fromJson(
        attachment_metadata[name]["schema"]
    )


def _require_complete_table(spark: SparkSession, path: str) -> StoredTable:
    table = StoredTable(spark, path)
    if "settings" not in table.notes:
        raise InvalidModelError(f"no complete model at {path}")
    return table


def _open(table: StoredTable) -> TopicModel:
    return TopicModel(
        LdaSettings(**table.notes["settings"]), table.read(), table.notes["n_terms"]
    )


def _validate_and_count_terms(model: TopicModel, description: str) -> int:
    """Validate every row of the model's weights and return the number of terms."""
    settings = model.settings
    in_range = F.col("term").between(0, settings.num_terms - 1)
    all_finite_non_negative = F.forall(
        "weights", lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    has_valid_weights = (
        F.size("weights") == settings.num_topics
    ) & all_finite_non_negative
    n_rows, n_in_range, n_distinct, n_with_valid_weights = model.weights.agg(
        F.count(F.lit(1)),
        F.count_if(in_range),
        F.count_distinct("term"),
        F.count_if(has_valid_weights),
    ).first()
    for n_valid, violation in (
        (n_in_range, f"terms outside 0 to {settings.num_terms - 1}"),
        (n_distinct, "repeated terms"),
        (
            n_with_valid_weights,
            f"rows without {settings.num_topics} finite non-negative weights",
        ),
    ):
        if n_valid < n_rows:
            raise InvalidModelError(f"{description} has {n_rows - n_valid} {violation}")
    return n_rows
