"""Read the bidding system's Parquet tables with explicit schemas. Timestamps are UTC, stored without a time zone."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.model import LdaSettings, TopicModel
from topicloom.sources.logs import LogSource
from topicloom.storage.files import join_path

SCHEMAS = {
    "bid_log": (
        "record_id long, file_path string, byte_offset long, logged_at timestamp_ntz, viewer_id long, line string"
    ),
    "bid_feed": "record_id long, received_at timestamp_ntz, logged_at timestamp_ntz, viewer_id long, line string",
    "ad_outcomes": "record_id long, outcome string, happened_at timestamp_ntz, received_at timestamp_ntz",
    "topic_models": "model_name string, num_topics int, num_features int, alpha double, beta double",
    "model_terms": "model_name string, term_bucket int, weights array<double>",
    "documents": "doc_id long, text string",
}


class Tables:
    """Reader for a folder containing one ``<name>.parquet`` file or folder per table.

    ``bid_log`` holds archived lines, and ``bid_feed`` holds new lines from a queue with at-least-once delivery.
    ``ad_outcomes`` holds impressions and clicks. ``topic_models`` and ``model_terms`` form the model catalog.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def log(self) -> LogSource:
        return LogSource.from_parquet(
            self.spark, self.path("bid_log"), SCHEMAS["bid_log"]
        )

    @cached_property
    def feed(self) -> LogSource:
        return LogSource.from_parquet(
            self.spark, self.path("bid_feed"), SCHEMAS["bid_feed"], has_copies=True
        )

    @cached_property
    def model_weights(self) -> DataFrame:
        """The weights of all models, with columns ``model_name``, ``term`` and ``weights``."""
        return self.read("model_terms").selectExpr(
            "model_name", "CAST(term_bucket AS long) AS term", "weights"
        )

    @cached_property
    def model_settings(self) -> dict[str, LdaSettings]:
        rows = sorted(self.read("topic_models").collect())
        return {
            row.model_name: LdaSettings(
                row.num_topics, row.alpha, row.beta, row.num_features
            )
            for row in rows
        }

    def model(self, name: str) -> TopicModel:
        if name not in self.model_settings:
            raise ValueError(f"no model {name!r} in {self.path('topic_models')}")
        weights_df = self.model_weights.where(F.col("model_name") == name).drop(
            "model_name"
        )
        return TopicModel(self.model_settings[name], weights_df)

    def models(self) -> dict[str, TopicModel]:
        return {name: self.model(name) for name in self.model_settings}
