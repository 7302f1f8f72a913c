"""Train a model on the bid stream with online EM, publishing each step as a model version for scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.times import received_day
from topicloom.functions.topics import explode_topics, sum_per_topic
from topicloom.model import TopicModel
from topicloom.operators.evaluation import perplexity
from topicloom.operators.records import with_terms
from topicloom.operators.updating import compute_updated_weights
from topicloom.session import create_local_dataframe
from topicloom.sources.models import (
    ModelVersions,
    load_model,
    get_model_input_paths,
    save_model,
)
from topicloom.storage.files import check_no_path_overlap
from topicloom.streaming.runner import MicroBatch, StreamingJob, StreamOptions

HISTORY_COLUMN_TYPES = {
    "version": "int",
    "received_day": "string",
    "n_records": "long",
    "n_buckets": "long",
    "n_new_buckets": "long",
    "perplexity_before": "double",
    "added_weight": "array<double>",
    "total_weight": "array<double>",
}


class OnlineTraining:
    """Online training that runs one step per arrival day in each batch and saves it as a version under ``root``.

    Weights halve every ``half_life_days`` of arrival time, so topics adapt to the traffic while their IDs stay stable.
    Each version records the step that produced it, so a restarted stream skips completed steps.
    """

    def __init__(self, spark: SparkSession, root: str, half_life_days: float = 7.0):
        if not half_life_days > 0:
            raise ValueError(f"the half-life must be positive, not {half_life_days!r}")
        self._spark = spark
        self._half_life_days = half_life_days
        self.versions = ModelVersions(spark, root)
        self._version = 0
        self._model: TopicModel | None = None
        self._notes: dict = {}

    def start(
        self,
        feed_path: str,
        base_model_path: str,
        checkpoint_path: str,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        """Resume training from the latest version, or from the model at ``base_model_path`` if there is none."""
        check_no_path_overlap(
            self._spark,
            [feed_path, *get_model_input_paths(self._spark, base_model_path)],
            [self.versions.root, checkpoint_path],
        )
        self._version = self.versions.latest()
        self._notes = self.versions.notes(self._version) or {}
        self._model = load_model(
            self._spark,
            self.versions.path(self._version) if self._version else base_model_path,
        )
        job = StreamingJob(self._spark, checkpoint_path, options)
        day_col = received_day().alias("day")
        return job.start(
            with_terms(
                job.records(feed_path, "keywords"), self._model.settings, day_col
            ),
            self._learn,
        )

    def history(self) -> DataFrame:
        """Return the training input statistics and the added and total weight per ``version`` and ``topic``.

        ``perplexity_before`` is the held-out perplexity of the step's records under the previous version.
        """
        steps = [self.versions.notes(version) for version in self.versions.numbers()]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in HISTORY_COLUMN_TYPES.items()
        )
        df = create_local_dataframe(
            self._spark,
            schema,
            **{name: [step[name] for step in steps] for name in HISTORY_COLUMN_TYPES},
        )
        df = df.withColumn("received_day", F.col("received_day").cast("date"))
        return explode_topics(
            df,
            *df.columns[:-2],
            added_weight="added_weight",
            total_weight="total_weight",
        )

    def _learn(self, batch: MicroBatch) -> None:
        batch.check_continues(self._notes, self.versions.root)
        for day, n_records in sorted(batch.rows.groupBy("day").count().collect()):
            if (batch.number, str(day)) > (
                self._notes.get("batch", -1),
                self._notes.get("received_day", ""),
            ):
                self._step(batch, day, n_records)

    def _step(self, batch: MicroBatch, day: date, n_records: int) -> None:
        model = self._model
        corpus = batch.rows.where(F.col("day") == day)
        latest_day = date.fromisoformat(self._notes.get("newest_day", str(day)))
        decay_factor = 0.5 ** (max((day - latest_day).days, 0) / self._half_life_days)
        weights_df = compute_updated_weights(model, corpus, decay_factor).persist()
        try:
            stats_df = weights_df.agg(
                F.count(F.lit(1)).alias("n_buckets"),
                F.count_if("is_new").alias("n_new_buckets"),
                sum_per_topic("added", model.settings.num_topics).alias("added_weight"),
                sum_per_topic("weights", model.settings.num_topics).alias(
                    "total_weight"
                ),
            )
            metadata = {
                "version": self._version + 1,
                "stream_id": batch.stream_id,
                "batch": batch.number,
                "received_day": str(day),
                "newest_day": str(max(day, latest_day)),
                "n_records": n_records,
                "perplexity_before": perplexity(corpus, model).first().perplexity,
                **stats_df.first().asDict(),
            }
            updated_model = TopicModel(
                model.settings, weights_df.select("term", "weights")
            )
            self._model = save_model(
                updated_model, self.versions.path(metadata["version"]), metadata
            )
            self._version, self._notes = metadata["version"], metadata
        finally:
            weights_df.unpersist()
            model.release()
