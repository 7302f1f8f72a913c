"""Running topic statistics over the bid stream, by request hour and by viewer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.times import truncate_to_hour, is_on_time
from topicloom.functions.topics import sum_per_topic
from topicloom.operators.records import with_terms
from topicloom.operators.scoring import with_mixtures
from topicloom.operators.topic_stats import compute_topic_means, compute_topic_sums
from topicloom.sources.models import load_model, get_model_input_paths
from topicloom.sources.tables import SCHEMAS
from topicloom.storage.files import join_path, check_no_path_overlap
from topicloom.streaming.runner import (
    MicroBatch,
    StreamingJob,
    StreamOptions,
    read_batches,
)
from topicloom.streaming.totals import RunningAggregates


class _TopicTotals:
    """A stored table that accumulates ``compute_topic_sums`` results per key for a single model."""

    def __init__(
        self, spark: SparkSession, path: str, model_path: str, key: str, key_type: str
    ):
        self._spark = spark
        self._path = path
        self._model_path = model_path
        self._key = key
        self._model = load_model(spark, model_path)
        num_topics = self._model.settings.num_topics
        self._table = RunningAggregates(
            spark,
            join_path(path, "totals"),
            f"{key} {key_type}, n_records long, flags array<long>, topic_weights array<double>",
            [key],
            {
                "n_records": F.sum("n_records"),
                "flags": sum_per_topic("flags", num_topics),
                "topic_weights": sum_per_topic("topic_weights", num_topics),
            },
        )

    def _open(
        self, feed_path: str, checkpoint_path: str, options: StreamOptions
    ) -> StreamingJob:
        check_no_path_overlap(
            self._spark,
            [feed_path, *get_model_input_paths(self._spark, self._model_path)],
            [self._path, checkpoint_path],
        )
        return StreamingJob(self._spark, checkpoint_path, options)

    def _score(self, records: DataFrame) -> DataFrame:
        return with_mixtures(
            with_terms(records, self._model.settings, self._key), self._model
        )

    def _upsert(self, batch: MicroBatch, scored_df: DataFrame) -> None:
        self._table.upsert(
            batch,
            compute_topic_sums(scored_df, self._model.settings.num_topics, self._key),
        )

    def _means(self) -> DataFrame:
        return compute_topic_means(self._table.read(), self._key)


class HourlyTopics(_TopicTotals):
    """Traffic per topic and request hour. Records that are late or have no timestamp go to ``path``/late."""

    def __init__(self, spark: SparkSession, path: str, model_path: str):
        super().__init__(spark, path, model_path, "hour_start", "timestamp_ntz")

    def start(
        self,
        feed_path: str,
        checkpoint_path: str,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        job = self._open(feed_path, checkpoint_path, options)
        # Only the side output needs raw lines, so shuffle them for late records only.
        late_line = F.when(~is_on_time("logged_at"), F.col("line")).alias("line")
        return job.start(
            job.records(feed_path, "logged_at", "viewer_id", late_line, "keywords"),
            self._add,
        )

    def read(self) -> DataFrame:
        """Return ``hour_start``, ``topic``, ``n_records``, ``n_flagged`` and ``mean_weight``, including open hours."""
        return self._means()

    def read_late(self) -> DataFrame:
        """Return the deduplicated records from the late side output, with all feed columns."""
        return read_batches(
            self._spark, join_path(self._path, "late"), SCHEMAS["bid_feed"]
        )

    def _add(self, batch: MicroBatch) -> None:
        batch.write(
            batch.rows.where(~is_on_time("logged_at")).drop("keywords"),
            join_path(self._path, "late"),
        )
        on_time_df = batch.rows.where(is_on_time("logged_at"))
        self._upsert(
            batch,
            self._score(
                on_time_df.withColumn("hour_start", truncate_to_hour("logged_at"))
            ),
        )


class ViewerProfiles(_TopicTotals):
    """Per-viewer topic profiles, built from records with at least one in-vocabulary token.

    A profile is a fixed set of sums that are partially aggregated before the shuffle, so hot keys do not cause skew.
    """

    def __init__(self, spark: SparkSession, path: str, model_path: str):
        super().__init__(spark, path, model_path, "viewer_id", "long")

    def start(
        self,
        feed_path: str,
        checkpoint_path: str,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        job = self._open(feed_path, checkpoint_path, options)
        return job.start(job.records(feed_path, "viewer_id", "keywords"), self._add)

    def read(self) -> DataFrame:
        """Return ``n_flagged``, ``n_records`` and ``mean_weight`` per ``viewer_id`` and ``topic`` ever flagged."""
        flagged_df = self._means().where("n_flagged > 0")
        return flagged_df.select(
            "viewer_id", "topic", "n_flagged", "n_records", "mean_weight"
        )

    def _add(self, batch: MicroBatch) -> None:
        self._upsert(
            batch,
            self._score(batch.rows.where("viewer_id IS NOT NULL")).where("n_known > 0"),
        )
