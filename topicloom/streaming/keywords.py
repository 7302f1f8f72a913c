"""Track the vocabulary of incoming bids with a running dictionary and alerts for out-of-vocabulary keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.times import received_day
from topicloom.model import TopicModel
from topicloom.operators.evaluation import flag_known_tokens
from topicloom.operators.records import explode_tokens
from topicloom.sources.models import load_model, get_model_input_paths
from topicloom.storage.files import join_path, check_no_path_overlap
from topicloom.streaming.runner import (
    MicroBatch,
    StreamingJob,
    StreamOptions,
    read_batches,
)
from topicloom.streaming.totals import RunningAggregates

ALERT_KEY_COLUMNS = ["received_day", "keyword"]


class StreamingDictionary:
    """Maintains a table of each ``keyword``, its count ``n``, and its ``first_seen`` and ``last_seen`` request times."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._table = RunningAggregates(
            spark,
            path,
            "keyword string, n long, first_seen timestamp_ntz, last_seen timestamp_ntz",
            ["keyword"],
            {
                "n": F.sum("n"),
                "first_seen": F.min("first_seen"),
                "last_seen": F.max("last_seen"),
            },
        )

    def start(
        self,
        feed_path: str,
        checkpoint_path: str,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        check_no_path_overlap(self._spark, [feed_path], [self._path, checkpoint_path])
        job = StreamingJob(self._spark, checkpoint_path, options)
        return job.start(job.records(feed_path, "logged_at", "raw_keywords"), self._add)

    def read(self) -> DataFrame:
        return self._table.read()

    def _add(self, batch: MicroBatch) -> None:
        tokens_df = explode_tokens(batch.rows, "logged_at", of="raw_keywords")
        occurrences_df = tokens_df.selectExpr(
            "keyword", "1L AS n", "logged_at AS first_seen", "logged_at AS last_seen"
        )
        self._table.upsert(batch, self._table.merged(occurrences_df))


class UnseenKeywordMonitor:
    """Emits one alert per arrival day and out-of-vocabulary keyword once it appears in ``min_records`` records.

    ``path``/alerts logs the alerts as emitted. ``path``/tally holds running counts, which keep updating after an alert.
    """

    def __init__(self, spark: SparkSession, path: str, min_records: int = 3):
        self._spark = spark
        self._path = path
        self._min_records = min_records
        earliest_times = F.slice(
            F.sort_array(F.flatten(F.collect_list("earliest"))), 1, min_records
        )
        self._tally = RunningAggregates(
            spark,
            join_path(path, "tally"),
            "received_day date, keyword string, n_records long, earliest array<timestamp_ntz>",
            ALERT_KEY_COLUMNS,
            {"n_records": F.sum("n_records"), "earliest": earliest_times},
        )

    def start(
        self,
        feed_path: str,
        model_path: str,
        checkpoint_path: str,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        check_no_path_overlap(
            self._spark,
            [feed_path, *get_model_input_paths(self._spark, model_path)],
            [self._path, checkpoint_path],
        )
        job = StreamingJob(self._spark, checkpoint_path, options)
        model = load_model(self._spark, model_path)
        return job.start(
            job.records(feed_path, "keywords"), lambda batch: self._add(batch, model)
        )

    def read(self) -> DataFrame:
        """Return alerted keywords with their current ``n_records`` and when they hit the threshold (``reached_at``)."""
        return self._over_threshold(self._tally.read())

    def read_alerts(self) -> DataFrame:
        """Return the same columns as ``read``, with values as of the time each alert was emitted."""
        schema = "received_day date, keyword string, n_records long, reached_at timestamp_ntz"
        return read_batches(self._spark, join_path(self._path, "alerts"), schema)

    def _over_threshold(self, counts_df: DataFrame) -> DataFrame:
        reached_at = F.get("earliest", self._min_records - 1).alias("reached_at")
        return counts_df.where(F.col("n_records") >= self._min_records).select(
            *ALERT_KEY_COLUMNS, "n_records", reached_at
        )

    def _add(self, batch: MicroBatch, model: TopicModel) -> None:
        if self._tally.includes(batch):
            return
        records_df = batch.rows.withColumn("received_day", received_day())
        first_day, last_day = records_df.agg(
            F.min("received_day"), F.max("received_day")
        ).first()
        previous_counts_df = self._tally.read().where(
            F.col("received_day").between(first_day, last_day)
        )
        tokens_df = explode_tokens(
            records_df,
            "record_id",
            "received_day",
            "received_at",
            of=F.array_distinct("keywords"),
        )
        unseen_df = (
            flag_known_tokens(tokens_df, known=model)
            .where("NOT known")
            .select(*ALERT_KEY_COLUMNS, "received_at")
            .persist()
        )
        batch_counts_df = self._count_sightings(unseen_df).persist()
        try:
            updated_counts_df = self._tally.merged(
                batch_counts_df.unionByName(previous_counts_df)
            )
            alerts_df = self._over_threshold(updated_counts_df).join(
                self._over_threshold(previous_counts_df), ALERT_KEY_COLUMNS, "left_anti"
            )
            # Write alerts first: if the job fails before the upsert, the counts are unchanged and a retry emits the same alerts.
            batch.write(alerts_df, join_path(self._path, "alerts"))
            self._tally.upsert(batch, batch_counts_df)
        finally:
            batch_counts_df.unpersist()
            unseen_df.unpersist()

    def _count_sightings(self, unseen_df: DataFrame) -> DataFrame:
        counts_df = unseen_df.groupBy(*ALERT_KEY_COLUMNS).agg(
            F.count(F.lit(1)).alias("n_records")
        )
        # Spark applies the rank limit before the shuffle, so a hot keyword does not cause a skewed partition.
        rank = F.row_number().over(
            Window.partitionBy(*ALERT_KEY_COLUMNS).orderBy("received_at")
        )
        earliest_df = unseen_df.withColumn("rank", rank).where(
            F.col("rank") <= self._min_records
        )
        arrival_times_df = earliest_df.select(
            *ALERT_KEY_COLUMNS, F.array("received_at").alias("earliest")
        )
        return self._tally.merged(
            counts_df.unionByName(arrival_times_df, allowMissingColumns=True)
        )
