"""Tests for streaming jobs with many micro-batches, out-of-order data, failures and restarts. All rows are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import expected, samples
from tests.comparing import assert_same_rows, collect_rows
from topicloom.functions.topics import explode_topics
from topicloom.queries import streams
from topicloom.session import create_local_dataframe
from topicloom.sources.models import load_model
from topicloom.storage.stored_table import StoredTable
from topicloom.streaming import totals
from topicloom.streaming.clicks import (
    count_clicks_per_topic,
    read_clicked_records,
    start_click_join,
)
from topicloom.streaming.enrichment import read_enriched_records, start_enrichment
from topicloom.streaming.keywords import StreamingDictionary, UnseenKeywordMonitor
from topicloom.streaming.runner import MicroBatch, StreamingJob, StreamOptions
from topicloom.streaming.topics import HourlyTopics, ViewerProfiles
from topicloom.streaming.training import OnlineTraining

ONE_FILE_PER_BATCH = StreamOptions(max_files_per_batch=1)
NOON = datetime(2024, 3, 1, 12)


class StreamHarness:
    """Test harness that holds a streaming job's directory paths and writes its input files."""

    def __init__(self, folder, model_dir):
        self.folder, self.n_files, self.live = folder, 0, f"{model_dir}#live"
        self.feed, self.outcomes, self.output, self.progress = (
            str(folder / name)
            for name in ("bid_feed", "ad_outcomes", "output", "progress")
        )

    def deliver(self, table: str, rows: list[tuple]) -> None:
        self.n_files += 1
        samples.write_table(
            self.folder / table / f"{self.n_files:03}.parquet", table, rows
        )

    def run_with_stops(self, start_query) -> None:
        """Ingest the edge-case tables in three chunks, failing after the second is processed but before Spark commits it."""
        tables = samples.build_edge_case_tables()
        original_start = StreamingJob.start

        def write_chunk(chunk_index):
            self.deliver("bid_feed", tables["bid_feed"][chunk_index::3])
            self.deliver("ad_outcomes", tables["ad_outcomes"][chunk_index::3])

        def start_with_failure(job, stream_df, process_batch):
            def process_batch_then_fail(batch):
                process_batch(batch)
                raise RuntimeError("stopped by the test")

            return original_start(job, stream_df, process_batch_then_fail)

        write_chunk(0)
        start_query().awaitTermination()
        write_chunk(1)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(StreamingJob, "start", start_with_failure)
            start_query().awaitTermination()
        write_chunk(2)
        start_query().awaitTermination()


@pytest.fixture
def queue(tmp_path, odd):
    return StreamHarness(tmp_path, odd.folder)


def make_bid(
    record_id: int, received_at: datetime, logged_at: datetime | None = None
) -> tuple:
    return record_id, received_at, logged_at or received_at, None, samples.line("film1")


def test_enrichment_writes_each_record_exactly_once(spark, odd, queue):
    quarantine_path = str(queue.folder / "quarantine")
    paths = queue.feed, queue.output, queue.live, queue.progress, quarantine_path
    queue.run_with_stops(lambda: start_enrichment(spark, *paths, ONE_FILE_PER_BATCH))
    assert_same_rows(
        read_enriched_records(spark, queue.output),
        expected.stream_predict_and_enrich(odd),
    )
    assert spark.read.parquet(quarantine_path).count() == len(samples.MALFORMED_LINES)


def test_dictionary_does_not_double_count(spark, odd, queue):
    paths = queue.feed, queue.progress
    queue.run_with_stops(
        lambda: StreamingDictionary(spark, queue.output).start(
            *paths, ONE_FILE_PER_BATCH
        )
    )
    assert_same_rows(
        StreamingDictionary(spark, queue.output).read(), expected.stream_dictionary(odd)
    )
    with pytest.raises(StreamingQueryException, match="another progress folder"):
        StreamingDictionary(spark, queue.output).start(
            queue.feed, f"{queue.progress}-new"
        ).awaitTermination()


def test_each_unseen_keyword_raises_one_alert(spark, odd, queue):
    paths = queue.feed, queue.live, queue.progress
    queue.run_with_stops(
        lambda: UnseenKeywordMonitor(spark, queue.output).start(
            *paths, ONE_FILE_PER_BATCH
        )
    )
    job = UnseenKeywordMonitor(spark, queue.output)
    expected_rows = expected.stream_unseen_keywords(odd)
    assert expected_rows
    assert_same_rows(job.read(), expected_rows)
    assert_same_rows(
        job.read_alerts().select("received_day", "keyword"),
        [row[:2] for row in expected_rows],
    )


def test_hourly_topics_route_late_records_to_side_output(spark, odd, queue):
    def create_job():
        return HourlyTopics(spark, queue.output, queue.live)

    queue.run_with_stops(
        lambda: create_job().start(queue.feed, queue.progress, ONE_FILE_PER_BATCH)
    )
    assert_same_rows(create_job().read(), expected.stream_hourly_topics(odd))
    late_records = [
        r
        for r in odd.feed
        if r.logged_at is None or r.received_at - r.logged_at > timedelta(hours=2)
    ]
    assert_same_rows(
        create_job().read_late().select("record_id"),
        [(record.record_id,) for record in late_records],
    )


def test_viewer_profiles_do_not_double_count(spark, odd, queue):
    def create_job():
        return ViewerProfiles(spark, queue.output, queue.live)

    queue.run_with_stops(
        lambda: create_job().start(queue.feed, queue.progress, ONE_FILE_PER_BATCH)
    )
    assert_same_rows(create_job().read(), expected.stream_viewer_topics(odd))


def test_click_join_matches_exactly_once_regardless_of_arrival_order(spark, odd, queue):
    paths = queue.feed, queue.outcomes, queue.output, queue.live, queue.progress
    queue.run_with_stops(lambda: start_click_join(spark, *paths, ONE_FILE_PER_BATCH))
    clicked_df = read_clicked_records(spark, queue.output)
    assert set(Counter(collect_rows(clicked_df.select("record_id"))).values()) == {1}
    assert_same_rows(
        count_clicks_per_topic(clicked_df), expected.stream_topic_clicks(odd)
    )


@pytest.mark.parametrize("arrival", ["one batch", "many batches", "restarts"])
def test_click_join_matches_events_a_month_out_of_order(spark, queue, arrival):
    def process_available_files():
        paths = queue.feed, queue.outcomes, queue.output, queue.live, queue.progress
        start_click_join(
            spark,
            *paths,
            StreamOptions() if arrival == "one batch" else ONE_FILE_PER_BATCH,
        ).awaitTermination()

    event_times = [NOON - timedelta(days=30 * months_ago) for months_ago in range(3)]
    for bid_id, clicked_bid_id in zip(range(3), (1, 2, 0)):
        queue.deliver("bid_feed", [make_bid(bid_id, event_times[bid_id])])
        queue.deliver(
            "ad_outcomes",
            [
                (
                    clicked_bid_id,
                    "click",
                    event_times[clicked_bid_id],
                    event_times[clicked_bid_id],
                )
            ],
        )
        if arrival == "restarts" or bid_id == 2:
            process_available_files()
    assert sorted(
        collect_rows(read_clicked_records(spark, queue.output).select("record_id"))
    ) == [(0,), (1,), (2,)]


def test_deduplication_keeps_very_late_new_records_and_drops_very_late_duplicates(
    spark, queue
):
    first_bid = make_bid(1, NOON)
    for row in (
        first_bid,
        make_bid(2, NOON + timedelta(days=30)),
        first_bid,
        make_bid(3, NOON - timedelta(days=30)),
    ):
        queue.deliver("bid_feed", [row])
    job = StreamingDictionary(spark, queue.output)
    job.start(queue.feed, queue.progress, ONE_FILE_PER_BATCH).awaitTermination()
    assert collect_rows(job.read().select("keyword", "n")) == [("film1", 3)]


def test_stream_runs_in_caller_session_without_changing_its_conf(spark, queue):
    queue.deliver("bid_feed", [make_bid(1, NOON)])
    conf_before = dict(spark.conf.getAll)
    job = StreamingDictionary(spark, queue.output)
    query = job.start(
        queue.feed, queue.progress, StreamOptions(trigger_interval="1 second")
    )
    try:
        assert (
            query.id in [active_query.id for active_query in spark.streams.active]
            and dict(spark.conf.getAll) == conf_before
        )
        query.processAllAvailable()
        assert any(
            "rocksdb" in name
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert collect_rows(job.read()) == [("film1", 1, NOON, NOON)]


def test_online_training_processes_each_record_exactly_once(spark, odd, queue):
    def create_job():
        return OnlineTraining(spark, queue.output, half_life_days=float("inf"))

    queue.run_with_stops(
        lambda: create_job().start(
            queue.feed, queue.live, queue.progress, ONE_FILE_PER_BATCH
        )
    )
    versions = create_job().versions
    term_counts = expected.count_values(odd.feed, "terms")
    trained_weights = dict(
        collect_rows(load_model(spark, versions.path(versions.latest())).weights)
    )
    assert {term: sum(row) for term, row in trained_weights.items()} == pytest.approx(
        {
            term: term_counts[term] + sum(odd.live.weights.get(term, []))
            for term in term_counts.keys() | odd.live.weights.keys()
        }
    )
    assert create_job().history().where("topic = 0").agg(F.sum("n_records")).first()[
        0
    ] == len(odd.feed)


def test_online_training_matches_daily_incremental_updates_with_decay(
    spark, odd, queue
):
    job = OnlineTraining(spark, queue.output, half_life_days=1)
    job.start(
        f"{odd.folder}/bid_feed.parquet", queue.live, queue.progress
    ).awaitTermination()
    model, daily_batches = odd.live, sorted(
        expected.group_by_key(odd.feed, lambda record: record.day).items()
    )
    for version, decay_factor, (_, records) in zip(
        (1, 2), (1.0, 0.5), daily_batches, strict=True
    ):
        weights = {term: decay_factor * row for term, row in model.weights.items()}
        for record in records:
            for term in record.terms:
                weights[term] = weights.get(term, 0) + expected.normalize(
                    model.p(term) * model.mixture(record.terms)
                )
        model = type(model)(model.k, model.alpha, model.beta, weights)
        published_weights_df = explode_topics(
            load_model(spark, job.versions.path(version)).weights,
            "term",
            weight="weights",
        )
        assert_same_rows(
            published_weights_df,
            [
                (term, *topic_weight)
                for term, row in weights.items()
                for topic_weight in enumerate(row)
            ],
        )


def test_online_training_has_lower_perplexity_than_frozen_model_on_later_traffic(
    spark, small, empty
):
    frozen_perplexity = {
        day: perplexity
        for name, day, _, perplexity in expected.heldout_perplexity(small)
        if name == "live"
    }
    first_version, second_version = (
        streams.stream_train_topics(spark, small.folder)
        .where("topic = 0")
        .orderBy("version")
        .collect()
    )
    assert first_version.perplexity_before == pytest.approx(
        frozen_perplexity[first_version.received_day]
    )
    assert (
        second_version.perplexity_before
        < frozen_perplexity[second_version.received_day]
    )
    assert streams.stream_train_topics(spark, empty.folder).isEmpty()


def test_running_aggregates_stay_correct_and_compacted_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(totals, "FAN_IN", 3)
    table = totals.RunningAggregates(
        spark, str(tmp_path), "key long, n long", ["key"], {"n": F.sum("n")}
    )
    for batch_id in (*range(11), 10):
        updates_df = create_local_dataframe(
            spark, "key long, n long", key=[-1, batch_id], n=[1, 1]
        )
        table.upsert(MicroBatch(updates_df, batch_id, "one stream"), updates_df)
    assert sorted(collect_rows(table.read())) == [
        (-1, 11),
        *((batch_id, 1) for batch_id in range(11)),
    ]
    assert (
        len(StoredTable(spark, str(tmp_path)).parts)
        == len(list(tmp_path.glob("part-*")))
        == 3
    )
