"""Test batch job outputs, validation errors and crash recovery, through the CLI where available."""

from __future__ import annotations

import logging
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tests import brute_force, expected, samples
from tests.brute_force import TRIM_CHARS, STX, join_with_commas
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from topicloom.cli import main
from topicloom.functions.topics import explode_topics
from topicloom.model import LdaSettings
from topicloom.operators.corpus import encode_records
from topicloom.operators.scoring import with_mixtures
from topicloom.operators.training import TrainingRun
from topicloom.plans import (
    audit,
    backfill,
    clicks,
    dictionary,
    enrichment,
    training,
    updating,
)
from topicloom.plans.dictionary import IncrementalDictionary, build_dictionary
from topicloom.session import clone_session
from topicloom.sources.logs import LogSource
from topicloom.sources.models import ModelVersions, load_attachment, load_model
from topicloom.sources.tables import Tables
from topicloom.storage import stored_table


class SimulatedCrash(Exception):
    """Raised to simulate a process crash partway through a job."""


@contextmanager
def stopping(owner, name: str, when=lambda *args: True):
    """Inject a crash into the first ``owner.name`` call that satisfies ``when``, and assert that the block raises it."""
    original = getattr(owner, name)

    def maybe_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, maybe_crash)
        yield


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def refused(run, capsys):
    def run_expecting_error(*args) -> str:
        with pytest.raises(SystemExit) as exit_info:
            run(*args)
        assert exit_info.value.code == 2
        return capsys.readouterr().err

    return run_expecting_error


@pytest.fixture
def text_logs(odd, tmp_path) -> Path:
    """Write the bid log archive as date-partitioned text files and return the root directory."""
    non_null_rows = [row for row in odd.rows("bid_log") if row.line is not None]
    for name, rows in expected.group_by_key(
        non_null_rows, lambda row: row.file_path
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("".join(f"{row.line}\n" for row in rows))
    return tmp_path / "bids"


def read_output_text(folder: Path) -> str:
    return "".join(path.read_text() for path in folder.glob("part-*"))


def read_output_lines(folder: Path) -> list[str]:
    return sorted(read_output_text(folder).split("\n")[:-1])


def get_file_mtimes(folder: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def load_reference_model(spark, path) -> brute_force.Model:
    model = load_model(spark, str(path))
    weights = {term: np.array(row) for term, row in collect_rows(model.weights)}
    return brute_force.Model(
        model.settings.num_topics, model.settings.alpha, model.settings.beta, weights
    )


def load_weight_rows(spark, path):
    return explode_topics(
        load_model(spark, str(path)).weights, "term", weight="weights"
    )


def test_train_and_predict_on_text(spark, run, odd, text_logs, tmp_path):
    output = tmp_path / "out"
    model = tmp_path / "models" / "m"
    run("train", f"{text_logs}/*/*/log-*", output, model, 4, 3, 1.5, -1)
    stripped_lines = sorted(record.line.strip(TRIM_CHARS) for record in odd.trainable)
    assert (
        sorted(text.rpartition(STX)[0] for text in read_output_lines(output))
        == stripped_lines
    )
    assert spark.read.parquet(f"{output}-malformed").count() == 7
    saved_model = load_reference_model(spark, model)
    assert (saved_model.k, saved_model.alpha, saved_model.beta) == (4, 1.5, 1.1)

    run("predict", text_logs, output, model, 4, "--rule", "converged")
    assert read_output_lines(output) == sorted(
        r.line + STX + join_with_commas(saved_model.flags(r.terms)) for r in odd.log
    )

    run(
        "predict",
        f"{odd.folder}/bid_feed.parquet",
        output,
        f"{odd.folder}#live",
        20,
        "--blank-lines",
    )
    assert sorted(read_output_text(output).split("\n\n")[:-1]) == sorted(
        text for text, _ in expected.predict_and_enrich(odd)
    )


def test_saved_model_and_enriched_rows_use_same_responsibilities(
    spark, run, odd, text_logs, tmp_path
):
    run(
        "train",
        text_logs,
        tmp_path / "out",
        tmp_path / "model",
        20,
        1,
        5,
        5,
        "--weights",
        tmp_path / "rows",
    )
    rows = spark.read.parquet(str(tmp_path / "rows")).collect()
    model = load_reference_model(spark, tmp_path / "model")
    assert {term: row.sum() for term, row in model.weights.items()} == pytest.approx(
        expected.count_values(odd.log, "terms")
    )
    assert model.totals == pytest.approx(
        sum(row.n_tokens * np.array(row.topic_weights) for row in rows)
    )
    assert read_output_lines(tmp_path / "out") == sorted(
        row.line + STX + join_with_commas(row.flags) for row in rows
    )


def test_validation_errors_leave_files_unchanged(refused, odd, text_logs, tmp_path):
    output, model, live = tmp_path / "out", tmp_path / "model", f"{odd.folder}#live"
    output.mkdir()
    (output / "part-0").write_text("earlier output")
    mtimes_before = get_file_mtimes(tmp_path)
    assert "required: alpha, beta" in refused("train", text_logs, output, model, 4, 3)
    assert "alpha must be finite and exceed 1" in refused(
        "train", text_logs, output, model, 4, 3, 1, 2
    )
    assert "iterations must be" in refused(
        "train", text_logs, output, model, 4, -1, 2, 2
    )
    assert "overlaps input" in refused(
        "train", text_logs, text_logs / "out", model, 4, 3, 2, 2
    )
    assert "overlaps input" in refused(
        "train", text_logs, output, text_logs, 4, 3, 2, 2
    )
    assert "overlaps output" in refused(
        "train", text_logs, output, output / "model", 4, 3, 2, 2
    )
    assert "have no field 18" in refused(
        "train", text_logs, output, model, 4, 3, 2, 2, "--strict"
    )
    assert "has 20 topics, not 19" in refused("predict", text_logs, output, live, 19)
    assert "no complete model" in refused("predict", text_logs, output, model, 20)
    assert "overlaps input" in refused(
        "predict", f"{text_logs}/*", tmp_path, live, 20, "--strict"
    )
    assert "overlaps input" in refused(
        "predict", text_logs, output, output / "model", 20
    )
    assert "have no field 18" in refused(
        "predict", text_logs, output, live, 20, "--strict"
    )
    assert "already exists" in refused("dictionary", text_logs, output)
    assert "have no field 18" in refused(
        "dictionary", text_logs, tmp_path / "new", "--strict"
    )
    assert "have no field 18" in refused("explore", text_logs, "--strict")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_dictionary_reports_its_size(run, odd, text_logs, tmp_path, capsys):
    run("dictionary", text_logs, tmp_path / "dictionary")
    entries = sorted(entry for _, _, entry in expected.build_dictionary(odd))
    assert read_output_lines(tmp_path / "dictionary") == entries
    assert (
        f"{len(odd.log) + 7} lines, 7 malformed, {len(entries)} distinct keywords"
        in capsys.readouterr().out
    )


def test_explore_reports_vocabulary_size_and_writes_matrix(
    spark, run, odd, text_logs, tmp_path, capsys
):
    run("explore", text_logs, "--matrix", tmp_path / "matrix")
    stdout = capsys.readouterr().out
    assert (
        "3 topics over a vocabulary of 1048576 buckets" in stdout and "film0" in stdout
    )
    assert spark.read.parquet(str(tmp_path / "matrix")).count() == 3 * len(
        expected.count_values(odd.log, "terms")
    )


def test_restart_after_model_save_skips_training(spark, run, odd, text_logs, tmp_path):
    output = tmp_path / "out"
    model = tmp_path / "model"
    args = (
        "train-then-predict",
        text_logs,
        f"{odd.folder}/bid_feed.parquet",
        output,
        model,
        20,
        2,
        1.1,
    )
    with stopping(enrichment, "load_model"):
        run(*args, 1.1)
    mtimes_before = get_file_mtimes(model)
    run(*args, 1.1)
    assert get_file_mtimes(model) == mtimes_before
    saved_model = load_reference_model(spark, model)
    assert len(read_output_lines(output / "training")) == len(odd.trainable)
    assert read_output_lines(output / "new") == sorted(
        r.line + STX + join_with_commas(saved_model.two_pass_flags(r.terms))
        for r in odd.feed
    )
    run(*args, 1.2)
    assert load_reference_model(spark, model).beta == 1.2


def test_audit_quarantines_with_file_offset_and_reason(spark, run, odd, tmp_path):
    args = "audit", f"{odd.folder}/bid_log.parquet", tmp_path / "bad"
    run(*args)
    run(*args, "--report", tmp_path / "report")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")), expected.audit_log_files(odd)
    )
    quarantined = spark.read.parquet(str(tmp_path / "bad"))
    malformed = [
        row
        for row in odd.rows("bid_log")
        if brute_force.keyword_field(row.line) is None
    ]
    assert_same_rows(
        quarantined.select("file_path", "byte_offset"),
        [(r.file_path, r.byte_offset) for r in malformed],
    )
    assert Counter(row.reason for row in quarantined.collect()) == {
        "null": 1,
        "blank": 3,
        "short": 4,
    }


def test_stored_corpus_has_sparse_vector_per_record(spark, run, odd, tmp_path):
    run("corpus", f"{odd.folder}/bid_log.parquet", tmp_path / "corpus")
    vectors_by_id = dict(spark.read.parquet(str(tmp_path / "corpus")).collect())
    assert vectors_by_id == {
        record.record_id: SparseVector(2**20, dict(Counter(record.terms)))
        for record in odd.log
    }


def test_backfill_is_idempotent_across_crashes_and_reruns(spark, run, odd, tmp_path):
    output = tmp_path / "out"
    days = [date(2024, 2, day) for day in (20, 21, 26, 27, 28)]

    def run_backfill(model_name="live", **options):
        source, path = Tables(spark, odd.folder).log, f"{odd.folder}#{model_name}"
        return backfill.backfill_days(
            source, str(output), path, quarantine=f"{output}-malformed", **options
        )

    assert run_backfill("previous", days=[days[2], date(2030, 1, 1)]) == [days[2]]
    with stopping(
        backfill, "write_json", lambda spark, path, marker: str(days[3]) in path
    ):
        run_backfill(days_per_pass=2)
    assert run_backfill() == days[3:]
    mtimes_before = get_file_mtimes(output)
    assert run_backfill() == []
    run(
        "backfill",
        f"{odd.folder}/bid_log.parquet",
        output,
        f"{odd.folder}#live",
        "--days",
        days[3],
        "--redo",
    )
    assert {
        path.parent.name
        for path, _ in mtimes_before.items() ^ get_file_mtimes(output).items()
    } == {f"folder_day={days[3]}"}
    assert_same_rows(
        backfill.read_backfill(spark, str(output)), expected.backfill_enriched_days(odd)
    )
    assert spark.read.parquet(f"{output}-malformed").count() == 8


def test_text_backfill_rows_and_ids_match_for_per_day_and_batched_runs(
    spark, run, odd, text_logs, tmp_path
):
    days, live = [date(2024, 2, 26), date(2024, 2, 27)], f"{odd.folder}#live"
    # Add a corrupt gzip file outside the requested days. Any job that opens it will fail.
    (text_logs / "2024-02-28" / "broken.gz").write_text("not gzip")
    run("backfill", text_logs, tmp_path / "together", live, "--days", *days)
    for day in days:
        run("backfill", text_logs, tmp_path / "singly", live, "--days", day)
    batched, per_day = (
        backfill.read_backfill(spark, str(tmp_path / name))
        for name in ("together", "singly")
    )
    expected_rows = [
        row[1:] for row in expected.backfill_enriched_days(odd) if row[1] in days
    ]
    assert_same_rows(batched, per_day)
    assert_same_rows(batched.drop("record_id"), expected_rows)
    assert batched.select("record_id").distinct().count() == len(expected_rows)

    (text_logs / "2024-02-27" / "late").write_text(samples.line("a"))
    source = LogSource.from_text(spark, str(text_logs))
    quarantine = str(tmp_path / "bad")
    assert (
        backfill.backfill_days(
            source, str(tmp_path / "singly"), live, quarantine=quarantine, days=days
        )
        == days[1:]
    )


def test_audit_locates_each_malformed_text_line(spark, text_logs, tmp_path):
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "1",
    }
    source = LogSource.from_text(clone_session(spark, small_split_conf), str(text_logs))
    audit.audit_log_files(source, str(tmp_path / "bad"))
    expected_rows = [
        (f"file:{path}", line_number, text)
        for path in get_file_mtimes(text_logs)
        for line_number, text in enumerate(path.read_text().split("\n")[:-1], start=1)
        if brute_force.keyword_field(text) is None
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")).select(
            "file_path", "line_number", "line"
        ),
        expected_rows,
    )


def test_prediction_and_dictionary_scan_input_once(spark, odd, tmp_path):
    tables = Tables(spark, odd.folder)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feed = replace(
        tables.feed,
        lines=tables.feed.lines.mapInArrow(count_rows, tables.feed.lines.schema),
    )
    malformed = [
        vars(row).values()
        for row in odd.rows("bid_feed")
        if brute_force.keyword_field(row.line) is None
    ]
    options = {"quarantine": str(tmp_path / "bad")}
    model = str(tmp_path / "model")
    enrichment.predict_and_enrich(
        feed, str(tmp_path / "a"), f"{odd.folder}#live", 20, **options
    )
    assert_same_rows(
        spark.read.parquet(options["quarantine"]).drop("reason"), malformed
    )
    assert (
        sorted(path.name for path in tmp_path.iterdir()) == ["a", "bad"]
        and (tmp_path / "a" / "_SUCCESS").exists()
    )
    assert build_dictionary(feed, str(tmp_path / "b"), **options).n_lines == len(
        odd.rows("bid_feed")
    )
    assert read_output_lines(tmp_path / "b") == sorted(
        entry for _, _, entry in expected.write_dictionary(odd)
    )
    enrichment.train_then_predict(
        tables.log, feed, str(tmp_path / "c"), model, LdaSettings(3, 2, 2), 0, **options
    ).count()
    assert rows_read.value == 3 * len(odd.rows("bid_feed"))


def test_prediction_can_write_topic_scores_with_flags(spark, run, odd, tmp_path):
    feed, live = f"{odd.folder}/bid_feed.parquet", f"{odd.folder}#live"
    run("predict", feed, tmp_path / "out", live, 20, "--weights", tmp_path / "scores")
    scores = spark.read.parquet(str(tmp_path / "scores"))
    assert read_output_lines(tmp_path / "out") == sorted(
        row.line + STX + join_with_commas(row.flags) for row in scores.collect()
    )
    exploded_scores = explode_topics(
        scores.distinct(), "record_id", "is_defined", score="topic_scores", flag="flags"
    )
    expected_rows = list(expected.predict_topic_scores(odd))
    assert_same_rows(
        exploded_scores.select("record_id", "topic", "score", "flag", "is_defined"),
        expected_rows,
    )
    assert not all(row[-1] for row in expected_rows)


def test_input_without_usable_records_does_not_overwrite_outputs(
    run, refused, text_logs, tmp_path
):
    output = tmp_path / "out"
    model = tmp_path / "model"
    bad_separator_args = ("--field-separator", ";")
    run("train", text_logs, output, model, 3, 0, 2, 2)
    mtimes_before = get_file_mtimes(tmp_path)
    assert "no usable record" in refused(
        "train", text_logs, output, model, 3, 0, 2, 2, *bad_separator_args
    )
    assert "no usable record" in refused(
        "train-then-predict",
        text_logs,
        text_logs,
        output,
        model,
        3,
        0,
        2,
        2,
        *bad_separator_args,
    )
    assert "no usable record" in refused(
        "predict", text_logs, output, model, 3, *bad_separator_args
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_new_bids_are_encoded_using_only_saved_feature_index(
    spark, run, refused, odd, tmp_path
):
    archive, feed, outcomes = (
        f"{odd.folder}/{name}.parquet"
        for name in ("bid_log", "bid_feed", "ad_outcomes")
    )
    feature_index = tmp_path / "numbering"
    output = tmp_path / "out"
    run("number-features", archive, outcomes, f"{odd.folder}#live", feature_index)
    run("features", feed, outcomes, f"{odd.folder}#live", feature_index, output)
    expected_rows = [
        row[1:] for row in expected.extract_bid_features(odd) if row[0] == "feed"
    ]
    assert_same_rows(spark.read.parquet(str(output)), expected_rows)
    assert "was made for" in refused(
        "features", feed, outcomes, f"{odd.folder}#previous", feature_index, output
    )


def test_date_split_across_two_batches_is_fully_counted(
    spark, refused, tmp_path, monkeypatch
):
    feed = tmp_path / "feed"
    stored = IncrementalDictionary(spark, str(tmp_path / "dictionary"))
    captured_dfs = []
    original_scratch_table = dictionary.scratch_table
    monkeypatch.setattr(
        dictionary,
        "scratch_table",
        lambda df, *args: captured_dfs.append(df) or original_scratch_table(df, *args),
    )

    def write_and_merge(day, hour, keyword):
        row = (
            100 * day + hour,
            datetime(2024, 3, day, hour),
            None,
            None,
            samples.line(keyword),
        )
        samples.write_table(feed / f"{keyword}.parquet", "bid_feed", [row])
        return stored.merge(
            LogSource.open(spark, str(feed)), through=date(2024, 3, day - 1)
        )

    assert write_and_merge(5, 0, "morning") == write_and_merge(5, 23, "evening") == []
    assert write_and_merge(6, 0, "tomorrow") == [date(2024, 3, 5)]
    assert sorted(collect_rows(stored.read().select("keyword", "n"))) == [
        ("evening", 1),
        ("morning", 1),
    ]
    assert write_and_merge(7, 0, "later") == [date(2024, 3, 6)]
    # Corrupt an already merged file. The following merge's count query must not open it.
    (feed / "morning.parquet").write_text("not Parquet")
    assert collect_rows(captured_dfs[-1].select("keyword")) == [("tomorrow",)]
    assert (
        "PushedFilters: [IsNotNull(received_at), LessThan(received_at"
        in get_query_plan(captured_dfs[-1])
    )
    assert "required: --through" in refused(
        "merge-dictionary", tmp_path / "logs", feed, tmp_path / "dictionary"
    )


def test_late_arriving_records_for_merged_dates_are_counted_once(spark, tmp_path):
    feed = tmp_path / "feed"
    path = str(tmp_path / "dictionary")
    days = [date(2024, 3, 5), date(2024, 3, 6)]
    arrival_times = {
        "morning": (5, 0),
        "evening": (5, 23),
        "next": (6, 0),
        "night": (6, 23),
    }
    rows = {
        keyword: (
            record_id,
            datetime(2024, 3, *day_hour),
            None,
            None,
            samples.line(keyword),
        )
        for record_id, (keyword, day_hour) in enumerate(arrival_times.items())
    }

    def write_batch(*keywords):
        samples.write_table(
            feed / f"{'-'.join(keywords)}.parquet",
            "bid_feed",
            [rows[keyword] for keyword in keywords],
        )

    def merge():
        return IncrementalDictionary(spark, path).merge(
            LogSource.open(spark, str(feed)), through=days[-1]
        )

    write_batch("morning", "next")
    assert merge() == days
    write_batch("morning", "evening", "night")
    with stopping(
        IncrementalDictionary,
        "_merge_day",
        lambda stored, counts, day, metadata: day == days[-1],
    ):
        merge()
    assert merge() == days[-1:]
    write_batch(*rows)
    assert merge() == []
    stored = IncrementalDictionary(spark, path)
    assert stored.merged_days == days
    assert_same_rows(
        stored.read(), [(keyword, 1, 1, row[1].date()) for keyword, row in rows.items()]
    )


def test_merge_recovers_from_crash_and_counts_each_date_once(spark, run, odd, tmp_path):
    args = (
        "merge-dictionary",
        f"{odd.folder}/bid_log.parquet",
        f"{odd.folder}/bid_feed.parquet",
        tmp_path,
    )
    first_day, second_day = sorted({record.day for record in odd.feed})
    run(*args, "--through", first_day)
    with stopping(stored_table, "write_json"):
        run(*args, "--through", second_day)
    stored = IncrementalDictionary(spark, str(tmp_path))
    expected_counts = expected.count_values(
        [*odd.log, *(record for record in odd.feed if record.day == first_day)], "raw"
    )
    assert stored.merged_days == [first_day]
    assert_same_rows(stored.read().select("keyword", "n"), expected_counts.items())
    for _ in range(2):
        run(*args, "--through", second_day)
    stored = IncrementalDictionary(spark, str(tmp_path))
    assert stored.merged_days == [first_day, second_day]
    assert_same_rows(stored.read(), expected.merge_dictionary(odd))


def test_model_updates_are_idempotent_and_preserve_older_versions(
    spark, run, odd, tmp_path
):
    live, versions = f"{odd.folder}#live", ModelVersions(spark, str(tmp_path))
    args = "update-model", f"{odd.folder}/bid_feed.parquet", live, tmp_path
    updating.update_model(
        Tables(spark, odd.folder).feed.where(F.col("viewer_id") == 0),
        live,
        str(tmp_path),
    )
    v1_mtimes = get_file_mtimes(tmp_path / "version=1")
    with stopping(stored_table, "write_json"):
        run(*args)
    assert versions.numbers() == [1]
    for _ in range(2):
        run(*args)
    assert (
        versions.numbers() == [1, 2]
        and get_file_mtimes(tmp_path / "version=1") == v1_mtimes
    )
    added_weight = (
        load_reference_model(spark, tmp_path).totals.sum() - odd.live.totals.sum()
    )
    assert added_weight == pytest.approx(expected.count_values(odd.feed).total())


def test_retraining_resumes_from_last_checkpoint(
    spark, run, refused, odd, tmp_path, caplog
):
    source = f"{odd.folder}/bid_log.parquet"
    model = tmp_path / "model"
    args = (
        "retrain",
        source,
        f"{odd.folder}#live",
        model,
        tmp_path / "progress",
        20,
        10,
        3.5,
        1.1,
    )
    with stopping(
        TrainingRun, "step", lambda training_run: training_run.iteration == 7
    ):
        run(*args)
    caplog.clear()
    with caplog.at_level(logging.INFO, "topicloom"):
        run(*args)
    assert caplog.messages[:2] == ["resuming after iteration 5", "running iteration 6"]
    assert_same_rows(load_weight_rows(spark, model), expected.retrain_from_model(odd))
    assert "overlaps input" in refused("retrain", source, model, model, *args[4:])


def test_retraining_ignores_checkpoint_from_different_input(spark, odd, tmp_path):
    tables = Tables(spark, odd.folder)
    settings = LdaSettings(20, 3.5, 1.1)
    paths = f"{odd.folder}#live", str(tmp_path / "model"), str(tmp_path / "progress")
    training.retrain(tables.feed, *paths, settings, iterations=2, save_every=1)
    model = training.retrain(tables.log, *paths, settings, iterations=2, save_every=1)
    assert model.topic_totals.sum() == pytest.approx(
        expected.count_values(odd.log).total()
    )


def test_daily_training_preserves_completed_models_on_restart(
    spark, run, odd, text_logs, tmp_path
):
    root = tmp_path / "daily"
    args = "train-daily", text_logs, f"{odd.folder}#live", root, 20, 2, 3.5, 1.1
    with stopping(
        training, "save_model", lambda model, path, metadata: path.endswith("28")
    ):
        run(*args)
    mtimes_before = get_file_mtimes(root)
    run(*args)
    assert mtimes_before and mtimes_before.items() < get_file_mtimes(root).items()
    for day, records in expected.group_by_key(
        odd.trainable, lambda record: record.day
    ).items():
        expected_model, _ = brute_force.train(
            [record.terms for record in records], odd.live, 3.5, 1.1, 2
        )
        assert load_reference_model(
            spark, root / f"folder_day={day}"
        ).totals == pytest.approx(expected_model.totals)


def test_dictionary_model_persists_dictionary_and_rejects_hashed_terms(
    spark, refused, odd, text_logs, tmp_path
):
    path = str(tmp_path / "model")
    counts = expected.count_values(odd.log)
    training.train_on_dictionary(
        Tables(spark, odd.folder).log, path, LdaSettings(3, 1.1, 1.1), iterations=1
    )
    assert load_model(spark, path).settings.num_terms == len(counts)
    assert_same_rows(
        load_attachment(spark, path, "dictionary").select("keyword", "n"),
        counts.items(),
    )
    encoded = encode_records(
        Tables(spark, odd.folder).feed.records(),
        load_attachment(spark, path, "dictionary"),
    )
    known_token_counts = [
        (r.record_id, n)
        for r in odd.feed
        if (n := sum(token in counts for token in r.tokens))
    ]
    assert_same_rows(
        with_mixtures(encoded, load_model(spark, path)).select("record_id", "n_known"),
        known_token_counts,
    )
    assert "dictionary numbers" in refused(
        "predict", text_logs, tmp_path / "out", path, 3
    )


def test_click_model_requires_matching_topic_model_and_both_labels(
    spark, odd, tmp_path
):
    tables = Tables(spark, odd.folder)
    path = str(tmp_path / "clicks.json")
    model = tables.model("live")
    impressions = tables.read("ad_outcomes").where("outcome = 'impression'")
    clicks.train_click_model(tables.log, impressions, model, "live", path)
    assert_same_rows(
        clicks.score_clicks(tables.feed, model, "live", path),
        [(r.record_id, None) for r in odd.feed],
    )
    with pytest.raises(ValueError, match="needs the flags of 'live'"):
        clicks.score_clicks(tables.feed, tables.model("previous"), "previous", path)
