"""Command-line interface: ``python -m topicloom COMMAND ...`` or ``spark-submit topicloom/__main__.py COMMAND ...``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.hashing import DEFAULT_BUCKETS
from topicloom.functions.lines import LineFormat
from topicloom.model import LdaSettings, TopicModel
from topicloom.operators.enrichment import SCORING_RULES
from topicloom.operators.inspection import leading_keywords, stack_weights, weight_rows
from topicloom.operators.training import DEFAULT_SEED
from topicloom.operators.vocabulary import build_bucket_labels
from topicloom.plans import (
    audit,
    backfill,
    corpus,
    dictionary,
    enrichment,
    features,
    selection,
    training,
    updating,
)
from topicloom.sources.logs import LogSource
from topicloom.sources.models import load_model, get_model_input_paths
from topicloom.sources.tables import SCHEMAS
from topicloom.storage.scratch import new_scratch_path
from topicloom.streaming.clicks import start_click_join
from topicloom.streaming.enrichment import start_enrichment
from topicloom.streaming.keywords import StreamingDictionary, UnseenKeywordMonitor
from topicloom.streaming.runner import StreamOptions
from topicloom.streaming.topics import HourlyTopics, ViewerProfiles
from topicloom.streaming.training import OnlineTraining

ARGUMENTS = {
    "input": {
        "help": "log lines: text files, folders or globs, separated by commas; or a Parquet table"
    },
    "new": {"help": "newer log lines, given like the input"},
    "feed": {"help": "a folder of Parquet files with the columns of bid_feed"},
    "outcomes": {"help": "a folder of Parquet files with the columns of ad_outcomes"},
    "output": {"help": "the folder to write"},
    "model": {
        "help": "a model folder; for reading also a folder of versions, or TABLES_FOLDER#NAME from the catalog"
    },
    "start": {"help": "the model to start from: a model folder, or TABLES_FOLDER#NAME"},
    "numbering": {"help": "the folder that number-features wrote"},
    "progress": {"help": "the folder from which a stopped run resumes"},
    "topics": {"type": int, "help": "the number of topics, K"},
    "iterations": {"type": int, "help": "the number of EM iterations"},
    "alpha": {
        "type": float,
        "help": "the record-topic prior, above 1; -1 for 50/K + 1",
    },
    "beta": {"type": float, "help": "the topic-term prior, above 1; -1 for 1.1"},
    "topic_counts": {"type": int, "nargs": "+", "help": "the numbers of topics to try"},
    "--buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "the number of hash buckets, V",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "selects the random start",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on malformed lines instead of quarantining them",
    },
    "--quarantine": {"help": "where malformed lines go (default: OUTPUT-malformed)"},
    "--blank-lines": {
        "action": "store_true",
        "help": "write a blank line after each line",
    },
    "--weights": {
        "help": "also write each line with the numbers behind its flags to this folder, as Parquet"
    },
    "--rule": {
        "choices": list(SCORING_RULES),
        "default": "two-pass",
        "help": "how records are scored",
    },
    "--matrix": {"help": "a new folder for the whole topic-term matrix"},
    "--report": {"help": "a new folder for the counts of all files"},
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the folder days to run (default: all)",
    },
    "--redo": {
        "action": "store_true",
        "help": "also replace the days that are finished",
    },
    "--through": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the last date of the feed to merge",
    },
    "--half-life-days": {
        "type": float,
        "default": 7.0,
        "help": "after how long old traffic counts half",
    },
    "--every": {
        "help": "keep running with this trigger interval, such as '1 minute' (default: catch up and stop)"
    },
    "--field": {
        "type": int,
        "default": LineFormat.keyword_position,
        "help": "the keyword field, counted from 0",
    },
    "--field-separator": {
        "default": LineFormat.field_separator,
        "help": "the character between fields (default: STX)",
    },
}
MODEL_ARGS = "topics iterations alpha beta --buckets"
VALIDATION_ARGS = "--strict --quarantine"
STREAMING_ARGS = "progress --every"

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def command(name: str, arguments: str) -> Callable[[Command], Command]:
    """Register a function as a command with the named ``ARGUMENTS``; its docstring is the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, [*arguments.split(), "--field", "--field-separator"]
        return handler

    return register


@command(
    "train",
    f"input output model {MODEL_ARGS} --seed --blank-lines --weights {VALIDATION_ARGS}",
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model, write the training lines with their topic flags, and save the model."""
    enrichment.train_and_enrich(
        _open_logs(spark, args),
        args.output,
        args.model,
        _build_settings(args),
        args.iterations,
        quarantine=_resolve_quarantine_path(spark, args),
        seed=args.seed,
        blank_lines=args.blank_lines,
        weights_output=args.weights,
    )


@command(
    "predict",
    f"input output model topics --rule --blank-lines --weights {VALIDATION_ARGS}",
)
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score each line with a saved model and append its topic flags."""
    enrichment.predict_and_enrich(
        _open_logs(spark, args),
        args.output,
        args.model,
        args.topics,
        quarantine=_resolve_quarantine_path(spark, args),
        rule=args.rule,
        blank_lines=args.blank_lines,
        weights_output=args.weights,
    )


@command(
    "train-then-predict",
    f"input new output model {MODEL_ARGS} --seed {VALIDATION_ARGS}",
)
def _train_then_predict(spark: SparkSession, args: Namespace) -> None:
    """Train on the input and append topic flags to the new lines; a restart reuses the saved model if present."""
    sources = _open_logs(spark, args), _open_logs(spark, args, args.new)
    options = {"quarantine": _resolve_quarantine_path(spark, args), "seed": args.seed}
    enrichment.train_then_predict(
        *sources,
        args.output,
        args.model,
        _build_settings(args),
        args.iterations,
        **options,
    )


@command("dictionary", f"input output {VALIDATION_ARGS}")
def _dictionary(spark: SparkSession, args: Namespace) -> None:
    """Count every keyword and write (keyword,count) lines to a new folder."""
    report = dictionary.build_dictionary(
        _open_logs(spark, args),
        args.output,
        quarantine=_resolve_quarantine_path(spark, args),
    )
    print(
        f"{report.n_lines} lines, {report.n_malformed} malformed, {report.n_keywords} distinct keywords"
    )


@command("explore", f"input --matrix --buckets --seed {VALIDATION_ARGS}")
def _explore(spark: SparkSession, args: Namespace) -> None:
    """Fit three topics with default priors and show their top keywords."""
    source = _open_logs(spark, args)
    quarantine = _resolve_quarantine_path(spark, args)
    source.check_outputs(args.matrix, quarantine)
    model = training.explore_topics(
        source, quarantine=quarantine, num_buckets=args.buckets, seed=args.seed
    )
    print(
        f"{model.settings.num_topics} topics over a vocabulary of {model.settings.num_terms} buckets"
    )
    top_keywords = leading_keywords(
        stack_weights({"": model}),
        build_bucket_labels(source.records(), args.buckets),
        n_terms=10,
    )
    _show_report(top_keywords.drop("model_name").orderBy("topic", "term_rank"))
    if args.matrix:
        weight_rows(model.weights, "term").write.parquet(args.matrix)


@command("audit", "input output --report")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Count each file's lines by status, show the worst files and the totals, and write the malformed lines."""
    source = _open_logs(spark, args)
    source.check_outputs(args.output, args.report)
    report = audit.audit_log_files(source, args.output)
    _show_report(report.orderBy(report.n_usable - report.n_lines, "file_path"))
    _show_report(
        report.selectExpr(
            "count(*) AS n_files",
            *(f"sum({name}) AS {name}" for name in report.columns[1:]),
        )
    )
    if args.report:
        report.write.parquet(args.report)


@command("corpus", "input output --buckets")
def _corpus(spark: SparkSession, args: Namespace) -> None:
    """Store each record as a sparse vector of hashed term frequencies."""
    corpus.build_corpus(_open_logs(spark, args), args.output, args.buckets)


@command("backfill", f"input output model --days --redo {VALIDATION_ARGS}")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill an archive with converged topic flags, one folder per day, skipping completed days."""
    options = {
        "quarantine": _resolve_quarantine_path(spark, args),
        "days": args.days,
        "redo": args.redo,
    }
    print(
        "wrote",
        _format_days(
            backfill.backfill_days(
                _open_logs(spark, args), args.output, args.model, **options
            )
        ),
    )


@command("merge-dictionary", "input feed output --through")
def _merge_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Merge each new date of the feed into a stored dictionary, which the first run builds from the input."""
    stored_dictionary = dictionary.IncrementalDictionary(spark, args.output)
    stored_dictionary.start_from(_open_logs(spark, args))
    print(
        "merged",
        _format_days(stored_dictionary.merge(_open_feed(spark, args), args.through)),
    )


@command("update-model", "feed start output")
def _update_model(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the model with unprocessed records and save a new version."""
    print(updating.update_model(_open_feed(spark, args), args.start, args.output))


@command("retrain", f"input start output progress {MODEL_ARGS}")
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Warm-start a new model from a saved one; an interrupted run resumes from its checkpoint."""
    training.retrain(
        _open_logs(spark, args),
        args.start,
        args.output,
        args.progress,
        _build_settings(args),
        args.iterations,
    )


@command("train-daily", f"input start output {MODEL_ARGS}")
def _train_daily(spark: SparkSession, args: Namespace) -> None:
    """Train one model per folder date, each warm-started from the same saved model."""
    training.train_daily_models(
        _open_logs(spark, args),
        args.start,
        args.output,
        _build_settings(args),
        args.iterations,
    )


@command("tune", "input new output iterations topic_counts --buckets --seed")
def _tune(spark: SparkSession, args: Namespace) -> None:
    """Evaluate topic counts and priors on the new lines, and save the best model as OUTPUT/best."""
    candidates = selection.prior_grid(dict.fromkeys(args.topic_counts), args.buckets)
    sources = _open_logs(spark, args), _open_logs(spark, args, args.new)
    _show_report(
        selection.tune(*sources, args.output, candidates, args.iterations, args.seed)
    )


@command("number-features", "input outcomes model output")
def _index_features(spark: SparkSession, args: Namespace) -> None:
    """Assign feature indices, after the model's topics, to field values that are frequent among shown bids."""
    features.save_feature_index(*_load_feature_inputs(spark, args), args.output)


@command("features", "input outcomes model numbering output")
def _features(spark: SparkSession, args: Namespace) -> None:
    """Encode bids as labelled sparse features using their topic flags and a saved feature index."""
    features.write_features(
        *_load_feature_inputs(spark, args), args.numbering, args.output
    )


@command("stream-predict", f"feed output model {STREAMING_ARGS} --quarantine")
def _stream_predict(spark: SparkSession, args: Namespace) -> None:
    """Append topic flags to the bid stream, writing each record once."""
    paths = (
        args.feed,
        args.output,
        args.model,
        args.progress,
        _resolve_quarantine_path(spark, args),
    )
    start_enrichment(spark, *paths, _build_stream_options(args)).awaitTermination()


@command("stream-dictionary", f"feed output {STREAMING_ARGS}")
def _stream_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Maintain running keyword counts over the bid stream."""
    StreamingDictionary(spark, args.output).start(
        args.feed, args.progress, _build_stream_options(args)
    ).awaitTermination()


@command("stream-unseen", f"feed output model {STREAMING_ARGS}")
def _stream_unseen(spark: SparkSession, args: Namespace) -> None:
    """Raise alerts for recurring out-of-vocabulary keywords."""
    job = UnseenKeywordMonitor(spark, args.output)
    job.start(
        args.feed, args.model, args.progress, _build_stream_options(args)
    ).awaitTermination()


@command("stream-hourly", f"feed output model {STREAMING_ARGS}")
def _stream_hourly(spark: SparkSession, args: Namespace) -> None:
    """Aggregate traffic by topic and request hour."""
    job = HourlyTopics(spark, args.output, args.model)
    job.start(args.feed, args.progress, _build_stream_options(args)).awaitTermination()


@command("stream-viewers", f"feed output model {STREAMING_ARGS}")
def _stream_viewers(spark: SparkSession, args: Namespace) -> None:
    """Update each viewer's topic profile from the bid stream."""
    job = ViewerProfiles(spark, args.output, args.model)
    job.start(args.feed, args.progress, _build_stream_options(args)).awaitTermination()


@command("stream-clicks", f"feed outcomes output model {STREAMING_ARGS}")
def _stream_clicks(spark: SparkSession, args: Namespace) -> None:
    """Join the bid and click streams and write the clicked records with their topic flags."""
    paths = args.feed, args.outcomes, args.output, args.model, args.progress
    start_click_join(spark, *paths, _build_stream_options(args)).awaitTermination()


@command("stream-train", f"feed start output {STREAMING_ARGS} --half-life-days")
def _stream_train(spark: SparkSession, args: Namespace) -> None:
    """Train a model online from the bid stream and publish new versions."""
    job = OnlineTraining(spark, args.output, args.half_life_days)
    job.start(
        args.feed, args.start, args.progress, _build_stream_options(args)
    ).awaitTermination()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="topicloom",
        description="Topic features from the keyword lists in large logs.",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, strict=False, output=None)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("topicloom").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    try:
        args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(2, f"topicloom: {error}\n")


def _build_line_format(args: Namespace) -> LineFormat:
    return LineFormat(args.field_separator, args.field)


def _open_logs(
    spark: SparkSession, args: Namespace, path: str | None = None
) -> LogSource:
    return LogSource.open(spark, path or args.input, _build_line_format(args))


def _open_feed(spark: SparkSession, args: Namespace) -> LogSource:
    return LogSource.from_parquet(
        spark, args.feed, SCHEMAS["bid_feed"], _build_line_format(args), has_copies=True
    )


def _load_feature_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[LogSource, DataFrame, TopicModel, str]:
    source = _open_logs(spark, args)
    source.check_outputs(
        args.output,
        other_inputs=[args.outcomes, *get_model_input_paths(spark, args.model)],
    )
    outcomes = spark.read.schema(SCHEMAS["ad_outcomes"]).parquet(args.outcomes)
    return source, outcomes, load_model(spark, args.model), args.model


def _build_settings(args: Namespace) -> LdaSettings:
    default = LdaSettings.with_default_priors(args.topics, args.buckets)
    alpha = default.alpha if args.alpha == -1 else args.alpha
    beta = default.beta if args.beta == -1 else args.beta
    return LdaSettings(args.topics, alpha, beta, args.buckets)


def _resolve_quarantine_path(spark: SparkSession, args: Namespace) -> str | None:
    if args.strict:
        return None
    return (
        args.quarantine
        or f"{(args.output or new_scratch_path(spark, 'lines')).rstrip('/')}-malformed"
    )


def _build_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(
        trigger_interval=args.every, line_format=_build_line_format(args)
    )


def _format_days(days: list[date]) -> str:
    return ", ".join(map(str, days)) or "nothing"


def _show_report(report: DataFrame) -> None:
    report.show(100, truncate=False)
