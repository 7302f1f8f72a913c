"""The main workflow: train on archived lines, then append topic flags to new ones.

In every job, malformed lines are written to the ``quarantine`` table, or raise an error if it is None.
Paths are validated before any write. Outputs are fully overwritten and training is seeded, so rerunning an
interrupted job produces complete, consistent results. Input with no usable records never overwrites existing output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.lines import strip_blanks
from topicloom.model import LdaSettings, TopicModel
from topicloom.operators.enrichment import append_flags, enrich
from topicloom.operators.records import with_terms
from topicloom.operators.training import DEFAULT_SEED, TrainingRun, check_iterations
from topicloom.plans.restarts import is_trained, run_key
from topicloom.sources.logs import LogSource, repartition_if_needed, write_lines
from topicloom.sources.models import (
    check_model_path,
    load_model,
    get_model_input_paths,
    save_model,
)
from topicloom.storage.files import join_path
from topicloom.storage.scratch import scratch_table

log = logging.getLogger(__name__)


def train_and_enrich(
    source: LogSource,
    output: str,
    model_path: str,
    settings: LdaSettings,
    iterations: int,
    *,
    quarantine: str | None,
    seed: int = DEFAULT_SEED,
    blank_lines: bool = False,
    weights_output: str | None = None,
) -> None:
    """Fit a model, write each training line with its flags as text, and save the model.

    Lines are trimmed, and records without tokens are dropped. If set, ``weights_output`` receives the
    underlying rows as Parquet: the trimmed ``line``, ``n_tokens``, ``topic_weights`` and ``flags``.
    """
    check_iterations(iterations)
    source.check_outputs(output, model_path, quarantine, weights_output)
    check_model_path(source.spark, model_path)
    source.check_worth_replacing(model_path, output, weights_output)
    source.screen(quarantine)
    model = _fit_and_write(
        source, output, settings, iterations, seed, blank_lines, weights_output
    )
    save_model(model, model_path, {"iterations": iterations, "seed": seed})


def predict_and_enrich(
    source: LogSource,
    output: str,
    model_path: str,
    num_topics: int,
    *,
    quarantine: str | None,
    rule: str = "two-pass",
    blank_lines: bool = False,
    weights_output: str | None = None,
) -> None:
    """Write every well-formed line, unchanged and including duplicates, with the flags predicted by a saved model.

    ``num_topics`` is the number of flags that downstream consumers expect; a mismatch with the model is an error.
    If set, ``weights_output`` receives the underlying rows as Parquet: ``record_id`` (if stable), ``line``, and the
    columns added by the scoring rule (see ``operators.scoring``). The input is read and scored once.
    """
    source.check_outputs(
        output,
        quarantine,
        weights_output,
        other_inputs=get_model_input_paths(source.spark, model_path),
    )
    model = load_model(source.spark, model_path, num_topics)
    scored = _score_lines(source, source.parsed_lines(), model, rule)
    source.check_worth_replacing(output, weights_output)
    if weights_output:
        scored = scratch_table(scored, "scores")
    source.write_screened(
        append_flags(scored, source.line_format),
        "enriched_line",
        output,
        quarantine,
        blank_lines,
    )
    if weights_output:
        drop_cols = ["rejected"] if source.stable_ids else ["rejected", "record_id"]
        scored.where("rejected IS NULL").drop(*drop_cols).write.mode(
            "overwrite"
        ).parquet(weights_output)


def train_then_predict(
    archive: LogSource,
    new: LogSource,
    output: str,
    model_path: str,
    settings: LdaSettings,
    iterations: int,
    *,
    quarantine: str | None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on ``archive``, then predict flags for each record in ``new`` with the saved model.

    ``output`` and ``quarantine`` each get ``training`` and ``new`` subdirectories. The model is saved after the
    training output, so a restart skips to scoring if it finds a model with the same input and settings.
    Returns the new records with ``record_id``, ``n_tokens``, ``n_known``, ``flags`` and ``enriched_line``.
    """
    training_output = join_path(output, "training")
    new_output = join_path(output, "new")
    check_iterations(iterations)
    archive.check_outputs(output, model_path, quarantine, other_inputs=new.paths)
    check_model_path(archive.spark, model_path)
    archive.check_worth_replacing(model_path, training_output)
    new.check_worth_replacing(new_output)
    # Fingerprint entire lines, because the enriched training output is reused along with the model.
    validation_result = archive.screen(quarantine and join_path(quarantine, "training"))
    key = run_key(
        settings,
        iterations,
        seed,
        archive.line_format,
        validation_result.fingerprint,
        str(output),
    )
    if is_trained(archive.spark, model_path, key):
        log.info("the model at %s is already trained", model_path)
    else:
        model = _fit_and_write(archive, training_output, settings, iterations, seed)
        save_model(
            model, model_path, {"iterations": iterations, "seed": seed, "run_key": key}
        )

    model = load_model(new.spark, model_path, settings.num_topics)
    lines = (
        new.parsed_lines().dropDuplicates(["record_id"])
        if new.has_copies
        else new.parsed_lines()
    )
    scored = scratch_table(
        _score_lines(new, lines, model, "two-pass").drop("topic_scores"), "flags"
    )
    enriched = append_flags(scored, new.line_format)
    new.set_aside(scored, quarantine and join_path(quarantine, "new"))
    enriched = enriched.where("rejected IS NULL").select(
        "record_id", "n_tokens", "n_known", "flags", "enriched_line"
    )
    write_lines(enriched, "enriched_line", new_output)
    return enriched


def _fit_and_write(
    source: LogSource,
    output: str,
    settings: LdaSettings,
    iterations: int,
    seed: int,
    blank_lines: bool = False,
    weights_output: str | None = None,
) -> TopicModel:
    corpus = with_terms(
        source.spread_records(), settings, strip_blanks(F.col("line")).alias("line")
    )
    with TrainingRun(corpus, settings, seed, n_passes=iterations + 1) as training:
        training.run_to(iterations)
        model, mixtures = training.lasting_model(), training.mixtures()
        if weights_output:
            mixtures.write.mode("overwrite").parquet(weights_output)
            mixtures = source.spark.read.schema(mixtures.schema).parquet(weights_output)
        write_lines(
            append_flags(mixtures, source.line_format),
            "enriched_line",
            output,
            blank_lines,
        )
    return model


def _score_lines(
    source: LogSource, lines: DataFrame, model: TopicModel, rule: str
) -> DataFrame:
    """Score the output of ``parsed_lines``. Rejected lines pass through like records without tokens."""
    tokenized = lines.withColumn(
        "keywords", source.line_format.keywords(F.col("keyword_field"))
    )
    enriched = enrich(
        repartition_if_needed(tokenized, source.lines),
        model,
        "record_id",
        "rejected",
        rule=rule,
    )
    return enriched.withColumn("n_tokens", F.size("terms").cast("long")).drop(
        "terms", "enriched_line"
    )
