"""Train, save and apply the click model that consumes the topic flags."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.model import TopicModel
from topicloom.operators.clicks import ClickModel, fit_click_model, label_impressions
from topicloom.operators.records import with_terms
from topicloom.operators.scoring import with_mixtures
from topicloom.sources.logs import LogSource
from topicloom.storage.files import read_json, write_json


def build_click_examples(
    source: LogSource, outcomes: DataFrame, model: TopicModel, *keep_cols: str | Column
) -> DataFrame:
    """Return ``keep_cols``, ``clicked`` and ``flags`` for each impression. Other records are not scored."""
    impressions = label_impressions(source.records(), outcomes)
    return with_mixtures(
        with_terms(impressions, model.settings, *keep_cols, "clicked"), model
    )


def train_click_model(
    source: LogSource,
    outcomes: DataFrame,
    model: TopicModel,
    model_name: str,
    path: str,
) -> None:
    """Fit the click model on the flags from ``model`` and save it as JSON along with the topic model's name."""
    source.check_outputs(path)
    click_model = fit_click_model(
        build_click_examples(source, outcomes, model), model.settings.num_topics
    )
    write_json(
        source.spark,
        path,
        {"topic_model": model_name, "click_model": click_model and asdict(click_model)},
    )


def load_click_model(
    spark: SparkSession, path: str, model_name: str
) -> ClickModel | None:
    """Load the click model for the named topic model. Return None if its training data lacked either class."""
    saved = read_json(spark, path)
    if saved is None:
        raise FileNotFoundError(f"no click model at {path}")
    if saved["topic_model"] != model_name:
        raise ValueError(
            f"the click model needs the flags of {saved['topic_model']!r}, not those of {model_name!r}"
        )
    return saved["click_model"] and ClickModel(**saved["click_model"])


def score_clicks(
    source: LogSource, model: TopicModel, model_name: str, path: str
) -> DataFrame:
    """Return each ``record_id`` with its ``click_probability``, which is null if no click model could be fitted."""
    click_model = load_click_model(source.spark, path, model_name)
    if click_model is None:
        return source.records().select(
            "record_id", F.lit(None).cast("double").alias("click_probability")
        )
    flagged = with_mixtures(
        with_terms(source.spread_records(), model.settings, "record_id"), model
    )
    return flagged.select(
        "record_id", click_model.probability(F.col("flags")).alias("click_probability")
    )
