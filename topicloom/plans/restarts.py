"""Fingerprints and run keys that let a restarted job check whether saved results match its input and settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.hashing import fingerprint
from topicloom.model import TopicModel
from topicloom.operators.em_pass import ModelOrSeed
from topicloom.sources.models import load_model_metadata


def fingerprint_content(df: DataFrame, *columns: str) -> str:
    return df.agg(fingerprint(*columns)).first()[0]


def run_key(*inputs: object) -> str:
    """Return a SHA-256 digest of all the inputs that determine a result."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def fingerprint_model(model_or_seed: ModelOrSeed) -> str:
    """Fingerprint a model by its settings and weights, or a random initialization by its seed."""
    if isinstance(model_or_seed, TopicModel):
        return run_key(
            model_or_seed.settings,
            fingerprint_content(model_or_seed.weights, "term", "weights"),
        )
    return run_key(model_or_seed)


def is_trained(spark: SparkSession, model_path: str, key: str) -> bool:
    """Return whether ``model_path`` contains a complete model with the given run key."""
    return (load_model_metadata(spark, model_path) or {}).get("run_key") == key
