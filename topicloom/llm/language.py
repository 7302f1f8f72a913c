"""Identify languages in two stages: first the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte trigrams. An SVM that only has to
separate two related languages can focus on the features that distinguish them, and the second stage evaluates only
the SVMs of a text's predicted family. Each SVM is trained in its own task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm.features import SparseRows, logistic
from topicloom.llm.frames import (
    with_computed_columns,
    map_groups,
    slice_batches,
    materialize,
)
from topicloom.llm.ragged import bytes_of
from topicloom.session import create_local_dataframe

UNDETERMINED = "und"
# ISO 639-1 codes of closely related languages. Any other language forms its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}
BUCKET_BITS = 15
# Keeps the broadcast weights within 128 MiB.
MAX_MACHINES = 1024
# Log-odds assigned to a text that lies exactly on an SVM's margin.
MARGIN_LOG_ODDS = 5.0

_LETTER = r"\p{L}"
_FOLDED = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalpha() else " ")
    for byte in range(256)
)
_FIBONACCI_MULTIPLIER = np.uint32(2654435769)


class LanguageModel(NamedTuple):
    """The languages of each family, and one row of ``weights`` per pair from ``_list_one_vs_one_pairs``."""

    families: list[list[str]]
    weights: np.ndarray


def fit_languages(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    *,
    max_examples: int = 2000,
    cost: float = 4.0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, on up to ``max_examples`` texts per family.

    Each family's quota is split evenly among its languages. Rows with a null or ``und`` language, or with no letters,
    are ignored. Sampling is by hash and independent of input order. ``cost`` is the SVM penalty for margin violations.
    """
    spark = docs.sparkSession
    valid_docs = docs.where(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(_LETTER)
    )
    valid_docs = valid_docs.select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("draw")
    )
    counts = dict(valid_docs.groupBy("lang").count().limit(MAX_MACHINES + 2).collect())
    family_by_lang = {
        code: (name,) for name, codes in families.items() for code in codes
    }
    langs_by_family: dict[object, list[str]] = {}
    for lang in sorted(counts):
        langs_by_family.setdefault(family_by_lang.get(lang, lang), []).append(lang)
    observed_families = list(langs_by_family.values())
    class_pairs = _list_one_vs_one_pairs(observed_families)
    if len(class_pairs) > MAX_MACHINES:
        raise ValueError(
            f"these languages need over {MAX_MACHINES} machines; group them into more even families"
        )
    weights = np.zeros((len(class_pairs), 2**BUCKET_BITS), np.float32)
    if not class_pairs:
        return LanguageModel(observed_families, weights)

    quotas = {
        lang: max(1, max_examples // len(family))
        for family in observed_families
        for lang in family
    }
    label_rows = [
        (svm_id, lang, sign)
        for svm_id, pair in enumerate(class_pairs)
        for sign, class_langs in zip((1, -1), pair)
        for lang in class_langs
    ]
    svm_ids, langs, signs = zip(*label_rows)
    svm_labels = create_local_dataframe(
        spark,
        "machine int, lang string, sign int",
        machine=svm_ids,
        lang=langs,
        sign=signs,
    )
    examples = materialize(
        _sample_per_language(valid_docs, counts, quotas), "language-sample"
    ).join(F.broadcast(svm_labels), "lang")

    def train_svm(group):
        group = group.sort_by([("draw", "ascending"), ("lang", "ascending")])
        features = [
            row
            for batch in slice_batches([group])
            for row in _extract_trigrams(batch["text"]).rows()
        ]
        svm_weights = fit_linear_svm(features, group["sign"].to_numpy(), cost)
        return {"machine": group["machine"][:1], "weights": [svm_weights.tobytes()]}

    for row in map_groups(
        examples, "machine", train_svm, "machine int, weights binary", len(class_pairs)
    ).collect():
        weights[row.machine] = np.frombuffer(row.weights, np.float32)
    return LanguageModel(observed_families, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1 to every row, replacing any columns with these names.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. ``keep`` lists the input columns to return (default: all).
    """
    families = model.families
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def predict_batch(batch):
        predictions = np.full(len(batch), UNDETERMINED, object)
        scores = np.zeros(len(batch))
        valid_rows = pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], _LETTER)
        ).to_numpy()
        if families:
            features = _extract_trigrams(batch["text"].take(valid_rows))
            weights_iter = iter(broadcast_weights.value)
            predicted_family, scores[valid_rows] = _predict_one_vs_one(
                features, len(families), weights_iter
            )
            for family_idx, languages in enumerate(families):
                in_family = predicted_family == family_idx
                lang_indices, confidence = _predict_one_vs_one(
                    features.where(in_family), len(languages), weights_iter
                )
                predictions[valid_rows[in_family]] = np.array(languages, object)[
                    lang_indices
                ]
                scores[valid_rows[in_family]] *= confidence
        return {"lang_pred": predictions, "score": scores}

    return with_computed_columns(
        docs, predict_batch, "lang_pred string, score double", keep=keep
    )


def fit_linear_svm(
    features: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    cost: float,
    max_epochs: int = 30,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on unit-norm rows by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(2**BUCKET_BITS)
    duals = np.zeros(len(features))
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        largest_step = 0.0
        for i in rng.permutation(len(features)):
            buckets, values = features[i]
            gradient = labels[i] * (weights[buckets] @ values) - 1 + ridge * duals[i]
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[buckets] += step * labels[i] * values
                largest_step = max(largest_step, abs(step))
        if largest_step < 0.01:
            break
    return weights.astype(np.float32)


def _list_one_vs_one_pairs(
    families: list[list[str]],
) -> list[tuple[list[str], list[str]]]:
    """List each SVM's positive and negative languages: family pairs first, then the pairs within each family."""
    language_pairs = [
        pair
        for family in families
        for pair in combinations(([lang] for lang in family), 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def _sample_per_language(
    df: DataFrame, counts: Mapping[str, int], quotas: Mapping[str, int]
) -> DataFrame:
    """Sample distinct rows up to each language's quota, downsampling first to avoid skew from common languages."""
    limits = create_local_dataframe(
        df.sparkSession,
        "lang string, quota long, rate double",
        lang=list(quotas),
        quota=list(quotas.values()),
        rate=[(1.2 * quota + 30) / counts[lang] for lang, quota in quotas.items()],
    )
    downsampled = df.join(F.broadcast(limits), "lang").where(
        F.col("draw") / 2.0**64 + 0.5 <= F.col("rate")
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        downsampled.distinct()
        .withColumn("place", row_number)
        .where("place <= quota")
        .select(df.columns)
    )


def _extract_trigrams(texts: pa.Array) -> SparseRows:
    """Hash the trigram centred on each byte of the lower-cased texts, treating non-letter ASCII as spaces."""
    data, bounds = bytes_of(pc.utf8_lower(texts))
    curr_bytes = np.frombuffer(data.tobytes().translate(_FOLDED), np.uint8)
    prev_bytes = np.roll(curr_bytes, 1)
    next_bytes = np.roll(curr_bytes, -1)
    prev_bytes[bounds[:-1]] = next_bytes[bounds[1:] - 1] = ord(" ")
    trigrams = (
        prev_bytes.astype(np.uint32) << 16
        | curr_bytes.astype(np.uint32) << 8
        | next_bytes
    )
    return SparseRows.of_occurrences(
        trigrams * _FIBONACCI_MULTIPLIER >> (32 - BUCKET_BITS), bounds
    )


def _predict_one_vs_one(
    features: SparseRows, num_classes: int, weights_iter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the largest minimum margin, and its confidence. Consumes one weight vector per pair."""
    min_margins = np.full((num_classes, len(features.bounds) - 1), np.inf)
    for (i, j), weights in zip(combinations(range(num_classes), 2), weights_iter):
        margins = features.dot(weights)
        min_margins[i], min_margins[j] = np.minimum(
            min_margins[i], margins
        ), np.minimum(min_margins[j], -margins)
    return min_margins.argmax(axis=0), logistic(
        MARGIN_LOG_ODDS * min_margins.max(axis=0)
    )
