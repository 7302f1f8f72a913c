"""Detect toxic passages as the maximal-scoring segments of a text's word scores.

1. A word's score is its log-odds of occurring in a toxic rather than a clean document, smoothed by a Dirichlet
   prior (Monroe et al., 2008). The stem's score is used if it is higher, so that inflected forms share evidence.
   Words whose odds do not differ significantly get a constant, slightly negative background score.
2. A linear-time scan finds all maximal segments of these scores (Ruzzo and Tompa, 1999).
3. In clean text, the number of segments that reach a score x is about K n exp(-lambda x) for n words (Karlin and
   Altschul, 1990). That gives each segment a p-value adjusted for text length.
4. Segment surprise values are aggregated into an evidence score per document, which a logistic curve maps to a
   probability.

K, lambda and the logistic curve are fitted on out-of-fold scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm import ragged
from topicloom.llm.features import logistic
from topicloom.llm.frames import (
    with_computed_columns,
    sample_labelled_docs,
    map_slices,
    materialize,
)
from topicloom.llm.words import NOT_PUNCTUATION, Words

NUM_FOLDS = 5
STEM_BYTES = 6
# Pseudo-count added to each word's document count, split between the classes in proportion to their totals.
PRIOR_DOCUMENTS = 1.0
# Minimum likelihood-ratio statistic and minimum log-odds for a word to be included in the lexicon.
MIN_STATISTIC, MIN_LOG_ODDS = 8.0, 2.5
# Upper bound on the score of out-of-lexicon words, so that the cumulative score of clean text always decreases.
MAX_BACKGROUND_SCORE = -0.02

_PASSAGES_TYPE = (
    "array<struct<start: long, stop: long, log_odds: double, p_value: double>>"
)


class Lexicon(NamedTuple):
    """The ``scores`` of the words and stems with the given ``hashes``, and the ``background`` score of all others."""

    hashes: np.ndarray
    scores: np.ndarray
    background: float


class Calibration(NamedTuple):
    """Parameters of the extreme-value distribution for clean text and of the evidence-to-probability logistic curve."""

    k: float
    lam: float
    intercept: float = 0.0
    slope: float = 0.0

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log of the expected number of segments reaching each score in ``n_words`` clean words."""
        return self.lam * scores - np.log(self.k * n_words)

    def evidence(
        self, scores: np.ndarray, offsets: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Aggregate segment surprise per text. Segments expected by chance contribute almost nothing."""
        surprise = self.surprise(scores, np.repeat(n_words, np.diff(offsets)))
        return np.log1p(ragged.reduce_rows(np.add, np.logaddexp(0, surprise), offsets))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 200_000,
    max_words: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the full texts of at most ``max_rows`` ids from ``labels`` (``doc_id``, ``label``; 1 is toxic).

    The lexicon is limited to the ``max_words`` most significant words. Rows with a null id, text or label are
    ignored, and the rest are deduplicated by text and label. If there are no usable rows, all scores are 0.
    """
    sample = materialize(
        sample_labelled_docs(docs, labels, max_rows).select("text", "label").distinct(),
        "toxicity-sample",
    )
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
    hashes, counts, totals = _count_toxic_words(sample, max_words)
    lexicon = _build_lexicon(hashes, counts.sum(axis=1), totals.sum(axis=0))
    out_of_fold_lexicons = [
        tuple(
            _build_lexicon(
                hashes,
                counts.sum(axis=1) - counts[:, fold],
                totals.sum(axis=0) - totals[fold],
            )
        )
        for fold in range(NUM_FOLDS)
    ]
    lexicons_bc = docs.sparkSession.sparkContext.broadcast(out_of_fold_lexicons)

    def score_out_of_fold(batch):
        words = _split_words(batch["text"])
        folds = batch["fold"].to_numpy()
        keys = _keys(words)
        scores = np.empty(len(words.starts))
        word_folds = np.repeat(folds, words.counts)
        for fold, fold_lexicon in enumerate(lexicons_bc.value):
            scores[word_folds == fold] = _score_words(
                keys[:, word_folds == fold], Lexicon(*fold_lexicon)
            )
        offsets, _, _, sums = _find_segments_per_text(scores, words.bounds)
        return {
            "label": batch["label"],
            "n_words": words.counts,
            "sums": pa.ListArray.from_arrays(offsets, sums),
        }

    segments_df = materialize(
        map_slices(
            sample, score_out_of_fold, "label int, n_words long, sums array<double>"
        ),
        "segments",
    )
    lexicons_bc.destroy()
    return ToxicityModel(lexicon, _calibrate(segments_df))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    significance: float = 0.05,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``score``, the probability of being toxic, and all ``passages`` with a p-value of at most ``significance``.

    Passages are half-open ranges of word positions; words are lowercased and split on ASCII punctuation and
    whitespace. A null text or one without words gets no passages and the lowest score. Returns one row per input
    row, replacing existing columns of the same names. ``keep`` lists the input columns to return (default: all).
    """
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(tuple(model.lexicon))
    calibration = model.calibration

    def score_batch(batch):
        words = _split_words(batch["text"])
        offsets, starts, stops, sums = _find_segments_per_text(
            _score_words(_keys(words), Lexicon(*lexicon_bc.value)), words.bounds
        )
        rows = ragged.row_indices(np.diff(offsets))
        p_values = -np.expm1(-np.exp(-calibration.surprise(sums, words.counts[rows])))
        significant = p_values <= significance
        fields = {
            "start": starts[significant],
            "stop": stops[significant],
            "log_odds": sums[significant],
            "p_value": p_values[significant],
        }
        evidence = calibration.evidence(sums, offsets, words.counts)
        return {
            "score": logistic(calibration.intercept + calibration.slope * evidence),
            "passages": ragged.struct_lists(len(batch), rows[significant], **fields),
        }

    return with_computed_columns(
        docs, score_batch, f"score double, passages {_PASSAGES_TYPE}", keep=keep
    )


def find_maximal_segments(
    positive_steps: Sequence[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return the (start, stop, sum) of every maximal segment.

    ``positive_steps`` holds the position of each positive score and the cumulative sums before and after it.
    """
    # Each entry also points to the nearest earlier entry with a lower starting sum, which keeps the total time linear.
    stack: list[tuple[int, int, float, float, int]] = []
    for start, low, high in positive_steps:
        stop, prev_idx = start + 1, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            start, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start, stop, low, high, prev_idx))
    return [(start, stop, high - low) for start, stop, low, high, _ in stack]


def _split_words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), NOT_PUNCTUATION)


def _keys(words: Words) -> np.ndarray:
    return np.stack([words.hashes, words.stem_hashes(STEM_BYTES)])


def _score_words(keys: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    indices = (
        pc.index_in(keys.ravel(), pa.array(lexicon.hashes)).fill_null(-1).to_numpy()
    )
    return (
        np.append(lexicon.scores, lexicon.background)[indices]
        .reshape(keys.shape)
        .max(axis=0)
    )


def _find_segments_per_text(
    scores: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the per-text offsets of the maximal segments, followed by the segments' starts, stops and sums."""
    all_segments = []
    counts = np.zeros(len(offsets) - 1, np.int64)
    for row in np.flatnonzero(ragged.reduce_rows(np.maximum, scores, offsets) > 0):
        row_scores = scores[offsets[row] : offsets[row + 1]]
        prefix_sums = np.append(0, np.cumsum(row_scores))
        positions = np.flatnonzero(row_scores > 0)
        segments = find_maximal_segments(
            list(
                zip(
                    positions.tolist(),
                    prefix_sums[positions].tolist(),
                    prefix_sums[positions + 1].tolist(),
                )
            )
        )
        all_segments += segments
        counts[row] = len(segments)
    starts, stops, sums = np.array(all_segments).reshape(-1, 3).T
    return (
        ragged.lengths_to_bounds(counts),
        starts.astype(np.int64),
        stops.astype(np.int64),
        sums,
    )


def _count_toxic_words(
    sample: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the most toxic words, their document counts by fold and label, and totals over all words."""

    def extract_word_keys(batch):
        words = _split_words(batch["text"])
        hashes, _, offsets = ragged.distinct_in_rows(words.hashes, words.bounds)
        cell_ids = np.repeat(
            2 * batch["fold"].to_numpy() + batch["label"].to_numpy(), np.diff(offsets)
        )
        keys = _keys(words)[:, pc.index_in(hashes, pa.array(words.hashes)).to_numpy()]
        return {
            "word": keys.ravel().view(np.int64),
            "cell": np.tile(cell_ids, len(keys)),
        }

    cell_cols = [f"cell_{cell_id}" for cell_id in range(2 * NUM_FOLDS)]
    cell_counts = (
        map_slices(sample, extract_word_keys, "word long, cell byte")
        .groupBy("word", "cell")
        .count()
    )
    sum_exprs = (
        F.expr(f"sum(IF(cell = {cell_id}, count, 0)) AS {name}")
        for cell_id, name in enumerate(cell_cols)
    )
    word_counts = materialize(
        cell_counts.groupBy("word").agg(*sum_exprs), "toxicity-words"
    )
    totals = np.array(
        [total or 0 for total in word_counts.select(*map(F.sum, cell_cols)).first()]
    ).reshape(NUM_FOLDS, 2)

    toxic_rate = float((totals[:, 1].sum() + 1) / (totals.sum() + 2))
    n_toxic = F.expr(" + ".join(cell_cols[1::2]))
    n_docs = F.expr(" + ".join(cell_cols))
    candidates = word_counts.withColumn(
        "lean", (n_toxic - toxic_rate * n_docs) / F.sqrt(n_docs)
    ).where((F.col("lean") > 0) & (n_toxic > 1))
    top_words = candidates.orderBy(F.desc("lean"), "word").limit(max_words).toArrow()
    counts = np.column_stack(
        [top_words[name].to_numpy() for name in cell_cols]
    ).reshape(-1, NUM_FOLDS, 2)
    return top_words["word"].to_numpy().view(np.uint64), counts, totals


def _build_lexicon(
    hashes: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Build a lexicon of significantly toxic words. ``counts`` and ``totals`` have two columns: clean and toxic."""
    totals = totals + 1
    class_priors = totals / totals.sum()
    log_odds = np.diff(
        np.log((counts + PRIOR_DOCUMENTS * class_priors) / class_priors), axis=1
    )[:, 0]
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_priors
    statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    significant = (statistic >= MIN_STATISTIC) & (log_odds >= MIN_LOG_ODDS)
    background = np.diff(np.log1p(-counts[significant].sum(axis=0) / totals))[0]
    return Lexicon(
        hashes[significant],
        log_odds[significant],
        min(background, MAX_BACKGROUND_SCORE),
    )


def _calibrate(segments_df: DataFrame) -> Calibration:
    """Fit an exponential tail to the segment scores of clean texts, then a logistic curve to per-text evidence."""
    clean_df = segments_df.where("label = 0")
    n_words = clean_df.selectExpr("coalesce(sum(n_words), 0)").first()[0]
    scores_df = clean_df.selectExpr("explode(sums) AS score")
    n_segments, total_excess = scores_df.selectExpr(
        "count(*)", f"sum(score - {MIN_LOG_ODDS})"
    ).first()
    # Lambda is 1 for true log-odds, so use that as a prior with a pseudo-count of one segment.
    lam = (n_segments + 1) / ((total_excess or 0) + 1)
    calibration = Calibration(
        (n_segments + 1) / (n_words + 1) * np.exp(lam * MIN_LOG_ODDS), lam
    )

    def compute_evidence(batch):
        offsets = ragged.lengths_to_bounds(batch["sums"].value_lengths().to_numpy())
        evidence = calibration.evidence(
            batch["sums"].flatten().to_numpy(), offsets, batch["n_words"].to_numpy()
        )
        return {"label": batch["label"], "evidence": evidence}

    evidence_table = map_slices(
        segments_df, compute_evidence, "label int, evidence double"
    ).toArrow()
    if not len(evidence_table):
        return calibration._replace(intercept=-np.inf)
    intercept, slope = _fit_logistic_curve(
        evidence_table["evidence"].to_numpy(), evidence_table["label"].to_numpy()
    )
    return calibration._replace(intercept=intercept, slope=slope)


def _fit_logistic_curve(
    evidence: np.ndarray, labels: np.ndarray, ridge: float = 0.05
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. The ridge penalty keeps them finite for separable classes."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    params = np.zeros(2)
    for _ in range(50):
        predicted = logistic(features @ params)
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) - ridge * params
        )
        params += step / max(1, np.abs(step).max())
    if params[1] < 0:
        return _fit_logistic_curve(np.zeros(len(labels)), labels, ridge)
    return float(params[0]), float(params[1])
