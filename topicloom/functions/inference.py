"""Topic inference for a batch of records, implemented in NumPy because Spark SQL has no digamma function."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from topicloom.functions.bags import BagOfWordsBatch

# Asymptotic series coefficients for digamma: B(2n) / 2n for Bernoulli numbers B(2) to B(16). Accurate to 1e-13 for x >= 6.
DIGAMMA_SERIES = (
    1 / 12,
    -1 / 120,
    1 / 252,
    -1 / 240,
    1 / 132,
    -691 / 32760,
    1 / 12,
    -3617 / 8160,
)
DIGAMMA_SERIES_START = 6

# A record has converged when an update changes its topic mixture by at most this much (L2 norm).
TOLERANCE = 1e-12

# Constants for the two-pass rule: the log weight of a term absent from a topic, the minimum gamma for which the
# rule is defined, and the tolerance for treating a gamma as equal to a digamma pole or to 1/K.
ABSENT_LOG_WEIGHT = -100.0
MIN_GAMMA = -6.0
TWO_PASS_TOLERANCE = 1e-9

# Process records in blocks small enough to fit in the CPU cache.
RECORDS_PER_BLOCK = 1000

log_gamma = np.vectorize(math.lgamma, otypes=[np.float64])


def digamma(x: np.ndarray, at_least: float) -> np.ndarray:
    """Compute digamma for values with the lower bound ``at_least``; a higher bound needs fewer recurrence steps."""
    steps = max(0, math.ceil(DIGAMMA_SERIES_START - at_least))
    shifted = x + steps
    inverse_square = 1.0 / (shifted * shifted)
    correction = DIGAMMA_SERIES[-1] * inverse_square
    for coefficient in reversed(DIGAMMA_SERIES[:-1]):
        correction += coefficient
        correction *= inverse_square
    correction += 0.5 / shifted
    for step in reversed(range(steps)):
        correction += 1.0 / (x + step)
    return np.log(shifted) - correction


def converged_gammas(
    batch: BagOfWordsBatch, probabilities: np.ndarray, alpha: float
) -> np.ndarray:
    """Return the variational Dirichlet parameters (Blei, Ng and Jordan, 2003) as a records x topics matrix.

    ``probabilities`` is p(term | topic) for the batch's vocabulary. Convergence is checked per record, so a
    record's result does not depend on the rest of the batch.
    """
    gammas = np.full((batch.n_records, probabilities.shape[1]), float(alpha))
    for rows, term_indices, counts in _iter_padded_blocks(batch):
        gammas[rows] = _solve_fixed_point(probabilities[term_indices], counts, alpha)
    return gammas


def _iter_padded_blocks(
    batch: BagOfWordsBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, term indices and counts for blocks of non-empty records of similar length.

    Term indices and counts are padded to records x width; padding entries have a count of 0.
    """
    offsets = batch.offsets()
    lengths = np.diff(offsets)
    widths = np.where(
        lengths > 0, 2 ** np.ceil(np.log2(np.maximum(lengths, 1))), 0
    ).astype(np.int64)
    for width in np.unique(widths[widths > 0]):
        same_width_rows = np.flatnonzero(widths == width)
        for rows in np.array_split(
            same_width_rows, 1 + len(same_width_rows) // RECORDS_PER_BLOCK
        ):
            valid_mask = np.arange(width) < lengths[rows, None]
            entries = offsets[rows, None] + np.arange(width) * valid_mask
            yield rows, batch.slot[entries], np.where(
                valid_mask, batch.count[entries], 0.0
            )


def _solve_fixed_point(
    probabilities: np.ndarray, counts: np.ndarray, alpha: float
) -> np.ndarray:
    """Run fixed-point iteration on one block, starting from uniform gammas.

    Converged records are removed from the working set whenever they make up at least half of it.
    """
    n_records, _, num_topics = probabilities.shape
    totals = num_topics * alpha + counts.sum(axis=1)
    gamma = np.repeat(totals[:, None] / num_topics, num_topics, axis=1)
    result = np.empty_like(gamma)
    rows, active = np.arange(n_records), np.ones(n_records, bool)
    while len(rows):
        exp_digamma = np.exp(digamma(gamma, alpha))
        scale = counts / np.einsum("rtk,rk->rt", probabilities, exp_digamma)
        previous, gamma = gamma, alpha + exp_digamma * np.einsum(
            "rtk,rt->rk", probabilities, scale
        )
        delta = gamma - previous
        converged = active & ~(
            np.sqrt(np.einsum("rk,rk->r", delta, delta)) > TOLERANCE * totals[rows]
        )
        result[rows[converged]] = gamma[converged]
        active &= ~converged
        if 2 * np.count_nonzero(active) <= len(rows):
            rows, gamma, probabilities, counts, active = (
                values[active]
                for values in (rows, gamma, probabilities, counts, active)
            )
    return result


def two_pass_gammas(batch: BagOfWordsBatch, weights: np.ndarray) -> np.ndarray:
    """Return two-pass topic scores as a records x topics matrix, with NaN for records where the rule is undefined.

    ``weights`` are the raw saved weights for the batch's vocabulary. Scores and responsibilities start at 1/K.
    Each record's terms are processed twice in ascending order, and each step updates the scores by the change in
    that term's responsibilities, weighted by its count. Scores sum to 1 but can be negative.
    """
    log_weights = np.log(
        weights, out=np.full(weights.shape, ABSENT_LOG_WEIGHT), where=weights > 0
    )
    gammas = np.full((batch.n_records, weights.shape[1]), 1.0 / weights.shape[1])
    responsibilities = np.full(
        (len(batch.slot), weights.shape[1]), 1.0 / weights.shape[1]
    )
    offsets = batch.offsets()
    lengths = np.diff(offsets)
    for rows in np.array_split(
        lengths.argsort(), 1 + batch.n_records // RECORDS_PER_BLOCK
    ):
        # Each step is vectorized across all records in the block.
        step = 0
        while len(
            rows := rows[(step < 2 * lengths[rows]) & ~np.isnan(gammas[rows, 0])]
        ):
            entries = offsets[rows] + step % lengths[rows]
            gamma = gammas[rows]
            new_responsibilities = _compute_responsibilities(
                gamma, log_weights[batch.slot[entries]]
            )
            gammas[rows] = gamma + batch.count[entries, None] * (
                new_responsibilities - responsibilities[entries]
            )
            responsibilities[entries] = new_responsibilities
            step += 1
    return gammas


def _compute_responsibilities(gamma: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Normalize weight * exp(digamma(gamma)) across topics; return NaN for records with a gamma below ``MIN_GAMMA``."""
    below_min = gamma < MIN_GAMMA - TWO_PASS_TOLERANCE
    on_pole = np.abs(gamma - np.rint(np.minimum(gamma, 0))) <= TWO_PASS_TOLERANCE
    log_odds = (
        digamma(np.where(on_pole | below_min, 1.0, gamma), MIN_GAMMA) + log_weights
    )
    log_odds[on_pole] = -np.inf
    log_odds -= log_odds.max(axis=1, keepdims=True)
    # Clamp to avoid underflow, which makes exp ten times slower. Odds this small are negligible in every sum.
    odds = np.exp(np.maximum(log_odds, -600.0))
    if below_min.any():
        odds[below_min] = np.nan
    return odds / odds.sum(axis=1, keepdims=True)
