"""The NumPy helpers that run inside tasks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.samples import LONG_FIELD
from topicloom.functions.bags import BagOfWordsBatch
from topicloom.functions.inference import converged_gammas, digamma, two_pass_gammas

EULER_GAMMA = 0.5772156649015329


def make_bags(documents: list[list[int]]) -> BagOfWordsBatch:
    record = np.repeat(np.arange(len(documents)), [len(terms) for terms in documents])
    return BagOfWordsBatch.of_tokens(
        len(documents), record, np.array(sum(documents, []), np.int64)
    )


def compute_two_pass_gammas(documents, model):
    bags = make_bags(documents)
    weights = [model.weights.get(term, np.zeros(model.k)) for term in bags.vocabulary]
    return two_pass_gammas(bags, np.reshape(weights, (-1, model.k)))


@pytest.fixture
def tiny_model():
    weights = {
        0: np.array([3.0, 1.0]),
        1: np.array([1.0, 3.0]),
        2: np.array([2.0, 2.0]),
    }
    return brute_force.Model(2, 2.0, 2.0, weights, width=4)


def test_digamma_at_known_points():
    half = -EULER_GAMMA - 2 * math.log(2)
    x = np.array([1.0, 0.5, -0.5, 7.0, -5.5, 1e12])
    wanted = [
        -EULER_GAMMA,
        half,
        half + 2,
        49 / 20 - EULER_GAMMA,
        half + sum(2 / odd for odd in range(1, 12, 2)),
        math.log(1e12),
    ]
    np.testing.assert_allclose(digamma(x, at_least=-6), wanted, rtol=0, atol=1e-12)


def test_two_pass_rule_by_hand(tiny_model):
    scores = compute_two_pass_gammas([[], [0] * 4, [1] * 4, [3] * 4], tiny_model)
    np.testing.assert_allclose(
        scores, [[0.5, 0.5], [1.5, -0.5], [-0.5, 1.5], [0.5, 0.5]], atol=1e-9
    )


def test_two_pass_rule_at_a_pole_and_below_the_lowest_pole(tiny_model):
    # After the first visit the scores are (1, 0), (7, -6) and (7.25, -6.25).
    scores = compute_two_pass_gammas([[0] * 2, [0] * 26, [0] * 27], tiny_model)
    np.testing.assert_allclose(
        scores, [[1.5, -0.5], [13.5, -12.5], [np.nan, np.nan]], atol=1e-9
    )


def test_two_pass_scores_are_repeatable_even_where_the_rule_is_chaotic(odd):
    terms = [brute_force.bucket(word) for word in LONG_FIELD.split(",")]
    alone = compute_two_pass_gammas([terms], odd.live)[0]
    among_others = compute_two_pass_gammas(
        [*(record.terms for record in odd.feed), terms[::-1]], odd.live
    )[-1]
    assert alone.tolist() == among_others.tolist()
    assert alone.sum() == pytest.approx(1)


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), min_size=1, max_size=8),
    st.sampled_from([1.1, 3.5, 17.0]),
)
def test_converged_gammas_equal_brute_force_whatever_else_is_in_the_batch(
    documents, alpha
):
    weights = dict(enumerate(np.random.default_rng(0).gamma(0.3, 100, (30, 5))))
    model = brute_force.Model(5, alpha, 1.1, weights, width=64)
    bags = make_bags(documents)
    probabilities = np.reshape([model.p(term) for term in bags.vocabulary], (-1, 5))
    wanted = [model.gamma(terms) for terms in documents]
    np.testing.assert_allclose(
        converged_gammas(bags, probabilities, alpha), wanted, rtol=1e-8
    )
