"""Test graph-based approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpora import create_df, with_conflicting_columns
from topicloom.llm.neighbours import build_index, recall, search_exact, search_index
from topicloom.llm.small_world import build_layers

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def sample_vectors(kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 48))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (3000, 1)) * 1e30
    if kind == "clusters":
        vectors = (
            0.05 * vectors + rng.normal(size=(25, 48))[rng.integers(25, size=3000)]
        )
    if kind == "a third equal":
        vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize(
    "kind", ["plain", "uneven lengths", "clusters", "a third equal"]
)
def test_search_recall_scores_and_ranking(spark, kind):
    vectors = sample_vectors(kind)
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors))
    index = build_index(vectors_df, shard_rows=1600)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    approx_df = search_index(index, queries_df, block_rows=100).cache()
    exact_df = search_exact(index, queries_df).cache()
    assert recall(approx_df, exact_df) >= 0.95

    approx_rows, exact_rows = (
        np.array(sorted(df.collect())).reshape(150, 20, 4)
        for df in (approx_df, exact_df)
    )
    for query_id, approx_top_k, exact_top_k in zip(
        range(0, 3000, 20), approx_rows, exact_rows
    ):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert (
            exact_top_k[:, 2].tolist()
            == np.argsort(-scores, kind="stable")[:20].tolist()
        )
        assert approx_top_k[:, 1].tolist() == list(range(1, 21))
        assert (
            approx_top_k[:, 3].tolist()
            == scores[approx_top_k[:, 2].astype(int)].tolist()
            == sorted(approx_top_k[:, 3], reverse=True)
        )


def test_layers_are_nested_and_neighbours_are_distinct():
    layers = build_layers(sample_vectors("plain").astype(np.float32), 4, 20)
    assert [len(layer) for layer in layers] == [3000, 750, 187, 46, 11, 2]
    for layer in layers:
        for node, neighbours in enumerate(layer):
            neighbours = neighbours[neighbours >= 0].tolist()
            assert (
                neighbours
                and len({node, *neighbours}) == len(neighbours) + 1
                and max(neighbours) < len(layer)
            )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [2.0, -5.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0] * 3),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            VECTORS_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        )
    )
    results = sorted(
        map(
            tuple,
            search_index(build_index(vectors_df, shard_rows=3), vectors_df).collect(),
        )
    )
    assert results[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert [row[0] for row in results] == [
        query_id for query_id in (1, 2, 3, 4) for _ in range(3)
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert (
        search_index(build_index(empty_df), single_row_df).collect()
        == search_index(build_index(single_row_df), empty_df).collect()
        == []
    )
