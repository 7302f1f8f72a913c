"""Test the Jaccard similarity join against brute-force pairwise comparison on synthetic texts."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_words,
    create_df,
    with_conflicting_columns,
)
from topicloom.llm import jaccard
from topicloom.llm.components import component_roots
from topicloom.llm.jaccard import (
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from topicloom.llm.segment_index import JaccardSimilarity


def shingle_set(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def find_all_similar_pairs(texts, threshold=0.75, shingle_size=5):
    shingles = [shingle_set(text, shingle_size) for text in texts]
    return {
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if shingles[i]
        and len(shingles[i] & shingles[j])
        >= Fraction(str(threshold)) * len(shingles[i] | shingles[j])
    }


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def families(seed, vocab_size=5000):
    """Generate chains of edited copies with lengths near band boundaries and similarities near the threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 6, 8, 12, 19, 20, 36, 67, 69, 130, 260, 1030):
        variants = [generate_words(rng, length, vocab_size)]
        for _ in range(14):
            parent = rng.choice(variants)
            truncated = parent[: len(parent) - rng.randrange(1 + len(parent) // 3)]
            variants.append(
                rng.choice(
                    [
                        truncated,
                        apply_random_edits(
                            rng, parent, rng.randint(1, 1 + length // 14), vocab_size
                        ),
                    ]
                )
            )
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold, length, vocabulary",
    [(0.75, 5, 5000), (0.75, 1, 150), (0.4, 2, 20), (1, 1, 4)],
)
def test_segment_index_finds_all_similar_pairs(spark, threshold, length, vocabulary):
    texts = list(dict.fromkeys(families(1, vocabulary)))
    pairs = find_similar_pairs(
        documents(spark, texts), JaccardSimilarity(threshold, length)
    ).collect()
    assert sorted((row.doc_id, row.other_id) for row in pairs) == sorted(
        find_all_similar_pairs(texts, threshold, length)
    )


@pytest.mark.parametrize("pivots", [True, False])
def test_duplicate_groups_match_connected_components(spark, monkeypatch, pivots):
    if not pivots:
        monkeypatch.setattr(
            jaccard,
            "pivot_pairs",
            lambda *_: create_df(spark, "doc_id long, other_id long", []),
        )
    exactly_at_threshold = ["a b c d e f g", "A B C D E F G H"]
    long_doc = generate_words(random.Random(0), 30_000)
    texts = [
        *families(2),
        *exactly_at_threshold,
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        "\n".join(long_doc[9:]),
    ]
    rows = collect_by_id(find_duplicate_groups(documents(spark, texts).repartition(3)))
    assert {
        doc_id: row.component_id for doc_id, row in rows.items()
    } == find_component_roots(rows, find_all_similar_pairs(texts))
    assert [rows[doc_id].n_shingles for doc_id in range(len(texts))] == [
        len(shingle_set(text, 5)) for text in texts
    ]


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_verify = jaccard._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    base_words = generate_words(rng, 135)
    texts = [
        *(" ".join(apply_random_edits(rng, base_words, 3)) for _ in range(1500)),
        " ".join(base_words + generate_words(rng, 90)),
        " ".join(base_words),
    ]
    group_counts_df = (
        find_duplicate_groups(documents(spark, texts)).groupBy("component_id").count()
    )
    assert dict(group_counts_df.collect()) == {0: 1501, 1500: 1}
    assert sum(pair_counts) < 20 * len(texts)


def test_handles_edge_case_ids_and_preserves_extra_columns(spark):
    rows = [(None, "a b"), (-1, "a b"), (-1, "a b"), (3, "A\tb"), (4, None), (5, None)]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        -1,
        -1,
        4,
        5,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    roots = component_roots(create_df(spark, "one long, other long", edges)).collect()
    assert sorted(map(tuple, roots)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
