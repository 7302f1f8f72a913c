"""Data skew tests: a heavily duplicated row must not create an oversized group. All rows are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpora import generate_words, create_df
from topicloom.llm import language, neighbours, packing, substrings
from topicloom.llm.frames import deduplicate_rows, sample_labelled_docs, map_groups
from topicloom.llm.queries import pack_documents

TEXTS_SCHEMA = "doc_id long, text string"
NUM_DUPLICATES = 10_000


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the size of every group passed to map_groups. Each group is processed in a single task."""
    sizes = []

    def map_groups_spy(df, key, *args):
        sizes.extend(size for _, size in df.groupBy(key).count().collect())
        return map_groups(df, key, *args)

    for module in (language, neighbours, packing, substrings):
        monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return sizes


def test_deduplicates_only_identical_rows_with_non_null_keys(spark):
    expected = [(None, "a"), (None, "a"), (1, None), (1, "a"), (1, "b"), (2, "a")]
    deduplicated_df = deduplicate_rows(
        create_df(spark, TEXTS_SCHEMA, [*expected, (1, None), (1, "b")]), "doc_id"
    )
    assert (
        list(map(tuple, deduplicated_df.orderBy("doc_id", "text").collect()))
        == expected
    )


def test_training_sample_is_deduplicated(spark):
    docs_df = create_df(spark, TEXTS_SCHEMA, [(1, "a")] * NUM_DUPLICATES + [(2, "b")])
    labels_df = create_df(spark, "doc_id long, label int", [(1, 1), (2, 0)])
    assert sorted(
        map(tuple, sample_labelled_docs(docs_df, labels_df, 5).collect())
    ) == [(1, "a", 1), (2, "b", 0)]


def test_language_training_examples_are_deduplicated(spark, group_sizes):
    rows = [(1, "one text", "en")] * 500 + [
        (2, "other text", "en"),
        (3, "un texto", "es"),
    ]
    language.fit_languages(create_df(spark, f"{TEXTS_SCHEMA}, lang string", rows))
    assert group_sizes == [3]


def test_matches_duplicate_rows_once_and_removes_spans_from_every_copy(
    spark, group_sizes
):
    passage = " ".join(generate_words(random.Random(1), 60))
    docs_df = create_df(
        spark, TEXTS_SCHEMA, [(1, passage)] + [(2, f"{passage} end")] * NUM_DUPLICATES
    )
    cleaned_df = substrings.remove_repeated_spans(docs_df, broadcast_words=0)
    assert dict(cleaned_df.groupBy("text").count().collect()) == {
        passage: 1,
        "end": NUM_DUPLICATES,
    }
    assert group_sizes == [2]


def test_duplicate_vectors_are_indexed_once(spark, group_sizes):
    vectors_df = create_df(
        spark,
        "vec_id long, embedding array<double>",
        [(1, [1.0, 0.0])] * NUM_DUPLICATES + [(2, [2.0, 1.0])],
    )
    result_df = neighbours.search_index(neighbours.build_index(vectors_df), vectors_df)
    assert sorted(map(tuple, result_df.collect())) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
    assert group_sizes == [2]


@pytest.mark.parametrize("doc_id", [1, None])
def test_packs_all_duplicate_rows_without_group_skew(spark, group_sizes, doc_id):
    pieces = pack_documents(
        create_df(
            spark, TEXTS_SCHEMA, [(doc_id, "a b c")] * NUM_DUPLICATES + [(2, "d e f")]
        )
    ).collect()
    assert (
        len({(piece.sequence_id, piece.offset) for piece in pieces})
        == len(pieces)
        == NUM_DUPLICATES + 1
    )
    assert all(piece.offset + piece.length <= 2048 for piece in pieces)
    assert max(group_sizes) < 2500
