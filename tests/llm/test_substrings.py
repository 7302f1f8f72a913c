"""Test substring deduplication against brute-force sliding-window matching on synthetic texts."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_words,
    create_df,
    with_conflicting_columns,
)
from topicloom.llm import substrings
from topicloom.llm.substrings import remove_repeated_spans
from topicloom.llm.suffix_automaton import SuffixAutomaton


def assert_matches_brute_force(result_df, texts, window):
    first_doc_id_by_window = {}
    rows = collect_by_id(result_df)
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_id_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        row = rows[doc_id]
        assert [
            position for span in row.removed_spans for position in range(*span)
        ] == sorted(removed_positions)
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert (row.text or "").encode().split() == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert removed_positions or row.text == text


@given(
    st.lists(st.text("ab", max_size=12), max_size=4),
    st.text("abc", max_size=12),
    st.integers(0, 4),
)
def test_matching_statistics_use_only_earlier_documents(references, text, doc_id):
    earlier_docs = ["", *references[:doc_id]]
    expected = [
        max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in doc for doc in earlier_docs)
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        SuffixAutomaton.build(enumerate(references)).matching_statistics(text, doc_id)
        == expected
    )


@pytest.mark.parametrize("broadcast_words", [0, 400, 250_000])
def test_removes_duplicate_passages_regardless_of_broadcast_limit(
    spark, broadcast_words
):
    rng = random.Random(1)
    frequent_passage = generate_words(rng, 70)
    short_passage = generate_words(rng, 40)
    long_doc = generate_words(rng, 30_000)
    texts = [
        long_doc,
        ["echo"] * 200,
        ["echo"] * 50,
        ["echo"] * 49,
        long_doc[100:149],
        long_doc[500:550],
        apply_random_edits(rng, long_doc, 200),
    ]
    for _ in range(120):
        source_words = rng.choice(texts[7:] or [frequent_passage])
        shared_passage = rng.choice(
            [
                frequent_passage,
                short_passage,
                source_words[rng.randrange(len(source_words)) :][:150],
                apply_random_edits(rng, source_words[:200], 2),
            ]
        )
        texts.append(
            generate_words(rng, rng.randrange(30))
            + shared_passage
            + generate_words(rng, rng.randrange(30))
        )
    texts = [
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts).repartition(3)
    result_df = remove_repeated_spans(
        docs_df, shard_words=5000, broadcast_words=broadcast_words
    )
    assert_matches_brute_force(result_df, texts, 50)


@pytest.mark.parametrize("window", [1, 9])
def test_finds_duplicate_windows_absent_from_first_document_with_same_anchor(
    spark, window
):
    rng = random.Random(2)
    texts = [
        " ".join(generate_words(rng, rng.randrange(60), vocabulary=3))
        for _ in range(150)
    ]
    result_df = remove_repeated_spans(
        documents(spark, texts), window, shard_words=100, broadcast_words=50
    )
    assert_matches_brute_force(result_df, texts, window)


def test_reference_passages_from_long_repetitive_document_fit_in_shard(
    spark, monkeypatch
):
    original_passages = substrings._passages
    passage_dfs = []
    monkeypatch.setattr(
        substrings,
        "_passages",
        lambda *dfs: passage_dfs.append(original_passages(*dfs)) or passage_dfs[-1],
    )
    texts = [" ".join(generate_words(random.Random(3), 70) * 1000)] * 2
    assert_matches_brute_force(
        remove_repeated_spans(documents(spark, texts), shard_words=4000), texts, 50
    )
    assert (
        passage_dfs[0]
        .where("is_reference")
        .selectExpr("max(size(split(string(text), ' ')))")
        .first()[0]
        < 4000
    )


@pytest.mark.parametrize(("spans_per_cut", "n_splits"), [(1000, 1), (30, 4)])
def test_text_split_count_depends_on_span_count_not_shard_count(
    spark, monkeypatch, spans_per_cut, n_splits
):
    original_map_slices = substrings.map_slices
    input_dfs = []
    monkeypatch.setattr(
        substrings,
        "map_slices",
        lambda df, *args: input_dfs.append(df) or original_map_slices(df, *args),
    )
    monkeypatch.setattr(substrings, "_SPANS_PER_CUT", spans_per_cut, raising=False)
    source_words = generate_words(random.Random(4), 200)
    excerpts = {n: " ".join(source_words[n : n + 50]) for n in range(1, 101)}
    docs_df = documents(spark, [" ".join(source_words), *excerpts.values()]).selectExpr(
        "*", "0L AS base"
    )
    span_cols = (
        "doc_id",
        "base",
        "start",
        "stop",
        "source_id",
        "source_base",
        "source_start",
        "source_stop",
    )
    schema = ", ".join(["shard int", *(f"{name} long" for name in span_cols)])
    candidates_df = create_df(
        spark, schema, [(1000 * n, n, 0, 0, 50, 0, 0, n, n + 50) for n in excerpts]
    )
    expected = [
        (1000 * n, *passage_key, excerpt.encode())
        for n, excerpt in excerpts.items()
        for passage_key in ((False, n, 0), (True, 0, n))
    ]
    assert (
        sorted(map(tuple, substrings._passages(docs_df, candidates_df).collect()))
        == expected
    )
    assert input_dfs[0].where("doc_id = 0").count() == n_splits


def test_handles_edge_case_ids_and_preserves_extra_columns(spark):
    rows = [
        (None, "a b c d"),
        (-5, "a b c x"),
        (7, "q\na b c\tr  s"),
        (7, "q\na b c\tr  s"),
        (8, "z z z z z"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows)
    )
    result = remove_repeated_spans(docs_df, 3).orderBy("doc_id").collect()
    assert [row.text for row in result] == [
        "a b c d",
        "a b c x",
        "q\nr  s",
        "q\nr  s",
        "z z z z z",
    ]
    assert [row.n_words for row in result] == [4, 4, 6, 6, 5]
    assert all(row.spans == row.base == row["a.b"] == "extra" for row in result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
