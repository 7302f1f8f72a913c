"""Test benchmark decontamination against brute-force matching on synthetic texts."""

from __future__ import annotations

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    create_df,
    with_conflicting_columns,
)
from topicloom.llm.decontamination import drop_contaminated, find_contamination
from topicloom.llm.suffix_array import SuffixArray

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_all_matches(words, items, window):
    """Return (length, start, item_id, item_start) for each match that covers a full window or an entire item."""
    return [
        (length, start, item_id, item_start)
        for item_id, item_words in items
        for item_start in range(len(item_words))
        for start in range(len(words))
        if (length := len(commonprefix([words[start:], item_words[item_start:]])))
        >= min(window, len(item_words))
    ]


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted_up_to_zero_sentinel(tokens):
    tokens = [*tokens, 0]
    order = SuffixArray(np.array(tokens)).order.tolist()
    suffixes = [tokens[start : tokens.index(0, start)] for start in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(tokens)))


@pytest.mark.parametrize("vocabulary, block_bytes", [(2, 10**6), (3, 300), (50, 10**6)])
def test_contamination_matches_brute_force(spark, vocabulary, block_bytes):
    rng = random.Random(vocabulary)
    benchmark_passages = [
        generate_words(rng, length, vocabulary) for length in (7, 9, 10, 11, 25, 40, 40)
    ] + [["echo"] * 14]
    items = [(3 * i, " ".join(words)) for i, words in enumerate(benchmark_passages)]
    items += [
        items[4],
        (100, items[5][1]),
        (None, "no id"),
        (101, None),
        (102, "..."),
        (103, "naïve\u00a0日本語"),
    ]
    texts = [*EDGE_CASE_TEXTS, "echo " * 40, "NO, ID!"]
    for _ in range(60):
        excerpt = rng.choice(benchmark_passages)[rng.choice([0, 0, 1, 5]) :][
            : rng.randint(8, 45)
        ]
        words = (
            generate_words(rng, 15, vocabulary)
            + excerpt
            + generate_words(rng, 5, vocabulary)
        )
        texts.append(rng.choice([" ", ", ", "_"]).join(words).upper())
    rows = collect_by_id(
        find_contamination(
            documents(spark, texts),
            create_df(spark, BENCHMARK_SCHEMA, items),
            block_bytes=block_bytes,
        )
    )

    tokenized_items = [
        (None if item_id is None else str(item_id), split_words(text))
        for item_id, text in items
    ]
    for doc_id, text in enumerate(texts):
        row, matches = rows[doc_id], find_all_matches(
            split_words(text), tokenized_items, 10
        )
        hit_positions = {
            start + offset
            for length, start, _, _ in matches
            for offset in range(length)
        }
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(split_words(text)),
            len(hit_positions),
            bool(hit_positions),
        )
        assert {
            position for span in row.hit_spans for position in range(*span)
        } == hit_positions
        assert row.item_ids == sorted(
            {item_id for _, _, item_id, _ in matches} - {None}
        )
        if matches:
            assert tuple(row.longest_match) in matches
            assert row.longest_match.length == max(match[0] for match in matches)
        else:
            assert row.longest_match is None


@pytest.mark.parametrize("block_bytes", [5, 10**6])
def test_drops_only_contaminated_rows_and_preserves_columns(spark, block_bytes):
    rows = [
        (None, "red fox"),
        (None, "red"),
        (1, "fox"),
        (1, "fox"),
        (2, "pad " * 300_000 + "blue jay"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows)
    )
    decontaminated_df = drop_contaminated(
        docs_df,
        create_df(spark, BENCHMARK_SCHEMA, [(1, "Red fox."), (2, "blue jay")]),
        block_bytes=block_bytes,
    )
    assert decontaminated_df.columns == docs_df.columns
    assert [
        (row.text, row.n_words) for row in decontaminated_df.orderBy("doc_id").collect()
    ] == [(text, "extra") for text in ("red", "fox", "fox", None)]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            documents(spark, ["a"]), create_df(spark, BENCHMARK_SCHEMA, [])
        )
        .first()
        .contaminated
    )
