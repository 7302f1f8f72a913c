"""Test the array helpers against pure Python reference implementations."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from topicloom.llm import ragged
from topicloom.llm.frames import slice_batches
from topicloom.llm.words import NOT_PUNCTUATION, Words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉ\x00.,1 \t\n\x0b\u00a0😀", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
def test_splits_on_ascii_whitespace(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.to_arrow().to_pylist() == [
        token.encode() for tokens in expected for token in tokens
    ]


@given(TEXTS_STRATEGY)
def test_splits_on_punctuation_and_lowercases_only_ascii(texts):
    words = Words(pa.array(texts, pa.string()), NOT_PUNCTUATION, lower=True)
    joined = " ".join(text or "" for text in texts).encode().lower()
    assert words.to_arrow().to_pylist() == re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", joined
    )


@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=20), min_size=3, max_size=30),
    st.integers(1, 3),
)
def test_ngram_hashes_match_iff_ngrams_are_equal(tokens, length):
    tokens = tokens + tokens[:3]
    ngrams = [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]
    hashes = (
        Words(pa.array([" ".join(tokens)]))
        .sequence_hashes(np.arange(len(ngrams)), length)
        .tolist()
    )
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    rows, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*ragged.merge_spans(rows, starts, starts + lengths)))
    covered = {
        (row, start + offset)
        for row, start, length in spans
        for offset in range(length)
    }
    assert [
        (row, position)
        for row, start, stop in merged
        for position in range(start, stop)
    ] == sorted(covered)
    assert not any((row, stop) in covered for row, _, stop in merged)


def test_slices_preserve_rows_and_exceed_size_limit_by_at_most_one_row():
    texts = ["x" * 900, None, "y" * 5000, *["z" * 300] * 20]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in slice_batches([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 1000 for chunk in chunks)
