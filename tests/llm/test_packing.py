"""Round-trip tests for tokenization, splitting and sequence packing, using synthetic texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    create_df,
    with_conflicting_columns,
)
from topicloom.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_into_pieces,
    fill_bins,
    pack_pieces,
)
from topicloom.llm.queries import CLOSING_MARKS
from topicloom.llm.tokens import ID_TYPE, tokenize, resolve_tokenizer_path

EXAMPLES_SCHEMA = "doc_id long, ids binary, prompt long"


def unpack_token_ids(packed):
    return np.frombuffer(packed, ID_TYPE).tolist()


def make_example(doc_id, length, prompt_length=None):
    return doc_id, np.arange(1, length + 1, dtype=ID_TYPE).tobytes(), prompt_length


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    edge_case_text = "It's e\u0301 \u0301a ΟΔΟΣ ΟΔΟΣ. a\u2003b\x85c\x1cd 12,5 <|endoftext|> x<|startoftext|>y"
    rng = random.Random(0)
    fragments = [*"asSd'.,!<=|> \n1é\u0338\u0301", "'ll", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        edge_case_text,
        *random_texts,
        " ".join(generate_words(rng, 20_000)),
    ]
    path = resolve_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    docs_df = with_conflicting_columns(documents(spark, texts))
    rows = collect_by_id(
        tokenize(docs_df, path, 1, by_word=by_word, closing_marks=CLOSING_MARKS)
    )
    for doc_id, text in enumerate(texts):
        assert unpack_token_ids(rows[doc_id].ids) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def test_sequences_respect_limits_and_examples_round_trip(spark):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=96, segments=5, loss_tokens=40)
    lengths = [1, 2, 9, 30, 96, 250]
    prompt_lengths = [None, 0, 20, 400]
    examples = [
        make_example(doc_id, rng.choice(lengths), rng.choice(prompt_lengths))
        for doc_id in range(300)
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            create_df(spark, EXAMPLES_SCHEMA, examples), limits, "prompt"
        ),
        limits,
        group_pieces=200,
    )
    pieces = defaultdict(dict)
    loss_token_counts = defaultdict(int)
    for sequence in assemble_sequences(packed_df, limits).collect():
        ids, n_tokens = unpack_token_ids(sequence.ids), 0
        for segment in sequence.segments:
            assert segment.offset == n_tokens
            n_tokens += segment.length
            pieces[segment.doc_id][segment.start] = ids[segment.offset : n_tokens]
            loss_token_counts[segment.doc_id] += segment.loss_tokens
        assert n_tokens == sequence.n_tokens <= 96 and len(sequence.segments) <= 5
        assert sum(segment.loss_tokens for segment in sequence.segments) <= 40
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [0] * (96 - n_tokens)
        )
    for doc_id, ids, prompt_length in examples:
        assert [
            token for _, piece in sorted(pieces[doc_id].items()) for token in piece
        ] == unpack_token_ids(ids)
        assert loss_token_counts[doc_id] == max(
            len(unpack_token_ids(ids)) - (prompt_length or 0), 0
        )
        assert (
            len(pieces[doc_id]) == 1
            or len(unpack_token_ids(ids)) > 96
            or loss_token_counts[doc_id] > 40
        )


def test_bin_packing_pairs_items_with_complementary_demands():
    demands = np.array([[7, 2]] * 10 + [[3, 8]] * 10 + [[3, 1]] * 3).T
    order, bins = fill_bins(demands, np.array([10, 10]))
    assert sorted(order) == list(range(23)) and bins.max() + 1 == 11


def test_rejects_piece_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="exceeds"):
        fill_bins(np.array([[11]]), np.array([10]))


def test_packing_has_low_padding_and_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    examples_df = create_df(
        spark,
        EXAMPLES_SCHEMA,
        [
            make_example(doc_id, int(rng.lognormvariate(6, 1)) + 1)
            for doc_id in range(1500)
        ],
    )
    single_partition_rows, multi_partition_rows = (
        sorted(
            pack_pieces(
                split_into_pieces(examples_df.repartition(n)).drop("ids")
            ).collect()
        )
        for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        sum(row.length for row in single_partition_rows)
        / (2048 * len({row.sequence_id for row in single_partition_rows}))
        > 0.99
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    examples_df = create_df(
        spark,
        EXAMPLES_SCHEMA,
        [
            make_example(None, 3),
            make_example(1, 2),
            make_example(1, 2),
            (2, None, None),
            (3, b"", 1),
        ],
    )
    packed_df = pack_pieces(
        with_conflicting_columns(split_into_pieces(examples_df)).withColumn(
            "offset", F.lit("old")
        )
    )
    assert [(row.doc_id, row.offset, row.group) for row in packed_df.collect()] == [
        (None, 0, "extra"),
        (1, 3, "extra"),
        (1, 5, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(create_df(spark, EXAMPLES_SCHEMA, [])))
        ).collect()
        == []
    )
