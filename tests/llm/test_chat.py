"""Round-trip tests for chat formatting, using synthetic conversations."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    with_conflicting_columns,
)
from topicloom.llm.chat import ChatTemplate, format_conversations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def extract_loss_texts(row, template):
    return [
        template.unescape(row.formatted.encode()[start:stop].decode())
        for start, stop in row.loss_spans
    ]


def test_formatted_text_and_loss_mask(spark):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "né ### x"), (1, 0, "user", "hi")]
    )
    row = format_conversations(turns_df).first()
    assert row.formatted == "### user:\nhi</turn>\n### assistant:\nné \\1 x</turn>\n"
    assert extract_loss_texts(row, ChatTemplate()) == ["né ### x"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "\n", "<|end|>")]
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        "#",
        "##",
        "### ",
        "\\",
        "0",
        "1",
        "3",
        ":",
        "\n",
        "</turn",
        ">",
        "<|",
        "end|>",
        "<|start|>",
        "é😀",
        " ",
    ]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    lengths = [rng.randint(1, 5) for _ in range(1000)]
    conversations = [
        [
            (rng.choice(["assistant", generate_random_text()]), generate_random_text())
            for _ in range(length)
        ]
        for length in lengths
    ]
    conversations.append([("assistant", text) for text in EDGE_CASE_TEXTS])
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted = collect_by_id(
        format_conversations(
            with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows)), template
        ),
        "conv_id",
    )
    for conv_id, turns in enumerate(conversations):
        row = formatted[conv_id]
        assert template.parse(row.formatted) == [
            (role, text or "") for role, text in turns
        ]
        assert extract_loss_texts(row, template) == [
            text or "" for role, text in turns if role == "assistant"
        ]
        assert row.n_turns == len(turns)
        assert (
            row.formatted.count(template.opening)
            == row.formatted.count(template.closing)
            == len(turns)
        )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    parts = format_conversations(
        create_df(spark, TURNS_SCHEMA, [*rows, (None, 0, "user", "q")])
    ).collect()
    assert {
        (row.conv_id, row.part): ChatTemplate().parse(row.formatted) for row in parts
    } == {
        (1, 0): [("user", "a"), ("user", "a"), ("user", "b"), ("", "")],
        (1, None): [("user", "z")],
        (None, 0): [("user", "q")],
    }


def test_splits_long_conversation_into_parts(spark):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, turn, "user", str(turn)) for turn in range(2500)]
    )
    parts = format_conversations(turns_df).orderBy("part").collect()
    assert [row.n_turns for row in parts] == [1024, 1024, 452]
    assert ChatTemplate().parse("".join(row.formatted for row in parts)) == [
        ("user", str(turn)) for turn in range(2500)
    ]


@pytest.mark.parametrize(("conv_id", "turn"), [(1, 0), (1, None), (None, 0)])
def test_splits_rows_with_skewed_turn_number_into_pieces(spark, conv_id, turn):
    texts = [str(i % 2000) for i in range(2500)]
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(conv_id, turn, "user", text) for text in texts]
    )
    pieces = format_conversations(turns_df).orderBy("piece").collect()
    assert [(row.n_turns, row.whole) for row in pieces] == [
        (1024, False),
        (1024, False),
        (452, False),
    ]
    assert ChatTemplate().parse("".join(row.formatted for row in pieces)) == [
        ("user", text) for text in sorted(texts)
    ]


def test_whole_flag_is_set_only_for_unsplit_conversations(spark):
    turns_by_conv_id = {
        1: [0, 1],
        2: [0, 1, 2],
        3: [0, None],
        4: [0, 1, 1],
        5: [-5, 0],
        6: [7],
        None: [0, 9],
    }
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, turn, "user", "x")
            for conv_id in turns_by_conv_id
            for turn in turns_by_conv_id[conv_id]
        ],
    )
    rows = format_conversations(turns_df, turns_per_part=2).collect()
    assert [row.conv_id for row in rows if row.whole] == [1]
    assert all(row.n_turns for row in rows)
    for conv_id, turn_numbers in turns_by_conv_id.items():
        assert sum(row.n_turns for row in rows if row.conv_id == conv_id) == len(
            turn_numbers
        )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, TURNS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "markers", [{"opening": " "}, {"closing": "</h1>"}, {"closing": "=="}]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
