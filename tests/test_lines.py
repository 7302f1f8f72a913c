"""Tests for log parsing, keyword hashing and topic flags. All log lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import STX
from tests.comparing import get_query_plan, collect_rows
from tests.samples import line
from topicloom.functions.hashing import hash_bucket
from topicloom.functions.lines import (
    LineFormat,
    extract_folder_date,
    require_folder_date,
)
from topicloom.functions.topics import format_flags, topic_flags
from topicloom.operators.records import get_malformed_lines, parse_records
from topicloom.queries import logs
from topicloom.session import create_local_dataframe


def create_lines_df(spark, lines):
    return create_local_dataframe(
        spark, "record_id long, line string", record_id=range(len(lines)), line=lines
    )


@pytest.mark.parametrize(
    ("text", "tokens", "raw"),
    [
        (line("a,b,a"), ["a", "b", "a"], ["a", "b", "a"]),
        (line(" a, b "), ["a", " b"], [" a", " b "]),
        (line("a,,b,"), ["a", "", "b"], ["a", "", "b"]),
        (line(",a"), ["", "a"], ["", "a"]),
        (line(""), [""], [""]),
        (line(",,"), [], []),
        (line(" ,"), [], [" "]),
        (line("电影，音乐"), ["电影，音乐"], ["电影，音乐"]),
        (line("a,", "\t"), ["a"], ["a", "\t"]),
        (line("", "\t"), [""], ["\t"]),
        (line("a", STX * 3), ["a"], ["a"]),
    ],
)
def test_parse_records_extracts_keywords(spark, text, tokens, raw):
    assert collect_rows(
        parse_records(create_lines_df(spark, [text])).select("keywords", "raw_keywords")
    ) == [(tokens, raw)]


def test_malformed_lines_are_rejected_with_reason(spark):
    lines_df = create_lines_df(
        spark,
        [
            None,
            "",
            " \t",
            STX * 25,
            "x" + STX + "y",
            line("", ""),
            line("", STX * 2),
            line("a"),
        ],
    )
    reasons = dict(
        collect_rows(get_malformed_lines(lines_df).select("record_id", "reason"))
    )
    assert reasons == {
        0: "null",
        1: "blank",
        2: "blank",
        3: "blank",
        4: "short",
        5: "short",
        6: "short",
    }
    assert collect_rows(parse_records(lines_df).select("record_id")) == [(7,)]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from([*",,, ab\t\x00\x1f\x7f\x85  电\U0001f600", STX]),
            max_size=8,
        ),
        min_size=50,
    )
)
def test_parsing_matches_brute_force(spark, suffixes):
    lines = [line(suffix, "") for suffix in suffixes]
    keyword_fields = {
        record_id: brute_force.keyword_field(text)
        for record_id, text in enumerate(lines)
    }
    assert sorted(
        collect_rows(
            parse_records(create_lines_df(spark, lines)).select(
                "record_id", "keywords", "raw_keywords"
            )
        )
    ) == [
        (
            record_id,
            brute_force.split_keywords(field.strip(brute_force.TRIM_CHARS)),
            brute_force.split_keywords(field),
        )
        for record_id, field in keyword_fields.items()
        if field is not None
    ]


def test_parsing_supports_custom_separators_and_keyword_position(spark):
    records_df = parse_records(
        create_lines_df(spark, ["1|a.b,c..|z", "2||"]), LineFormat("|", 1, ".")
    )
    assert collect_rows(records_df.select("keywords")) == [(["a", "b,c"],)]


@pytest.mark.parametrize(
    "arguments",
    [{"field_separator": "||"}, {"keyword_separator": ""}, {"keyword_position": -1}],
)
def test_line_format_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        LineFormat(**arguments)


def test_hash_bucket_matches_known_values(spark):
    known_buckets = {
        "news": 232147,
        "sports": 771967,
        "polygenelubricants": 0,
        "": 0,
        "Aa": 2112,
        "BB": 2112,
        "电影": 954588,
        "\U0001f600": 724323,
    }
    words_df = create_local_dataframe(spark, "word string", word=list(known_buckets))
    assert (
        dict(collect_rows(words_df.select("word", hash_bucket(F.col("word")))))
        == known_buckets
    )
    for num_buckets in (1000, 1_000_003):
        expected_buckets = {
            word: brute_force.bucket(word, num_buckets) for word in known_buckets
        }
        assert (
            dict(
                collect_rows(
                    words_df.select("word", hash_bucket(F.col("word"), num_buckets))
                )
            )
            == expected_buckets
        )


def test_topic_flags_are_set_at_or_above_uniform_weight(spark):
    cases = [
        ([0.7, 0.1, 0.1, 0.1], "1,0,0,0"),
        ([0.4, 0.3, 0.2, 0.1], "1,1,0,0"),
        ([0.25] * 4, "1,1,1,1"),
        ([float("nan")] * 4, "1,1,1,1"),
        ([1.5, -0.5, 0.0, 0.0], "1,0,0,0"),
    ]
    weights_df = create_local_dataframe(
        spark, "weights array<double>", weights=[row for row, _ in cases]
    )
    assert collect_rows(weights_df.select(format_flags(topic_flags("weights", 4)))) == [
        (flags,) for _, flags in cases
    ]


def test_folder_date_is_last_date_in_directory_path(spark):
    expected_dates = {
        "bids/2024-02-26/00/log-00001": date(2024, 2, 26),
        "hdfs://host/copy-2030-01-01/bid2016-12-25/07/part-2020-01-01": date(
            2016, 12, 25
        ),
        "bids/2024-13-45/00/log": None,
        "log-2024-02-26": None,
    }
    paths_df = create_local_dataframe(spark, "path string", path=list(expected_dates))
    assert (
        dict(collect_rows(paths_df.select("path", extract_folder_date(F.col("path")))))
        == expected_dates
    )
    with pytest.raises(SparkRuntimeException, match="no date in the folders"):
        paths_df.select(require_folder_date(F.col("path"))).collect()


@pytest.mark.parametrize("query", [logs.extract_field, logs.tokenize_keywords])
def test_parsing_does_not_shuffle(spark, odd, query):
    assert "Exchange" not in get_query_plan(query(spark, odd.folder))
