"""Compare every deterministic query with its brute-force reference implementation."""

from __future__ import annotations

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests import expected
from tests.columns import QUERY_SCHEMAS
from tests.comparing import QUERIES, assert_same_rows

QUERIES_WITH_EXPECTED_RESULTS = [name for name in QUERIES if hasattr(expected, name)]
BROADCAST_QUERIES = [
    "dictionary_corpus",
    "keyword_cooccurrence",
    "extract_bid_features",
    "doc_topics",
    "update_model",
    "heldout_perplexity",
    "model_coverage",
    "predict_and_enrich",
    "infer_topics",
    "record_likelihood",
    "keyword_topics_in_context",
    "viewer_topics",
    "stream_hourly_topics",
    "stream_unseen_keywords",
]


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_RESULTS)
@pytest.mark.parametrize("tables", ["odd", "small", "empty"])
def test_result_matches_brute_force(result_of, request, tables, name):
    assert_same_rows(
        result_of(name, tables),
        getattr(expected, name)(request.getfixturevalue(tables)),
    )


@pytest.mark.parametrize("name", QUERY_SCHEMAS)
@pytest.mark.parametrize("tables", ["empty"])
def test_result_has_expected_schema(result_of, tables, name):
    schema = from_arrow_schema(
        result_of(name, tables).schema, prefer_timestamp_ntz=True
    )
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == QUERY_SCHEMAS[name]
    )


@pytest.mark.parametrize("name", BROADCAST_QUERIES)
def test_result_is_unchanged_when_broadcast_budget_is_exceeded(
    spark, odd, tiny_broadcast_budget, name
):
    assert_same_rows(QUERIES[name](spark, odd.folder), getattr(expected, name)(odd))
