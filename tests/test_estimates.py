"""Test queries with approximate results or possible ties against exact values."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.expected import count_values, group_by_key
from topicloom.operators import batches, cooccurrence
from topicloom.operators.clicks import ClickModel, evaluate_click_model
from topicloom.operators.sketches import (
    find_frequent_keywords,
    estimate_weight_percentiles,
)
from topicloom.plans.corpus import estimate_vocabulary, store_vocabulary_sketches
from topicloom.queries import keywords, models, topics
from topicloom.session import create_local_dataframe
from topicloom.sources.tables import Tables


@pytest.fixture(params=["odd", "small", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_daily_vocabulary_estimates(spark, data):
    assert sorted(
        collect_rows(keywords.approx_vocabulary_size(spark, data.folder))
    ) == [
        (
            day,
            count_values(records).total(),
            approx_count(len(count_values(records))),
            approx_count(
                len(count_values(record for record in data.log if record.day <= day))
            ),
        )
        for day, records in sorted(
            group_by_key(data.trainable, lambda record: record.day).items()
        )
    ]


def test_stored_sketches_support_date_ranges_and_overwrite_by_day(
    spark, small, tmp_path
):
    source = Tables(spark, small.folder).log
    days = sorted({record.day for record in small.log})
    store_vocabulary_sketches(source, str(tmp_path))
    stored = store_vocabulary_sketches(
        source.where(F.col("file_path").contains(str(days[0]))), str(tmp_path)
    )
    assert stored.count() == len(days)
    expected_size = len(
        count_values(record for record in small.log if record.day in days[1:3])
    )
    assert estimate_vocabulary(spark, str(tmp_path), days[1], days[2]) == approx_count(
        expected_size
    )


def assert_frequency_estimates(result, counts: Counter, min_support: float) -> None:
    rows, total = collect_rows(result), counts.total()
    assert {word for word, n in counts.items() if n > min_support * total} <= {
        word for word, _, _ in rows
    }
    for word, estimate, total_tokens in rows:
        assert (
            counts[word] >= min_support * total / 2
            and abs(estimate - counts[word]) <= min_support * total / 4
        )
        assert total_tokens == total


def test_frequent_keywords(spark, data):
    assert_frequency_estimates(
        keywords.approx_frequent_keywords(spark, data.folder),
        count_values(data.log),
        1 / 1000,
    )


def test_frequent_keywords_when_vocabulary_far_exceeds_sketch_capacity(spark):
    keyword_lists = (
        np.random.default_rng(0).zipf(1.1, (20_000, 10)).astype(str).tolist()
    )
    records = create_local_dataframe(
        spark, "keywords array<string>", keywords=keyword_lists
    ).repartition(6)
    assert_frequency_estimates(
        find_frequent_keywords(records, 1 / 100),
        Counter(word for row in keyword_lists for word in row),
        1 / 100,
    )


def test_topic_reach(spark, data):
    expected_rows = []
    for topic in range(20):
        flagged = [
            record for record in data.log if data.live.flags(record.terms)[topic]
        ]
        cumulative_viewers = set()
        for day, records in sorted(
            group_by_key(flagged, lambda record: record.day).items()
        ):
            viewers = {record.viewer_id for record in records} - {None}
            cumulative_viewers |= viewers
            expected_rows.append(
                (
                    topic,
                    day,
                    len(records),
                    approx_count(len(viewers)),
                    approx_count(len(cumulative_viewers)),
                )
            )
    assert (
        sorted(collect_rows(topics.approx_topic_reach(spark, data.folder)))
        == expected_rows
    )


def test_weight_percentiles(spark, data):
    mixtures = [
        data.live.mixture(record.terms)
        for record in data.log
        if data.live.known(record.terms)
    ]
    sorted_weights = np.sort(mixtures, axis=0)
    n = len(mixtures)
    rows = collect_rows(topics.approx_weight_quantiles(spark, data.folder))
    assert len(rows) == (80 if n else 0)
    for topic, percent, weight in rows:
        low, high = np.clip(
            [
                math.floor((percent / 100 - 0.002) * n),
                math.ceil((percent / 100 + 0.002) * n) + 1,
            ],
            1,
            n,
        )
        assert (
            sorted_weights[low - 1, topic] - 1e-9
            <= weight
            <= sorted_weights[high - 1, topic] + 1e-9
        )


def test_topic_alignment_is_optimal(spark, data):
    previous = data.models["previous"].weights
    live = data.live.weights
    terms = sorted(previous.keys() | live.keys())
    a, b = (
        np.array([weights.get(term, np.zeros(20)) for term in terms])
        for weights in (previous, live)
    )
    cosines = a.T @ b / np.outer(np.linalg.norm(a, axis=0), np.linalg.norm(b, axis=0))
    topic_ids, matched_ids, similarities = map(
        list, zip(*sorted(collect_rows(models.align_model_topics(spark, data.folder))))
    )
    assert topic_ids == sorted(matched_ids) == list(range(20))
    assert similarities == pytest.approx(cosines[topic_ids, matched_ids])
    # A matching is optimal if and only if no cyclic reassignment of topics increases the total similarity.
    gain = cosines[:, matched_ids] - cosines[topic_ids, matched_ids][:, None]
    for via in topic_ids:
        gain = np.maximum(gain, gain[:, [via]] + gain[[via]])
    assert gain.diagonal().max() <= 1e-9


def test_pair_counts_are_exact_when_stripes_span_tasks_and_batches(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "STRIPES_PER_TASK", 4)
    monkeypatch.setattr(batches, "NUMBERS_PER_SLICE", 300)
    rng = random.Random(0)
    keyword_lists = [
        ["hot", *(f"w{rng.randrange(40)}" for _ in range(rng.randrange(12)))]
        for _ in range(150)
    ]
    records = create_local_dataframe(
        spark,
        "record_id long, keywords array<string>",
        record_id=range(150),
        keywords=keyword_lists,
    )
    pair_counts = Counter(
        pair for words in keyword_lists for pair in combinations(sorted(set(words)), 2)
    )
    pairs = cooccurrence.find_frequent_pairs(records, min_records=5).drop("lift")
    assert_same_rows(pairs, [(*pair, n) for pair, n in pair_counts.items() if n >= 5])


def test_stripes_are_counted_once_when_broadcast_budget_is_exceeded(
    spark, odd, tiny_broadcast_budget
):
    assert (
        get_query_plan(keywords.keyword_cooccurrence(spark, odd.folder)).count(
            "MapInArrow"
        )
        == 1
    )


def test_percentile_rank_error_stays_bounded_when_merging_many_sketches(spark):
    mixtures = spark.range(0, 400_000, 1, 40).selectExpr(
        "array(id / 400000D) AS topic_weights"
    )
    estimates = estimate_weight_percentiles(mixtures, (10, 50, 99))
    assert get_query_plan(estimates).count("Exchange") == 2
    assert sorted(collect_rows(estimates)) == [
        (0, pct, pytest.approx(pct / 100, abs=0.001)) for pct in (10, 50, 99)
    ]


def test_auc_is_exact_for_low_click_probabilities(spark):
    rng = random.Random(0)
    flag_vectors = [[rng.randrange(2) for _ in range(3)] for _ in range(400)]
    clicked = [rng.random() < 0.1 + 0.5 * flags[2] for flags in flag_vectors]
    days = [1, 2] * 200
    schema = "day int, flags array<int>, clicked boolean"
    examples = create_local_dataframe(
        spark, schema, day=days, flags=flag_vectors, clicked=clicked
    )
    model = ClickModel(math.log(1e-4), (0.001, 0.002, 0.004), 1e-4)
    for day, auc in collect_rows(
        evaluate_click_model(examples, model, "day").select("day", "auc")
    ):
        ranks = np.array(flag_vectors) @ [1, 2, 4]
        positives, negatives = (
            ranks[(np.array(days) == day) & (np.array(clicked) == label)]
            for label in (True, False)
        )
        assert auc == pytest.approx(
            (1 + np.sign(positives[:, None] - negatives)).mean() / 2
        )
