"""Tests for randomly initialized training. With no fixed expected output, they check invariants, quality and reproducibility."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force, samples
from tests.brute_force import TRIM_CHARS, STX, flags, join_with_commas
from tests.comparing import assert_same_rows, collect_rows
from tests.expected import count_values, group_by_key
from topicloom.functions.topics import explode_topics
from topicloom.model import LdaSettings, TopicModel
from topicloom.operators import batches, term_sums
from topicloom.operators.corpus import count_terms
from topicloom.operators.records import with_terms
from topicloom.operators.scoring import with_mixtures
from topicloom.operators.training import TrainingRun, fit_model, fit_with_mixtures
from topicloom.queries import training
from topicloom.session import create_local_dataframe
from topicloom.sources.models import load_model
from topicloom.sources.tables import Tables

SYNTHETIC_SETTINGS = LdaSettings(num_topics=3, alpha=1.1, beta=1.1, num_terms=4096)


def create_synthetic_corpus(spark, seed: int):
    """Create 300 records, where record n samples its keywords from topic n % 3."""
    rng = random.Random(seed)
    keywords = [
        samples.generate_topic_field(rng, record_id % 3).split(",")
        for record_id in range(300)
    ]
    records = create_local_dataframe(
        spark,
        "record_id long, keywords array<string>",
        record_id=range(300),
        keywords=keywords,
    )
    return with_terms(records, SYNTHETIC_SETTINGS, "record_id")


def explode_weights(model: TopicModel):
    return explode_topics(model.weights, "term", weight="weights")


def collect_validated_weights(
    weights_df, token_counts: Counter, num_topics: int
) -> dict:
    """Collect weights by term, asserting that they are non-negative and sum to each term's token count."""
    matrix = defaultdict(lambda: np.full(num_topics, np.nan))
    for term, topic, n_tokens, weight in collect_rows(weights_df):
        assert n_tokens == token_counts[term] and weight >= 0
        matrix[term][topic] = weight
    assert {term: row.sum() for term, row in matrix.items()} == pytest.approx(
        dict(token_counts)
    )
    return matrix


def neighbour_lift(matrix: dict, documents: list[list]) -> float:
    """Return how often adjacent tokens share a dominant topic, relative to random token pairs."""
    dominant_topic = {term: row.argmax() for term, row in matrix.items()}
    agreement = np.mean(
        [
            dominant_topic[a] == dominant_topic[b]
            for terms in documents
            for a, b in pairwise(terms)
            if a != b
        ]
    )
    proportions = brute_force.normalize(
        np.bincount([dominant_topic[term] for terms in documents for term in terms])
    )
    return agreement / (proportions @ proportions)


def test_recovers_synthetic_topics_and_generalizes_to_held_out_records(spark):
    fit = fit_with_mixtures(
        create_synthetic_corpus(spark, seed=1), SYNTHETIC_SETTINGS, iterations=30
    )
    pair_counts = Counter(
        (n % 3, np.argmax(w))
        for n, w in collect_rows(fit.mixtures.select("record_id", "topic_weights"))
    )
    topic_mapping = dict(pair for pair, _ in pair_counts.most_common(3))
    assert sorted(topic_mapping.values()) == [0, 1, 2]
    held_out = with_mixtures(create_synthetic_corpus(spark, seed=2), fit.model).select(
        "record_id", "topic_weights"
    )
    assert (
        np.mean(
            [
                np.argmax(weights) == topic_mapping[n % 3]
                for n, weights in collect_rows(held_out)
            ]
        )
        >= 0.95
    )


def test_fit_depends_on_seed_but_not_on_ids_partitioning_or_corpus_format(
    spark, monkeypatch
):
    corpus = create_synthetic_corpus(spark, seed=1)
    baseline = collect_rows(
        explode_weights(fit_model(corpus.coalesce(1), SYNTHETIC_SETTINGS, 3, start=7))
    )
    monkeypatch.setattr(batches, "NUMBERS_PER_SLICE", 150)
    monkeypatch.setattr(term_sums, "MAX_TASK_CELLS", 200)
    repartitioned = count_terms(
        corpus.withColumn("record_id", 1000 - F.col("record_id")).repartition(5)
    )
    assert_same_rows(
        explode_weights(fit_model(repartitioned, SYNTHETIC_SETTINGS, 3, start=7)),
        baseline,
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            explode_weights(fit_model(corpus, SYNTHETIC_SETTINGS, 3, start=8)), baseline
        )


def test_model_too_large_to_broadcast_matches_reference_weights(
    spark, odd, tiny_broadcast_budget, monkeypatch
):
    monkeypatch.setattr(batches, "RECORDS_PER_BLOCK", 7)
    tables = Tables(spark, odd.folder)
    settings = LdaSettings(20, 3.5, 1.1)
    assert not tables.model("live").fits_broadcast
    model = fit_model(
        with_terms(tables.log.records(), settings, "record_id"),
        settings,
        3,
        tables.model("live"),
    )
    expected, _ = brute_force.train(
        [record.terms for record in odd.trainable], odd.live, 3.5, 1.1, 3
    )
    assert_same_rows(
        explode_weights(model),
        [
            (term, *cell)
            for term, row in expected.weights.items()
            for cell in enumerate(row)
        ],
    )


def test_training_recovers_from_cache_loss(spark):
    corpus = create_synthetic_corpus(spark, seed=1)
    with TrainingRun(corpus, SYNTHETIC_SETTINGS, start=7) as run:
        for _ in range(13):
            run.step()
            run.blocks.count()
            # Simulate losing all executors: cached blocks are dropped and must be recomputed from lineage.
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                    rdd_id, True
                )
        recovered_weights = collect_rows(explode_weights(run.model))
    assert_same_rows(
        recovered_weights,
        explode_weights(fit_model(corpus, SYNTHETIC_SETTINGS, 12, start=7)),
    )


@pytest.mark.skipif(
    os.cpu_count() < 3, reason="on two cores no task can hold over twice its share"
)
def test_single_partition_corpus_is_repartitioned_after_first_pass(spark):
    corpus = spark.range(0, 300_000, 1, 1).selectExpr(
        "sequence(id % 500, id % 500 + 7) AS terms"
    )
    with TrainingRun(corpus, LdaSettings(20, 1.1, 1.1), start=7) as run:
        run.run_to(1)
        assert run.blocks.select(F.spark_partition_id()).distinct().count() > 1
        assert run.mixtures().agg(F.sum("n_tokens")).first()[0] == 2_400_000


def test_training_does_not_cache_lines_or_partial_sums(spark):
    def get_cached_bytes():
        return {
            info.id(): info.memSize() + info.diskSize()
            for info in spark._jsc.sc().getRDDStorageInfo()
        }

    # Each record has 20 terms unique to it and a synthetic 2 KB line that compresses poorly.
    line_expr = "array_join(transform(sequence(1, 16), part -> sha2(concat(id, '/', part), 512)), '') AS line"
    corpus = spark.range(3000).selectExpr(
        "sequence(20 * id, 20 * id + 19) AS terms", line_expr
    )
    before = get_cached_bytes()
    with TrainingRun(corpus, LdaSettings(20, 1.1, 1.1), start=7) as run:
        run.run_to(3)
        sizes = [
            size for rdd_id, size in get_cached_bytes().items() if rdd_id not in before
        ]
        assert len(sizes) == 1 and sizes[0] < 3000 * 500
        assert run.mixtures().select("line").distinct().count() == 3000


def test_task_and_reducer_counts_scale_with_token_count(spark, monkeypatch):
    monkeypatch.setattr("topicloom.operators.training.MAX_TOKENS_PER_TASK", 100)
    for n_records, n_tasks in ((200, 4), (1200, 24)):
        with TrainingRun(
            spark.range(n_records).selectExpr("array(id, id) AS terms"),
            SYNTHETIC_SETTINGS,
            start=7,
        ) as run:
            run.step()
            partition_counts = (
                run.blocks.rdd.getNumPartitions(),
                run.model.weights.rdd.getNumPartitions(),
            )
            assert partition_counts == (n_tasks, n_tasks // 2)


def test_fit_preserves_passthrough_columns_when_some_blocks_have_no_tokens(spark):
    columns = (
        "id",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' AS at",
        "array(nullif(string(id), '2')) AS notes",
    )
    corpus = spark.range(0, 4, 1, 4).selectExpr(
        *columns, "if(id = 1, NULL, array_repeat(id, int(id))) AS terms"
    )
    actual = fit_with_mixtures(
        corpus, SYNTHETIC_SETTINGS, iterations=1
    ).mixtures.select("id", "at", "notes", "n_tokens")
    assert_same_rows(
        actual, corpus.where("id > 1").selectExpr(*columns, "id AS n_tokens")
    )
    assert (
        fit_with_mixtures(
            corpus.select("terms"), SYNTHETIC_SETTINGS, iterations=1
        ).mixtures.count()
        == 2
    )


def test_fit_does_not_leak_cached_rdds_or_config_changes(spark):
    before = dict(spark.conf.getAll), spark.sparkContext._jsc.getPersistentRDDs().size()
    fit_model(create_synthetic_corpus(spark, seed=1), SYNTHETIC_SETTINGS, 2)
    assert (
        dict(spark.conf.getAll),
        spark.sparkContext._jsc.getPersistentRDDs().size(),
    ) == before


@pytest.mark.parametrize(
    "arguments",
    [
        (0, 2, 2),
        (2.5, 2, 2),
        (3, 1, 2),
        (3, 2, 0.5),
        (3, np.nan, 2),
        (3, 2, np.inf),
        (3, 2, 2, 0),
    ],
)
def test_rejects_invalid_settings(arguments):
    with pytest.raises(ValueError):
        LdaSettings(*arguments)


def test_rejects_initial_model_with_mismatched_shape(spark, odd):
    with pytest.raises(ValueError, match="num_terms"):
        fit_model(
            create_synthetic_corpus(spark, seed=1),
            SYNTHETIC_SETTINGS,
            1,
            Tables(spark, odd.folder).model("coarse"),
        )


@pytest.mark.parametrize(
    ("query", "attribute", "num_topics", "min_lift"),
    [
        (training.explore_topics, "terms", 3, 1.2),
        (training.fit_topics, "terms", 20, 2),
        (training.fit_topics_on_dictionary, "tokens", 20, 3),
    ],
)
def test_topic_weights_sum_to_token_counts_and_meet_min_lift(
    spark, small, query, attribute, num_topics, min_lift
):
    matrix = collect_validated_weights(
        query(spark, small.folder), count_values(small.log, attribute), num_topics
    )
    assert (
        neighbour_lift(matrix, [getattr(record, attribute) for record in small.log])
        >= min_lift
    )


def test_enriches_every_training_record_with_tokens(spark, odd):
    rows = collect_rows(training.train_and_enrich(spark, odd.folder))
    assert Counter(row[:2] for row in rows) == Counter(
        (r.line.strip(TRIM_CHARS), len(r.terms)) for r in odd.trainable
    )
    for text, _, weights, enriched in rows:
        assert sum(weights) == pytest.approx(1) and 0 <= min(weights) < max(weights)
        assert enriched == text + STX + join_with_commas(flags(weights))


def test_train_then_predict_flags_new_records(spark, odd):
    rows = collect_rows(training.train_then_predict(spark, odd.folder))
    known_terms = count_values(odd.log, "terms")
    expected = [
        (r.record_id, len(r.terms), sum(term in known_terms for term in r.terms))
        for r in odd.feed
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        "1" in text and (n_known > 0 or "0" not in text) for _, _, n_known, text in rows
    )


def test_full_text_topics_separate_languages(spark, small):
    documents = {row.doc_id: row for row in small.rows("documents")}
    lengths = {
        doc_id: n
        for doc_id, row in documents.items()
        if (n := len(re.findall("[a-z]{4,}", row.text or "")))
    }
    by_document = group_by_key(
        sorted(collect_rows(training.fit_text_topics(spark, small.folder))),
        lambda row: row[0],
    )
    assert {doc_id: rows[0][2] for doc_id, rows in by_document.items()} == lengths
    dominant_topic, agreement = {}, defaultdict(list)
    for doc_id, rows in by_document.items():
        weights = [row[3] for row in rows]
        assert sum(weights) == pytest.approx(1) and [row[4] for row in rows] == flags(
            weights
        )
        dominant_topic[doc_id] = np.argmax(weights)
    for a, b in combinations(dominant_topic, 2):
        agreement[documents[a].lang == documents[b].lang].append(
            dominant_topic[a] == dominant_topic[b]
        )
    assert np.mean(agreement[True]) >= 1.5 * np.mean(agreement[False])


def test_stability_report_covers_every_topic_for_every_seed(spark, odd):
    by_seed = group_by_key(
        training.topic_stability(spark, odd.folder).collect(), lambda row: row.seed
    )
    assert len(by_seed) == 3
    for rows in by_seed.values():
        assert sorted(row.topic for row in rows) == list(range(20))
        assert sum(row.token_share for row in rows) == pytest.approx(1)
        assert all(
            0 <= row.min_similarity <= row.mean_similarity <= 1 + 1e-9
            and row.top_keywords
            for row in rows
        )
        assert any(row.is_stable for row in rows)


@pytest.mark.parametrize(
    "query",
    [
        training.train_and_enrich,
        training.explore_topics,
        training.fit_topics_on_dictionary,
    ],
)
def test_training_on_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty.folder).isEmpty()
