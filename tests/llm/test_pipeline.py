"""End-to-end pipeline tests, using synthetic documents with one test case for each stage."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import generate_words, create_df, with_conflicting_columns
from tests.llm.test_language import LABELLED_DOCS_SCHEMA, generate_text
from topicloom.llm.frames import materialize
from topicloom.llm.queries import TOKENIZER
from topicloom.llm.tokens import ID_TYPE, resolve_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_filters_expected_rows_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    base_doc, benchmark_words, unique_passage, long_doc = (
        generate_words(rng, length) for length in (300, 30, 200, 20_000)
    )
    test_docs = [
        base_doc,
        base_doc,
        base_doc[5:],
        unique_passage + base_doc[100:160],
        base_doc[200:260],
        generate_words(rng, 80) + benchmark_words[3:15],
        long_doc,
    ]
    texts = dict(
        enumerate([*map(" ".join, test_docs), "жук " * 9, None, "", "12345 ..."])
    )
    rows = [
        (doc_id, text, {7: "ru", 6: None}.get(doc_id, "en"), None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(benchmark_words))]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs_df, ids_by_stage = (
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[1]])),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6, 7],
        [0, 3, 4, 5, 6, 7],
        [0, 3, 5, 6, 7],
        [0, 3, 6, 7],
    ]
    texts[3] = " ".join(unique_passage) + " "
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in docs_df.collect()
    )

    tokens_by_doc_id = defaultdict(list)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        .orderBy("start")
        .collect()
    ):
        tokens_by_doc_id[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    assert tokens_by_doc_id == {
        doc_id: [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        for doc_id in ids_by_stage[-1]
    }


def test_drops_unknown_language_text_only_if_long_enough_to_classify(spark):
    rng = random.Random(2)
    labelled_rows = [
        (doc_id, generate_text(rng, lang), lang)
        for doc_id, lang in enumerate(["da", "no", "es", "pt"] * 30)
    ]
    docs_df = create_df(
        spark,
        LABELLED_DOCS_SCHEMA,
        [*labelled_rows, (-1, "αβγ δεζ", None), (-2, "αβγ δεζ " * 50, None)],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(-1, len(labelled_rows))
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, BENCHMARK_SCHEMA, []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
