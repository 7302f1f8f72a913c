"""Test the built-in corpus queries on the sample tables against reference SQL, brute force and held-out labels."""

from __future__ import annotations

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS
from topicloom.llm import queries, queries_sql
from topicloom.llm.tokens import ID_TYPE, resolve_tokenizer_path


def read(data_dir, table_name) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


@pytest.fixture(scope="module")
def with_odd_texts(medium, tmp_path_factory) -> str:
    """Return a directory with the sample corpus and benchmark, each with synthetic edge-case texts appended twice."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [*EDGE_CASE_TEXTS, " x\n \ty  "] * 2
    for table_name, id_col in (("documents", "doc_id"), ("benchmark", "item_id")):
        edge_cases_pdf = pd.DataFrame({id_col: range(-len(texts), 0), "text": texts})
        pd.concat(
            [read(medium.folder, table_name)[[id_col, "text"]], edge_cases_pdf]
        ).to_parquet(data_dir / f"{table_name}.parquet", index=False)
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["deduplicated_passages", "near_duplicate_groups", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, with_odd_texts, name):
    result_df = getattr(queries, name)(spark, with_odd_texts)
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{with_odd_texts}/{table_name}.parquet").create_view(
                table_name
            )
        sql_result = conn.execute(getattr(queries_sql, name.upper()))
        assert result_df.columns == [column[0] for column in sql_result.description]
        assert_same_rows(result_df, sql_result.fetchall())


def test_packs_every_token_once_with_low_padding(spark, with_odd_texts):
    pieces_pdf = (
        queries.packed_documents(spark, with_odd_texts)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, text in read(with_odd_texts, "documents").values:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
            )
    assert_same_rows(pieces_pdf.iloc[:, :5].values.tolist(), expected)
    end_offsets = pieces_pdf.groupby("sequence_id").length.cumsum()
    assert (
        pieces_pdf.offset + pieces_pdf.length == end_offsets
    ).all() and end_offsets.max() == 2048
    assert pieces_pdf.length.sum() > 0.99 * 2048 * pieces_pdf.sequence_id.nunique()


def test_url_verdicts_compute_rules_and_bad_rates_without_python_udfs(spark, medium):
    verdicts_df = queries.url_verdicts(spark, medium.folder)
    assert not any(
        keyword in get_query_plan(verdicts_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    verdicts_pdf = verdicts_df.toPandas()
    assert sorted(verdicts_pdf.page_id) == sorted(read(medium.folder, "pages").page_id)
    assert set(verdicts_pdf.rule.dropna()) == {
        "net/",
        "example.net/en/",
        "example.com/de/",
        "org/fr/",
    }
    assert 0.05 < verdicts_pdf.bad_rate.median() < 0.4


@pytest.mark.parametrize(
    "query, label, rare",
    [("quality_scores", "quality", 0), ("toxicity_scores", "toxic", 1)],
)
def test_minority_class_f1_on_held_out_documents(spark, data_root, query, label, rare):
    data_dir = str(data_root / "sf0.1")
    scores_pdf = getattr(queries, query)(spark, data_dir).toPandas()
    assert (
        len(scores_pdf) == len(read(data_dir, "documents"))
        and scores_pdf.score.between(0, 1).all()
    )
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(read(data_dir, "labels"))
    y_pred = held_out_pdf.predicted == rare
    y_true = held_out_pdf[label] == rare
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    read(small.folder, "documents").to_parquet(tmp_path / "documents.parquet")
    labels_pdf = read(small.folder, "labels")
    checksums = labels_pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()))
    flipped_pdf = labels_pdf.assign(
        quality=abs(labels_pdf.quality - (checksums % 5 == 0))
    )
    flipped_pdf.assign(toxic=abs(labels_pdf.toxic - (checksums % 4 == 2))).to_parquet(
        tmp_path / "labels.parquet"
    )
    for query in (queries.quality_scores, queries.toxicity_scores):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, small.folder))


def test_language_accuracy_on_held_out_documents(spark, medium):
    predictions_pdf = queries.document_languages(spark, medium.folder).toPandas()
    held_out_pdf = predictions_pdf[predictions_pdf.held_out].merge(
        read(medium.folder, "documents")
    )
    assert (held_out_pdf.lang == held_out_pdf.lang_pred).mean() >= 0.98


def test_nearest_embeddings_have_high_recall(spark, data_root):
    embeddings_pdf = read(data_root / "sf0.1", "embeddings")
    ids = embeddings_pdf.vec_id.to_numpy()
    vectors = np.array(embeddings_pdf.embedding.tolist(), np.float64)
    expected = {
        (ids[query_idx], ids[neighbour_idx])
        for query_idx in np.flatnonzero(ids % 20 == 0)
        for neighbour_idx in [
            idx for idx in np.argsort(-vectors @ vectors[query_idx]) if idx != query_idx
        ][:20]
    }
    actual = (
        queries.nearest_embeddings(spark, str(data_root / "sf0.1"))
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(map(tuple, actual))
    ) >= 0.95 * len(expected)
