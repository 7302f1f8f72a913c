"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables. All but the
last return the columns of ``documents``. Each output is materialized to shared storage before the next stage reads
it, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.decontamination import drop_contaminated
from topicloom.llm.frames import materialize
from topicloom.llm.jaccard import drop_near_duplicates
from topicloom.llm.language import UNDETERMINED, fit_languages, identify_languages
from topicloom.llm.queries import pack_documents, read_table
from topicloom.llm.substrings import remove_repeated_spans

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# For reference, a text scores 0.25 when both language identification steps have 50% confidence.
MIN_LANGUAGE_SCORE = 0.4
# Short texts can score low even in a known language, so texts below this length are exempt from the score threshold.
MIN_CHARS_FOR_LANGUAGE_ID = 100


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels, then drop null, letterless and unknown-language texts."""
    docs = _select_document_columns(docs)
    predictions = identify_languages(docs, fit_languages(docs))
    is_unknown = (F.col("score") < MIN_LANGUAGE_SCORE) & (
        F.length("text") >= MIN_CHARS_FOR_LANGUAGE_ID
    )
    return _select_document_columns(
        predictions.where((F.col("lang_pred") != UNDETERMINED) & ~is_unknown)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Null and wordless texts are always kept."""
    return drop_near_duplicates(_select_document_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, update ``n_chars``, and drop documents that lose all words."""
    docs = _select_document_columns(docs)
    cleaned = remove_repeated_spans(docs).where("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", F.expr("IF(n_removed = 0, n_chars, length(text))")
        )
    return cleaned.select(docs.columns)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and wordless texts are kept."""
    return drop_contaminated(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty DataFrame."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    """Select only the ``documents`` columns to avoid name collisions with columns added by operators."""
    return df.select([name for name in DOCUMENT_COLUMNS if name in df.columns])
