"""Queries that apply the operators with production settings to a folder of corpus tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from string import punctuation

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.decontamination import find_contamination
from topicloom.llm.jaccard import find_duplicate_groups
from topicloom.llm.language import fit_languages, identify_languages
from topicloom.llm.neighbours import build_index, search_index
from topicloom.llm.packing import (
    MAX_REPEATS,
    SequenceLimits,
    split_into_pieces,
    pack_pieces,
)
from topicloom.llm.quality import fit_quality, score_quality
from topicloom.llm.substrings import remove_repeated_spans
from topicloom.llm.tokens import tokenize, resolve_tokenizer_path
from topicloom.llm.toxicity import fit_toxicity, score_toxicity
from topicloom.llm.urls import Rule, compute_host_reputation, classify_urls, url_path
from topicloom.storage.files import join_path

TOKENIZER, END_ID = "word_bpe_49k.json", 1
# This tokenizer treats any punctuation as a word boundary, except inside its special tokens.
CLOSING_MARKS = punctuation.replace("|", "")
BYTES_PER_TOKEN = 4
DECISION_THRESHOLD = 0.3
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove spans of 50+ words seen in an earlier document; return word counts and a hash of the remaining text."""
    cleaned_df = remove_repeated_spans(
        read_table(spark, sf_dir, "documents"), keep=["doc_id"]
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " "
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    A page's URL path ends in the id of its document. The page is bad if that document is labelled
    toxic or low quality, and unlabelled if the id or label is missing.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    labels = read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "greatest(quality = 0, toxic = 1) AS bad"
    )
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(/|\.html)?$", 1
    ).try_cast("long")
    labelled_pages = pages.withColumn("doc_id", doc_id).join(labels, "doc_id", "left")
    return classify_urls(
        pages, compute_host_reputation(labelled_pages), URL_RULES
    ).drop("url")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 2048-token sequences."""
    return pack_documents(read_table(spark, sf_dir, "documents"), with_ids=False)


def pack_documents(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Tokenize each document, append the end token, and pack the resulting pieces, each with a checksum."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    limits = SequenceLimits()
    tokens = tokenize(
        docs,
        tokenizer_path,
        END_ID,
        by_word=True,
        closing_marks=CLOSING_MARKS,
        keep=["doc_id"],
    )
    pieces = split_into_pieces(tokens, limits).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "loss_tokens",
        *["ids"] * with_ids,
    )
    piece_estimate = (
        1 + F.zeroifnull(F.octet_length("text")) / BYTES_PER_TOKEN / limits.tokens
    )
    doc_stats = docs.groupBy("doc_id").agg(
        F.count("*").alias("repeats"), F.sum(piece_estimate).alias("pieces")
    )
    max_rows_per_id, expected_pieces = doc_stats.selectExpr(
        "zeroifnull(max(repeats))", "zeroifnull(sum(pieces))"
    ).first()
    return pack_pieces(
        pieces,
        limits,
        expected_pieces=expected_pieces if max_rows_per_id <= MAX_REPEATS else None,
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_duplicate_groups(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = (
        read_table(spark, sf_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels), keep=["doc_id"])
    return scored_df.select(
        *_prediction_columns(held_out), F.size("passages").alias("n_passages")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and hash the matching item ids."""
    contamination_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, sf_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return score_quality(docs, fit_quality(docs, labels), keep=["doc_id"]).select(
        *_prediction_columns(held_out)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the language labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        docs, fit_languages(docs.where(~held_out)), keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the approximate top 20 neighbours, by inner product, of each id divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.where("vec_id % 20 = 0"), k=20
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _prediction_columns(held_out: Column) -> list[Column]:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
