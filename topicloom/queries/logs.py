"""Queries on archived log lines: indexing, data quality checks, tokenization and term frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.corpus import count_terms, explode_terms
from topicloom.operators.numbering import index_lines
from topicloom.operators.records import explode_tokens, with_buckets
from topicloom.plans import audit, corpus
from topicloom.queries.common import term_bucket
from topicloom.sources.tables import Tables
from topicloom.storage.scratch import new_scratch_path


def record_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the archived lines, including malformed ones."""
    return Tables(spark, sf_dir).log.lines.agg(F.count(F.lit(1)).alias("n_lines"))


def index_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each archived line a zero-based index, ordered by file path and byte offset."""
    return index_lines(Tables(spark, sf_dir).log.lines)


def audit_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, blank, short, tokenless and usable lines per file. Malformed lines are quarantined."""
    return audit.audit_log_files(
        Tables(spark, sf_dir).log, new_scratch_path(spark, "quarantine")
    )


def extract_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw keyword field of each well-formed archived line."""
    return Tables(spark, sf_dir).log.records().select("record_id", "keyword_field")


def tokenize_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per model input token, with its position in the record."""
    return explode_tokens(Tables(spark, sf_dir).log.records(), "record_id")


def explode_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per token of the unstripped keyword field. Dictionaries count these raw tokens."""
    return explode_tokens(
        Tables(spark, sf_dir).log.records(), "record_id", of="raw_keywords"
    )


def hashed_tf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each new record's term frequency per hash bucket."""
    term_counts = count_terms(
        with_buckets(Tables(spark, sf_dir).feed.spread_records(), "record_id")
    )
    return explode_terms(term_counts).select("record_id", term_bucket(), "tf")


def build_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archive as one sparse vector per record, and return the stored term frequencies."""
    path = new_scratch_path(spark, "corpus")
    corpus.build_corpus(Tables(spark, sf_dir).log, path)
    return explode_terms(corpus.read_corpus(spark, path)).select(
        "record_id", term_bucket(), "tf"
    )


def dictionary_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archive as term frequencies over an indexed dictionary, which avoids hash collisions."""
    return corpus.build_dictionary_corpus(
        Tables(spark, sf_dir).log, new_scratch_path(spark, "dictionary-corpus")
    )
