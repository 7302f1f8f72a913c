"""Vocabulary queries: dictionaries, cardinality, hash collisions, drift and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.times import received_day
from topicloom.operators import sketches
from topicloom.operators import vocabulary as keyword_stats
from topicloom.operators.cooccurrence import find_frequent_pairs
from topicloom.operators.records import explode_tokens
from topicloom.plans import dictionary
from topicloom.plans.corpus import store_vocabulary_sketches
from topicloom.sources.tables import Tables
from topicloom.storage.scratch import new_scratch_path

HASH_BITS = (12, 14, 16, 18, 20, 22, 24)
MIN_RECORDS_PER_PAIR = 5
FREQUENT_SHARE = 1 / 1000


def keyword_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each dictionary keyword in the archive."""
    return keyword_stats.count_keywords(
        Tables(spark, sf_dir).log.records(), of="raw_keywords"
    )


def vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct dictionary keywords in the archive."""
    return (
        explode_tokens(Tables(spark, sf_dir).log.records(), of="raw_keywords")
        .select("keyword")
        .distinct()
    )


def vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact line, record, token, keyword and bucket counts for sizing a model before training."""
    return keyword_stats.vocabulary_size(Tables(spark, sf_dir).log.lines)


def write_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the keyword counts of the new records as ``(keyword,n)`` lines, and read them back."""
    records = Tables(spark, sf_dir).feed.records()
    path = new_scratch_path(spark, "dictionary")
    dictionary.write_entries(
        keyword_stats.count_keywords(records, of="raw_keywords"), path
    )
    return dictionary.read_entries(spark, path)


def build_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the dictionary job on the archive and return the entries that it wrote."""
    path = new_scratch_path(spark, "dictionary")
    dictionary.build_dictionary(
        Tables(spark, sf_dir).log,
        path,
        quarantine=new_scratch_path(spark, "quarantine"),
    )
    return dictionary.read_entries(spark, path)


def merge_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize a dictionary from the archive, merge in each day of new records, and return the resulting table."""
    tables = Tables(spark, sf_dir)
    dictionary_table = dictionary.IncrementalDictionary(
        spark, new_scratch_path(spark, "dictionary")
    )
    dictionary_table.start_from(tables.log)
    if last_day := tables.feed.lines.agg(F.max(received_day())).first()[0]:
        dictionary_table.merge(tables.feed, through=last_day)
    return dictionary_table.read()


def hash_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keywords that share a hash bucket and are therefore indistinguishable to a model."""
    return keyword_stats.hash_collisions(Tables(spark, sf_dir).log.records())


def hash_width_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hash collisions for 2^12 to 2^24 buckets to help choose the bucket count."""
    return keyword_stats.count_collisions_by_width(
        Tables(spark, sf_dir).log.records(), HASH_BITS
    )


def vocabulary_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report keywords that appear, disappear or change in frequency between the archive and the new records."""
    tables = Tables(spark, sf_dir)
    return keyword_stats.vocabulary_drift(tables.log.records(), tables.feed.records())


def keyword_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in at least five archived records, with their lift."""
    return find_frequent_pairs(
        Tables(spark, sf_dir).log.records(), MIN_RECORDS_PER_PAIR
    )


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and cumulative vocabulary size from one saved sketch per day."""
    daily_sketches = store_vocabulary_sketches(
        Tables(spark, sf_dir).log, new_scratch_path(spark, "vocabulary-sketches")
    )
    estimates = sketches.with_running_distinct(
        daily_sketches, "folder_day", "day_keywords", "keywords_so_far"
    )
    return estimates.select("folder_day", "n_tokens", "day_keywords", "keywords_so_far")


def approx_frequent_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keywords that account for more than 0.1% of all tokens, without counting the full vocabulary."""
    return sketches.find_frequent_keywords(
        Tables(spark, sf_dir).log.records(), FREQUENT_SHARE
    )
