"""Exact keyword statistics for the logs.

Every statistic first counts by keyword, which Spark partially aggregates before the shuffle, and then works on one
row per keyword. This avoids skew: a keyword in a third of all records costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.hashing import DEFAULT_BUCKETS, hash_bucket, string_hash
from topicloom.functions.lines import LineFormat
from topicloom.operators.records import explode_tokens, with_keyword_field
from topicloom.session import create_local_dataframe
from topicloom.storage.scratch import materialize


def count_keywords(records: DataFrame, *keys: str, of: str = "keywords") -> DataFrame:
    """Count occurrences (``n``) in the array column ``of`` by ``keys`` and ``keyword``, including duplicates."""
    return (
        explode_tokens(records, *keys, of=of)
        .groupBy(*keys, "keyword")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def total(column: str | Column) -> Column:
    """Return a sum aggregate that evaluates to 0 instead of null on empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def vocabulary_size(
    lines: DataFrame,
    line_format: LineFormat = LineFormat(),
    num_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Count lines, records, tokens, keywords, raw keywords and buckets in a single scan, returning one row."""
    field = F.col("keyword_field")
    parsed = with_keyword_field(lines, line_format).select(
        field.isNotNull().alias("is_record"),
        line_format.keywords(field).alias("tokens"),
        line_format.raw_keywords(field).alias("raw"),
    )
    # Explode each line into its tokens followed by its raw keywords, or one null-keyword row if it has neither.
    # Only the first row contributes to the line and record counts.
    exploded = parsed.select(
        "is_record",
        F.size("tokens").alias("size"),
        F.posexplode_outer(F.concat("tokens", "raw")).alias("at", "keyword"),
    )
    is_first = F.coalesce("at", F.lit(0)) == 0
    by_keyword = exploded.groupBy("keyword").agg(
        F.count_if(is_first).alias("n_lines"),
        F.count_if(is_first & F.col("is_record")).alias("n_records"),
        F.count_if(F.col("at") < F.col("size")).alias("n_tokens"),
        F.count_if(F.col("at") >= F.col("size")).alias("n_raw"),
    )
    is_token = F.col("n_tokens") > 0
    return by_keyword.withColumn(
        "term", F.when(is_token, hash_bucket(F.col("keyword"), num_buckets))
    ).agg(
        *(total(name).alias(name) for name in ("n_lines", "n_records", "n_tokens")),
        F.count_if(is_token).alias("n_keywords"),
        F.count_if(F.col("n_raw") > 0).alias("n_raw_keywords"),
        F.count_distinct("term").alias("n_buckets"),
    )


def hash_collisions(
    records: DataFrame, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return the keywords that share a hash bucket, with per-keyword and per-bucket counts."""
    counts = count_keywords(records).withColumn(
        "term_bucket", hash_bucket(F.col("keyword"), num_buckets)
    )
    buckets = counts.groupBy("term_bucket").agg(
        F.count(F.lit(1)).alias("bucket_keywords"), F.sum("n").alias("bucket_tokens")
    )
    collisions = counts.join(buckets.where("bucket_keywords > 1"), "term_bucket")
    return collisions.select(
        "keyword", "term_bucket", "n", "bucket_keywords", "bucket_tokens"
    )


def count_collisions_by_width(
    records: DataFrame, hash_bits: Sequence[int]
) -> DataFrame:
    """Count occupied buckets and colliding keywords and tokens for each hash width (2^``hash_bits`` buckets)."""
    hashed = count_keywords(records).select(
        "n", string_hash(F.col("keyword")).alias("hash")
    )
    buckets = (
        hashed.withColumn("hash_bits", F.explode(F.lit(list(hash_bits))))
        .groupBy("hash_bits", F.expr("pmod(hash, shiftleft(1L, hash_bits))"))
        .agg(F.count(F.lit(1)).alias("keywords"), F.sum("n").alias("tokens"))
    )
    # Add a placeholder row per width so that every width is reported even if there are no keywords.
    widths = create_local_dataframe(
        records.sparkSession, "hash_bits int", hash_bits=hash_bits
    )
    has_collision = F.col("keywords") > 1
    return (
        buckets.unionByName(widths, allowMissingColumns=True)
        .groupBy("hash_bits")
        .agg(
            F.count("keywords").alias("n_buckets"),
            total(F.when(has_collision, F.col("keywords"))).alias(
                "n_colliding_keywords"
            ),
            total(F.when(has_collision, F.col("tokens"))).alias("n_colliding_tokens"),
            F.coalesce(F.max("keywords"), F.lit(0)).alias("max_keywords"),
        )
    )


def vocabulary_drift(archived_records: DataFrame, new_records: DataFrame) -> DataFrame:
    """Return each keyword's token counts in both inputs, its status (new, gone or kept) and its token share ratio."""
    tokens = explode_tokens(archived_records, F.lit(False).alias("is_new")).union(
        explode_tokens(new_records, F.lit(True))
    )
    counts = materialize(
        tokens.groupBy("keyword").agg(
            F.count_if(~F.col("is_new")).alias("n_log"),
            F.count_if("is_new").alias("n_feed"),
        )
    )
    log_tokens, feed_tokens = counts.agg(total("n_log"), total("n_feed")).first()
    n_log, n_feed = F.col("n_log"), F.col("n_feed")
    status = F.when(n_log == 0, "new").when(n_feed == 0, "gone").otherwise("kept")
    ratio = F.when(
        (n_log > 0) & (n_feed > 0), (n_feed / feed_tokens) / (n_log / log_tokens)
    )
    return counts.withColumns({"status": status, "share_ratio": ratio})


def build_bucket_labels(
    records: DataFrame, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return the most frequent ``keyword`` and ``n_keywords`` for each occupied bucket (``term``).

    Ties are broken by keyword in ascending order.
    """
    counts = count_keywords(records).withColumn(
        "term", hash_bucket(F.col("keyword"), num_buckets).cast("long")
    )
    most_frequent = F.min(F.struct((-F.col("n")).alias("order"), "keyword"))
    return counts.groupBy("term").agg(
        most_frequent["keyword"].alias("keyword"), F.count(F.lit(1)).alias("n_keywords")
    )
