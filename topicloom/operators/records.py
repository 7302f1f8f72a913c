"""Parse log lines into records with keywords, and hash the keywords into terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.hashing import DEFAULT_BUCKETS, hash_bucket
from topicloom.functions.lines import LineFormat, classify_malformed_line
from topicloom.model import LdaSettings


def with_keyword_field(
    lines: DataFrame, line_format: LineFormat = LineFormat()
) -> DataFrame:
    """Add ``keyword_field``, which is null if the ``line`` is malformed."""
    # Spark inlines a regular column's expression into every filter on it; a generator's output is evaluated once.
    tails = lines.withColumn(
        "_tail", F.explode(F.array(line_format.tail(F.col("line"))))
    )
    return tails.withColumn(
        "keyword_field", line_format.keyword_field(F.col("_tail"))
    ).drop("_tail")


def parse_records(
    lines: DataFrame, line_format: LineFormat = LineFormat(), drop_copies: bool = False
) -> DataFrame:
    """Return the rows whose ``line`` is well-formed, with three parsed columns added.

    ``keyword_field`` is the unmodified field, ``raw_keywords`` holds its tokens (used for dictionary counts), and
    ``keywords`` holds the tokens of the stripped field (used as model input). ``drop_copies`` deduplicates by
    ``record_id``; duplicates are combined map-side, and only the columns used downstream are shuffled.
    """
    records = with_keyword_field(lines, line_format).where("keyword_field IS NOT NULL")
    if drop_copies:
        records = records.dropDuplicates(["record_id"])
    field = F.col("keyword_field")
    keywords = line_format.keywords(field)
    raw_keywords = line_format.raw_keywords(field)
    return records.withColumns({"keywords": keywords, "raw_keywords": raw_keywords})


def get_malformed_lines(
    lines: DataFrame, line_format: LineFormat = LineFormat()
) -> DataFrame:
    """Return the malformed rows that ``parse_records`` rejects, each with its ``reason``."""
    malformed = (
        with_keyword_field(lines, line_format)
        .where("keyword_field IS NULL")
        .drop("keyword_field")
    )
    return malformed.withColumn("reason", classify_malformed_line(F.col("line")))


def explode_tokens(
    records: DataFrame, *keep_cols: str | Column, of: str | Column = "keywords"
) -> DataFrame:
    """Explode the array column ``of`` into rows of ``keep_cols``, ``token_index`` and ``keyword``."""
    # For a non-outer explode, Spark infers a filter on the array size and ends up evaluating the array three times.
    tokens = records.select(
        *keep_cols, F.posexplode_outer(of).alias("token_index", "keyword")
    )
    return tokens.where(F.col("keyword").isNotNull())


def with_buckets(
    records: DataFrame, *keep_cols: str | Column, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return ``keep_cols`` and ``terms``, the hash bucket of each keyword, preserving order and duplicates."""
    terms = F.transform(
        "keywords", lambda keyword: hash_bucket(keyword, num_buckets).cast("long")
    )
    return records.select(*keep_cols, terms.alias("terms"))


def with_terms(
    records: DataFrame, settings: LdaSettings, *keep_cols: str | Column
) -> DataFrame:
    """Apply ``with_buckets`` with a model's bucket count. The model must use feature hashing."""
    return with_buckets(records, *keep_cols, num_buckets=settings.num_buckets)
