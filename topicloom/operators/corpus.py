"""Encode records as sparse term frequencies, using hash buckets or an exact dictionary.

A corpus has one row per record, with a ``terms`` array. If it has a ``counts`` column, the terms are distinct and
sorted ascending; otherwise they are tokens, including duplicates. Training and scoring accept both forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.bags import BagOfWordsBatch, distinct_per_row
from topicloom.model import get_max_broadcast_bytes
from topicloom.operators.batches import map_batches
from topicloom.operators.numbering import with_row_index
from topicloom.operators.records import explode_tokens
from topicloom.operators.vocabulary import count_keywords, total

# Per-row overhead in a broadcast hash table, excluding the keyword text, which is stored twice.
BROADCAST_ROW_BYTES = 128


def count_terms(corpus: DataFrame) -> DataFrame:
    """Aggregate each record's tokens into distinct ``terms`` and their ``counts``, without a shuffle."""

    def process_batches(batches):
        for batch in batches:
            bags = BagOfWordsBatch.of_batch(batch)
            terms = bags.as_lists(bags.vocabulary[bags.slot])
            counts = bags.as_lists(bags.count)
            yield {"record_id": batch["record_id"], "terms": terms, "counts": counts}

    schema = "record_id long, terms array<long>, counts array<long>"
    return map_batches(corpus.select("record_id", "terms"), process_batches, schema)


def explode_terms(corpus: DataFrame) -> DataFrame:
    """Explode a corpus with ``counts`` into rows of ``record_id``, ``term`` and ``tf``."""
    return corpus.select(
        "record_id", F.inline(F.arrays_zip("terms", "counts")).alias("term", "tf")
    )


def index_keywords(counts: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``term_index``, ordered by descending ``n``, then by ``keyword`` code point."""
    return with_row_index(counts, [F.desc("n"), "keyword"], "term_index")


def build_indexed_dictionary(records: DataFrame) -> DataFrame:
    """Return every ``keyword`` with its token count ``n`` and its ``term_index``, with no minimum frequency."""
    return index_keywords(count_keywords(records))


def look_up(
    df: DataFrame,
    dictionary: DataFrame,
    join_key: str = "keyword",
    keep_unlisted: bool = False,
) -> DataFrame:
    """Join ``df`` to an indexed dictionary on ``keyword`` or ``term_index``, scanning ``df`` only once.

    The dictionary grows with the logs, and its most frequent keywords would skew a shuffle join. A keyword is
    therefore broadcast if its fraction of the total count is at least the fraction of the broadcast budget it
    would use. The count fractions sum to 1, so these keywords fit the budget. The rest are rare and use a shuffle join.
    """
    max_bytes = get_max_broadcast_bytes(df.sparkSession)
    row_bytes = 2 * F.octet_length("keyword").cast("long") + BROADCAST_ROW_BYTES
    n_total, n_bytes = dictionary.agg(total("n"), total(row_bytes)).first()
    if n_bytes <= max_bytes:
        return df.join(
            F.broadcast(dictionary), join_key, "left" if keep_unlisted else "inner"
        )
    is_common = F.col("n") / n_total * max_bytes >= row_bytes
    entry = F.struct(*(name for name in dictionary.columns if name != join_key))
    common = dictionary.where(is_common).select(join_key, entry.alias("_common"))
    # Salt the rows already matched by the broadcast join to spread them across partitions. The rest use salt 0,
    # derived from a column because Spark would optimize a literal out of the join key.
    rare = dictionary.where(~is_common).select(
        join_key, (F.col("n") * 0).alias("_salt"), entry.alias("_rare")
    )
    salt = F.when(F.col("_common").isNull(), 0).otherwise(F.xxhash64(*df.columns))
    joined = (
        df.join(F.broadcast(common), join_key, "left")
        .withColumn("_salt", salt)
        .join(rare, [join_key, "_salt"], "left")
    )
    resolved = joined.withColumn("_entry", F.coalesce("_common", "_rare"))
    return resolved.where(F.col("_entry").isNotNull() | keep_unlisted).select(
        *df.columns, "_entry.*"
    )


def compute_term_frequencies(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``record_id``, ``term_index``, ``keyword`` and ``tf``. Each record's keywords are counted map-side."""

    def process_batches(batches):
        for batch in batches:
            row_idx, first_idx, tf = distinct_per_row(batch["keywords"])
            keywords = batch["keywords"].flatten().take(first_idx)
            yield {
                "record_id": batch["record_id"].take(row_idx),
                "keyword": keywords,
                "tf": tf,
            }

    counts = map_batches(
        records.select("record_id", "keywords"),
        process_batches,
        "record_id long, keyword string, tf long",
    )
    return look_up(counts, dictionary).select(
        "record_id", "term_index", "keyword", "tf"
    )


def encode_records(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """A corpus over dictionary numbers. Unlisted keywords drop out, and so do records that have no others."""
    tokens = look_up(explode_tokens(records, "record_id"), dictionary)
    # Each group is a single record, so partial aggregation before the shuffle would gain nothing.
    by_record = (
        tokens.select("record_id", "term_index")
        .repartition("record_id")
        .groupBy("record_id")
    )
    return by_record.agg(F.sort_array(F.collect_list("term_index")).alias("terms"))
