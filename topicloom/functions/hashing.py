"""Feature hashing: map keywords to bucket indices without a dictionary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1 << 20


def string_hash(keyword: Column) -> Column:
    """Return Java's string hash, h = 31h + u over the UTF-16 code units, as a signed 32-bit integer.

    Saved models are keyed by this hash rather than by Spark's Murmur3. Calling the JVM method is about twice as
    fast as aggregating over the characters in SQL. Spark treats such calls as non-deterministic, which blocks
    predicate pushdown, so filter before hashing.
    """
    return F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), keyword).cast(
        "int"
    )


def hash_bucket(keyword: Column, num_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Return the keyword's bucket index, from 0 to ``num_buckets`` - 1."""
    return F.pmod(string_hash(keyword), F.lit(num_buckets))


def fingerprint(*columns: str) -> Column:
    """Aggregate ``columns`` into a checksum string that is independent of row order."""
    return F.concat_ws(
        ":", F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(28, 0)"))
    )
