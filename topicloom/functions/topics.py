"""Column expressions over arrays that hold one value per topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic_flags(weights_col: str, num_topics: int, tolerance: float = 0.0) -> Column:
    """Return one flag per topic: 0 if its weight is below 1/K minus ``tolerance``, else 1. Ties and NaN give 1."""
    threshold = 1.0 / num_topics - tolerance
    # Unroll the expression per topic, because Spark has no codegen for higher-order array functions.
    flags = ", ".join(
        f"if(`{weights_col}`[{topic}] < {threshold!r}D, 0, 1)"
        for topic in range(num_topics)
    )
    return F.expr(f"array({flags})")


def format_flags(flags: Column) -> Column:
    """Format flags as a comma-separated string, such as ``0,1,0``."""
    return F.array_join(flags.cast("array<string>"), ",")


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def sum_per_topic(column: str, num_topics: int) -> Column:
    """Aggregate an array column into its element-wise sum, or all zeros if there are no arrays.

    Uses K scalar sums, which Spark partially aggregates before the shuffle however many rows share a key.
    """
    sums = ", ".join(
        f"coalesce(sum(`{column}`[{topic}]), 0)" for topic in range(num_topics)
    )
    return F.expr(f"array({sums})")


def explode_topics(
    input_df: DataFrame, *keep: str | Column, **arrays: str | Column
) -> DataFrame:
    """Explode per-topic arrays into rows with the ``keep`` columns, ``topic``, and one column per named array."""
    aliased = [
        (F.col(array) if isinstance(array, str) else array).alias(name)
        for name, array in arrays.items()
    ]
    exploded = input_df.select(
        *keep, F.posexplode(F.arrays_zip(*aliased)).alias("topic", "cell")
    )
    return exploded.select("*", "cell.*").drop("cell")
