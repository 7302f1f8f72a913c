"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.session import create_local_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "123 ... !!!",
    "naïve\u00a0日本語 😀 \x00 İ",
    "y" * 100_000,
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "base",
    "shard",
    "size",
    "label",
    "n_words",
    "component",
    "group",
    "_0",
    "a.b",
)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    names, rows = [field.split()[0] for field in schema.split(", ")], list(rows)
    return create_local_dataframe(
        spark,
        schema,
        **{name: [row[index] for row in rows] for index, name in enumerate(names)},
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of ``words`` with up to ``n_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocabulary
        )
    return words


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
