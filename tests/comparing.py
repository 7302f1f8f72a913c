"""Helpers for comparing query results with expected rows."""

from __future__ import annotations

import inspect
import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout

import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.queries import keywords, logs, models, scoring, streams, topics, training

QUERIES = {
    name: function
    for module in (logs, keywords, training, models, scoring, topics, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Rows = DataFrame | pa.Table | Iterable[tuple]


class Roughly(float):
    """An expected value compared with an absolute tolerance of 1e-4."""


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def collect_rows(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return list(map(tuple, rows))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert rows match in any order, with 1e-8 relative float tolerance. Non-float columns must identify each row."""
    actual, expected = (
        sorted(collect_rows(rows), key=_exact_part) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_same_value, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _exact_part(row: tuple) -> list[str]:
    return [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(
            got,
            wanted,
            rel_tol=1e-8,
            abs_tol=1e-4 if isinstance(wanted, Roughly) else 1e-12,
        )
    return got == wanted
