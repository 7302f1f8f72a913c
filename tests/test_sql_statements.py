"""The queries against the DuckDB statements that lie beside them."""

from __future__ import annotations

import duckdb
import pytest

from tests.comparing import QUERIES, assert_same_rows
from topicloom.queries import (
    keywords_sql,
    logs_sql,
    models_sql,
    scoring_sql,
    streams_sql,
    topics_sql,
)
from topicloom.sources.tables import SCHEMAS

STATEMENTS = {
    name.lower(): statement
    for module in (
        logs_sql,
        keywords_sql,
        models_sql,
        scoring_sql,
        streams_sql,
        topics_sql,
    )
    for name, statement in vars(module).items()
    if name.lower() in QUERIES
}


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_result_equals_its_statement(result_of, request, tables, name):
    folder = request.getfixturevalue(tables).folder
    result = result_of(name, tables)
    with duckdb.connect() as database:
        for table in SCHEMAS:
            database.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        stated = database.execute(STATEMENTS[name])
        assert result.column_names == [column[0] for column in stated.description]
        assert_same_rows(result, stated.fetchall())
