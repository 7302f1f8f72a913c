from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.brute_force import InMemoryTables
from tests.comparing import QUERIES
from topicloom.model import MAX_BROADCAST_BYTES_KEY


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> InMemoryTables:
    return InMemoryTables(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> InMemoryTables:
    """Hand-built edge-case tables with skew: one keyword, viewer, file and id each account for a third of the rows."""
    return InMemoryTables(
        samples.write_tables(
            tmp_path_factory.mktemp("odd"), samples.build_edge_case_tables()
        )
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> InMemoryTables:
    """Tables with saved models but no traffic records."""
    return InMemoryTables(
        samples.write_tables(
            tmp_path_factory.mktemp("empty"), samples.build_model_tables()
        )
    )


@pytest.fixture(scope="session")
def medium(data_root) -> InMemoryTables:
    return InMemoryTables(data_root / "sf0.01")


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Yield a function that looks up a query result by a test's ``name`` and ``tables`` parameters.

    Queries on such small tables leave most cores idle, so the queries for a module's selected tests run concurrently.
    """

    def run_query(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    tests = [
        test
        for test in request.session.items
        if test.path == request.path and "result_of" in test.fixturenames
    ]
    cases = dict.fromkeys(
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    )
    with ThreadPoolExecutor(4) as pool:
        futures = {
            case: pool.submit(
                run_query, case[0], request.getfixturevalue(case[1]).folder
            )
            for case in cases
        }
        yield lambda name, tables: futures[name, tables].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def tiny_broadcast_budget(spark):
    """Lower the broadcast threshold so that models and dictionaries use the join-based code paths."""
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, "1000")
    yield
    spark.conf.unset(MAX_BROADCAST_BYTES_KEY)
