"""SparkSession utilities. Jobs must leave the caller's session unchanged."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6

_settings_lock = Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_fixed_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that Spark cannot coalesce later.

    In local mode, there is no benefit to having more partitions than cores.
    """
    if is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session on the same SparkContext, overriding its SQL configuration with ``settings``."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that the user has not set. Keep the block short, as it holds a lock."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind the logical plan of ``df`` to the cloned session ``spark``, so it runs with that session's settings."""
    # A global temporary view would also work, but it initializes the catalog, metastore and warehouse directory.
    jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        spark._jsparkSession, df._jdf.logicalPlan()
    )
    return DataFrame(jdf, spark)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    tasks_per_job: float = 1,
) -> list[Result]:
    """Run an independent Spark job per item.

    Small jobs run a few at a time to use cores that would be idle between stages. Jobs with far more tasks than
    cores run sequentially, since running them concurrently would only increase cache usage.
    """
    job_capacity = (
        MAX_CONCURRENT_JOBS
        * spark.sparkContext.defaultParallelism
        / max(tasks_per_job, 1)
    )
    with ThreadPoolExecutor(
        max(1, min(MAX_CONCURRENT_JOBS, int(job_capacity)))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def create_local_dataframe(
    spark: SparkSession, schema: str, **columns: Sequence
) -> DataFrame:
    """Create a small DataFrame from driver-side values that can be read without a Python worker."""
    return spark.createDataFrame(pa.table(columns), schema)
