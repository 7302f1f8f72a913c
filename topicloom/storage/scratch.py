"""Store intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from topicloom.session import is_local_mode
from topicloom.storage.files import join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_path = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_path and not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_path or tempfile.mkdtemp(prefix="topicloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the scratch root."""
    return join_path(get_scratch_root(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage to avoid recomputing a result that is read several times."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, label: str, *partition_columns: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so that readers benefit from column and partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.partitionBy(*partition_columns).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
