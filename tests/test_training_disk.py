"""Tests for disk usage across training passes."""

from __future__ import annotations

import threading
import time
from pathlib import Path

from topicloom.model import LdaSettings
from topicloom.operators.training import TrainingRun

SETTINGS = LdaSettings(num_topics=3, alpha=1.1, beta=1.1)


def test_completed_passes_clean_up_shuffle_files(spark):
    def get_shuffle_ids():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file.name.split("_")[1]
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    before = get_shuffle_ids()
    with TrainingRun(
        spark.range(100).selectExpr("array(id, id % 7) AS terms"), SETTINGS, start=7
    ) as run:
        run.run_to(6)
        # Spark deletes shuffle files asynchronously. Those from repartitioning the blocks are retained.
        deadline = time.monotonic() + 10
        while len(get_shuffle_ids() - before) > 1 and time.monotonic() < deadline:
            time.sleep(0.1)
        assert len(get_shuffle_ids() - before) <= 1
