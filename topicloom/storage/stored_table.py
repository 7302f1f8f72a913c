"""A Parquet table with atomic commits and per-commit metadata for tracking job progress."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicloom.storage.files import (
    CreatedFileTracker,
    list_folder,
    join_path,
    read_json,
    write_json,
)

MANIFEST_NAME = re.compile(r"_commit-(\d+)\.json")


class StoredTable:
    """A table of Parquet folders ("parts") and numbered manifests. The latest manifest lists the current parts.

    Each commit writes a new part and then the next manifest. Nothing is overwritten, so the last committed snapshot
    stays readable after an interruption. Files written by this instance are deleted one commit after being superseded,
    giving readers time to finish. Files from earlier runs are never deleted. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._write_options = dict(write_options or {})
        self._own = CreatedFileTracker(spark, path)
        self._manifest = {"number": 0, "parts": [], "notes": {}}
        if commit_numbers := [
            int(match[1])
            for match in map(MANIFEST_NAME.fullmatch, list_folder(spark, path))
            if match
        ]:
            self._manifest = read_json(
                spark, join_path(path, _manifest_name(max(commit_numbers)))
            )

    @property
    def parts(self) -> list[str]:
        """Names of the current parts, oldest first. Empty before the first commit."""
        return self._manifest["parts"]

    @property
    def notes(self) -> dict:
        """Metadata recorded by the latest commit."""
        return self._manifest["notes"]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``parts``."""
        if not self.parts:
            raise FileNotFoundError(f"no complete table at {self.path}")
        schema = StructType.fromJson(self._manifest["schema"])
        return self.spark.read.schema(schema).parquet(
            *(join_path(self.path, part) for part in parts or self.parts)
        )

    def commit(self, df: DataFrame, notes: dict, keep: Sequence[str] = ()) -> None:
        """Commit a new snapshot consisting of ``df`` and the existing parts listed in ``keep``."""
        part = self._own.claim(f"part-{uuid.uuid4().hex}")
        commit_number = self._manifest["number"] + 1
        df.write.options(**self._write_options).parquet(join_path(self.path, part))
        manifest = {
            "number": commit_number,
            "parts": [*keep, part],
            "notes": notes,
            "schema": df.schema.jsonValue(),
        }
        write_json(
            self.spark,
            join_path(self.path, self._own.claim(_manifest_name(commit_number))),
            manifest,
        )
        previous_manifest, self._manifest = self._manifest, manifest
        self._own.remove_all_but(
            [*_list_manifest_files(previous_manifest), *_list_manifest_files(manifest)]
        )

    def tidy(self, keep_current: bool = True) -> None:
        """Delete superseded files written by this instance.

        For scratch tables, pass ``keep_current=False`` to also delete the current files it wrote.
        """
        self._own.remove_all_but(
            _list_manifest_files(self._manifest) if keep_current else ()
        )


def _manifest_name(number: int) -> str:
    return f"_commit-{number}.json"


def _list_manifest_files(manifest: dict) -> list[str]:
    return [_manifest_name(manifest["number"]), *manifest["parts"]]
