"""Small-file and path helpers that work on any Hadoop file system (local, HDFS, object stores)."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = _get_hadoop_class(spark, "Path")(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def parent_folder(spark: SparkSession, path: str) -> str:
    return _resolve_path(spark, path)[1].getParent().toString()


def move_into(
    spark: SparkSession, source_folder: str, names: Iterable[str], target_folder: str
) -> None:
    """Move the named files from ``source_folder`` to ``target_folder`` on the same file system."""
    (file_system, source), destination = (
        _resolve_path(spark, source_folder),
        _resolve_path(spark, target_folder)[1],
    )
    for name in names:
        if not file_system.rename(
            source.suffix(f"/{name}"), destination.suffix(f"/{name}")
        ):
            raise OSError(
                f"could not move {name} from {source_folder} to {target_folder}"
            )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_parquet_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the Parquet table in ``folder``, or return an empty DataFrame if the folder does not exist yet."""
    return spark.read.schema(schema).parquet(
        *([folder] if exists(spark, folder) else [])
    )


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file via a temporary file and a rename, so readers never see a partial write."""
    file_system, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    rename_option = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        hadoop_path.toUri(), file_system.getConf()
    )
    file_context.rename(temp_path, hadoop_path, options)


class CreatedFileTracker:
    """Tracks the files and folders this run creates in ``parent``, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._made: set[str] = set()

    def claim(self, name: str) -> str:
        """Register ``name`` before it is written. Raise if it already exists."""
        if exists(self._spark, join_path(self._parent, name)):
            raise FileExistsError(
                f"another writer has created {name} in {self._parent}"
            )
        self._made.add(name)
        return name

    def remove_all_but(self, retained_names: Iterable[str] = ()) -> None:
        for name in self._made.difference(retained_names):
            file_system, hadoop_path = _resolve_path(
                self._spark, join_path(self._parent, name)
            )
            file_system.delete(hadoop_path, True)
            self._made.remove(name)


def check_no_path_overlap(
    spark: SparkSession, input_paths: Iterable[str], output_paths: Iterable[str | None]
) -> None:
    """Raise if any output path overlaps an input or another output.

    Inputs may be globs. An output that a glob would match once it is written counts as an overlap, because the
    next run would read it as input. Outputs that are None are ignored.
    """
    targets = [
        (path, _split_path(spark, path)) for path in output_paths if path is not None
    ]
    for (path, segments), (other_path, other_segments) in combinations(targets, 2):
        if all(
            segment == other_segment
            for segment, other_segment in zip(segments, other_segments)
        ):
            raise ValueError(f"output {path} overlaps output {other_path}")
    glob = _get_hadoop_class(spark, "GlobPattern")
    for input_path in input_paths:
        for expanded_path in _get_hadoop_class(spark, "GlobExpander").expand(
            str(input_path)
        ):
            patterns = _split_path(spark, expanded_path)
            for path, segments in targets:
                if all(
                    pattern == segment or glob(pattern).matches(segment)
                    for pattern, segment in zip(patterns, segments)
                ):
                    raise ValueError(f"output {path} overlaps input {input_path}")


def _split_path(spark: SparkSession, path: str) -> list[str]:
    """Split a path into its file system URI and path segments, resolving local symlinks."""
    uri = _resolve_path(spark, path)[1].toUri()
    scheme, uri_path = uri.getScheme(), uri.getPath()
    if scheme == "file":
        uri_path = os.path.realpath(uri_path)
    return [
        f"{scheme}://{uri.getHost() or uri.getAuthority() or ''}",
        *filter(None, uri_path.split("/")),
    ]
