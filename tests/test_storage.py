"""Tests for text sources, path validation, model persistence and stored tables. All log lines are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.samples import line
from tests.test_jobs import get_file_mtimes, stopping
from topicloom.model import LdaSettings, TopicModel
from topicloom.operators.numbering import index_lines
from topicloom.session import clone_session, create_local_dataframe
from topicloom.sources.logs import LineCounts, LogSource, MalformedLinesError
from topicloom.sources.models import (
    InvalidModelError,
    build_catalog_path,
    load_attachment,
    load_model,
    save_model,
    get_weights_folder,
)
from topicloom.storage import stored_table
from topicloom.storage.files import check_no_path_overlap
from topicloom.storage.scratch import get_scratch_root
from topicloom.storage.stored_table import StoredTable

SETTINGS = LdaSettings(num_topics=2, alpha=1 + 1 / 3, beta=1.1, num_terms=8)
VALID_ROWS = [(0, [0.1 + 0.2, 0.0]), (7, [1e-300, 1e300])]


def make_model(spark, rows, settings=SETTINGS):
    terms, weights = zip(*rows)
    return TopicModel(
        settings,
        create_local_dataframe(
            spark, "term long, weights array<double>", term=terms, weights=weights
        ),
    )


def test_reads_text_from_files_directories_globs_and_path_lists(spark, tmp_path):
    (tmp_path / "a" / "deep").mkdir(parents=True)
    (tmp_path / "b").mkdir()
    (tmp_path / "a" / "part-0").write_bytes(b"one\r\ntwo\n\nbad\xffbyte")
    (tmp_path / "a" / "deep" / "part-1").write_text("deep\n")
    (tmp_path / "b" / "part-2.gz").write_bytes(gzip.compress(b"packed\n"))

    def read_sorted_lines(path):
        return sorted(
            text
            for (text,) in collect_rows(
                LogSource.open(spark, path).lines.select("line")
            )
        )

    first_file_lines = ["", "bad�byte", "one", "two"]
    assert read_sorted_lines(f"{tmp_path}/a/part-0") == first_file_lines
    assert read_sorted_lines(f"{tmp_path}/a") == sorted([*first_file_lines, "deep"])
    assert read_sorted_lines(f"{tmp_path}/{{a,b}}/part-*") == sorted(
        [*first_file_lines, "packed"]
    )
    assert read_sorted_lines(f"{tmp_path}/a/deep,{tmp_path}/b") == ["deep", "packed"]


def test_text_lines_are_indexed_in_input_order_regardless_of_file_splits(
    spark, tmp_path
):
    for file_index in range(3):
        (tmp_path / f"log-{file_index}").write_text(
            "".join(f"{200 * file_index + line_index}\n" for line_index in range(200))
        )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "150",
        "spark.sql.files.openCostInBytes": "1",
    }
    session = clone_session(spark, small_split_conf)
    lines_df = LogSource.from_text(session, str(tmp_path)).pinned().lines
    indexed_df = (
        index_lines(lines_df).join(lines_df, "record_id").select("record_index", "line")
    )
    assert sorted(collect_rows(indexed_df)) == [
        (record_index, str(record_index)) for record_index in range(600)
    ]
    assert sorted(collect_rows(lines_df.drop("file_path"))) == [
        (n, n % 200 + 1, str(n)) for n in range(600)
    ]


def test_parquet_directory_is_read_as_table_regardless_of_name(spark, tmp_path):
    pq.write_table(
        pa.table({"record_id": [7], "line": [line("a")]}),
        tmp_path / "part-0.snappy.parquet",
    )
    assert collect_rows(
        LogSource.open(spark, str(tmp_path)).records().select("record_id", "keywords")
    ) == [(7, ["a"])]


def test_line_validation_overwrites_quarantine_or_raises(spark, tmp_path):
    (tmp_path / "dirty").write_text(f"{line('a')}\nshort\n\n")
    (tmp_path / "clean").write_text(f"{line('a')}\n")
    dirty_source, clean_source = (
        LogSource.from_text(spark, str(tmp_path / name)) for name in ("dirty", "clean")
    )
    quarantine_path = str(tmp_path / "quarantine")
    assert dirty_source.screen(quarantine_path) == LineCounts(n_lines=3, n_malformed=2)
    assert dict(
        collect_rows(spark.read.parquet(quarantine_path).select("line", "reason"))
    ) == {"": "blank", "short": "short"}
    assert (
        clean_source.screen(quarantine_path)
        == clean_source.screen(None)
        == LineCounts(n_lines=1, n_malformed=0)
    )
    assert spark.read.parquet(quarantine_path).isEmpty()
    with pytest.raises(MalformedLinesError, match="2 lines have no field 18.*dirty"):
        dirty_source.screen(None)


@pytest.mark.parametrize(
    ("source", "output", "overlaps"),
    [
        ("logs", "logs", True),
        ("logs/", "x/../logs/out", True),
        ("logs/day/part-0", "logs", True),
        ("logs/*/part-*", "logs/out", True),
        ("{other/x,logs}/day", "logs", True),
        ("link/day", "logs", True),
        ("logs", "logs-enriched", False),
        ("logs/2024-*/part-*", "logs/out", False),
    ],
)
def test_output_paths_must_not_overlap_inputs(
    spark, tmp_path, source, output, overlaps
):
    (tmp_path / "logs").mkdir()
    (tmp_path / "link").symlink_to(tmp_path / "logs")
    arguments = spark, [f"{tmp_path}/{source}"], [f"file://{tmp_path}/{output}", None]
    if overlaps:
        with pytest.raises(ValueError, match="overlaps input"):
            check_no_path_overlap(*arguments)
    else:
        check_no_path_overlap(*arguments)


def test_output_paths_must_not_overlap_each_other(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps output"):
        check_no_path_overlap(spark, [], [f"{tmp_path}/out", f"{tmp_path}/out/model"])


def test_saved_model_round_trips_and_overwrites_existing_model(spark, tmp_path):
    path = str(tmp_path / "new" / "folders" / "model")
    save_model(
        make_model(spark, [(5, [1.0, 2.0, 3.0])], LdaSettings(3, 2, 2)),
        path,
        attachments={"old": spark.range(1)},
    )
    save_model(
        make_model(spark, VALID_ROWS), path, attachments={"extra": spark.range(2)}
    )
    loaded_model = load_model(spark, path, num_topics=2)
    assert (loaded_model.settings, sorted(collect_rows(loaded_model.weights))) == (
        SETTINGS,
        VALID_ROWS,
    )
    assert load_attachment(spark, path, "extra").count() == 2
    with pytest.raises(InvalidModelError, match="has no old"):
        load_attachment(spark, path, "old")
    with pytest.raises(ValueError, match="has 2 topics, not 3"):
        load_model(spark, path, num_topics=3)
    with pytest.raises(ValueError, match="overlaps"):
        save_model(loaded_model, path)
    with pytest.raises(FileExistsError, match="not a model folder"):
        save_model(make_model(spark, VALID_ROWS), str(tmp_path / "new"))


@pytest.mark.parametrize(
    ("row", "problem"),
    [
        ((8, [1.0, 1.0]), "outside"),
        ((-1, [1.0, 1.0]), "outside"),
        ((None, [1.0, 1.0]), "outside"),
        ((0, [1.0, 1.0]), "repeated"),
        ((1, [1.0]), "finite non-negative"),
        ((1, None), "finite non-negative"),
        ((1, [1.0, None]), "finite non-negative"),
        ((1, [1.0, -1.0]), "finite non-negative"),
        ((1, [1.0, float("nan")]), "finite non-negative"),
        ((1, [1.0, float("inf")]), "finite non-negative"),
    ],
)
def test_invalid_weights_are_rejected_on_save_and_load(spark, tmp_path, row, problem):
    rows = [VALID_ROWS[0], row]
    with pytest.raises(InvalidModelError, match=problem):
        save_model(make_model(spark, rows), str(tmp_path / "refused"))
    assert not (tmp_path / "refused").exists()
    save_model(
        TopicModel(SETTINGS, make_model(spark, VALID_ROWS).weights.coalesce(1)),
        str(tmp_path / "model"),
    )
    weights_dir = get_weights_folder(spark, str(tmp_path / "model"))
    pq.write_table(
        make_model(spark, [VALID_ROWS[0], row]).weights.toArrow().slice(1),
        f"{weights_dir}/more.parquet",
    )
    with pytest.raises(InvalidModelError, match=problem):
        load_model(spark, str(tmp_path / "model"))


def test_load_rejects_partially_written_model(spark, tmp_path):
    complete_dir = tmp_path / "whole"
    partial_dir = tmp_path / "half"
    save_model(make_model(spark, VALID_ROWS), str(complete_dir))
    weights_dir = partial_dir / Path(get_weights_folder(spark, str(complete_dir))).name
    weights_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"term": [0], "weights": [[1.0, 1.0]]}), weights_dir / "part-0.parquet"
    )
    with pytest.raises(InvalidModelError, match="no complete model"):
        load_model(spark, str(partial_dir))
    for manifest in complete_dir.glob("*.json"):
        (partial_dir / manifest.name).write_text(manifest.read_text())
    with pytest.raises(InvalidModelError, match="saved with 2 terms but has 1"):
        load_model(spark, str(partial_dir))


def test_save_does_not_overwrite_directory_of_log_part_files(spark, tmp_path):
    (tmp_path / "part-00000").write_text(line("a"))
    (tmp_path / "_SUCCESS").touch()
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="not a model folder"):
        save_model(make_model(spark, VALID_ROWS), str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_or_empty_save_preserves_existing_model(spark, tmp_path):
    path = str(tmp_path)
    new_model = make_model(spark, VALID_ROWS[:1])
    save_model(
        make_model(spark, VALID_ROWS), path, attachments={"extra": spark.range(2)}
    )
    for injected_failure in (
        stopping(
            DataFrameWriter, "parquet", lambda _, output_dir: "/extra-" in output_dir
        ),
        stopping(
            DataFrameWriter, "parquet", lambda _, output_dir: "/part-" in output_dir
        ),
        stopping(stored_table, "write_json"),
    ):
        with injected_failure:
            save_model(new_model, path, attachments={"extra": spark.range(3)})
    with pytest.raises(InvalidModelError, match="has no terms"):
        save_model(TopicModel(SETTINGS, new_model.weights.limit(0)), path)
    assert sorted(collect_rows(load_model(spark, path).weights)) == VALID_ROWS
    assert load_attachment(spark, path, "extra").count() == 2
    save_model(new_model, path)
    assert collect_rows(load_model(spark, path).weights) == VALID_ROWS[:1]


def test_loads_model_from_catalog(spark, odd):
    assert load_model(
        spark, build_catalog_path(odd.folder, "coarse")
    ).settings == LdaSettings.with_default_priors(3)
    with pytest.raises(ValueError, match="no model 'other'"):
        load_model(spark, build_catalog_path(odd.folder, "other"))


def test_commit_is_atomic_and_writer_cleans_up_only_its_own_stale_parts(
    spark, tmp_path
):
    StoredTable(spark, str(tmp_path)).commit(spark.range(1), {"step": 1})
    table = StoredTable(spark, str(tmp_path))
    (preexisting_part,) = table.parts
    with pytest.raises(Exception, match="stop"):
        table.commit(
            spark.range(5).select(F.coalesce(F.raise_error("stop"), "id").alias("id")),
            {"step": 2},
        )
    reopened_table = StoredTable(spark, str(tmp_path))
    assert (reopened_table.notes, reopened_table.read().count()) == ({"step": 1}, 1)
    for num_rows in (2, 3, 4):
        table.commit(spark.range(num_rows), {"step": num_rows})
    table.tidy()
    assert {path.name for path in tmp_path.glob("part-*")} == {
        preexisting_part,
        *table.parts,
    }
    assert StoredTable(spark, str(tmp_path)).notes == {"step": 4}


def test_conflicting_commit_fails_instead_of_overwriting(spark, tmp_path):
    stale_writer = StoredTable(spark, str(tmp_path))
    concurrent_writer = StoredTable(spark, str(tmp_path))
    concurrent_writer.commit(spark.range(1), {})
    with pytest.raises(FileExistsError, match="another writer"):
        stale_writer.commit(spark.range(2), {})
    stale_writer.tidy()
    assert StoredTable(spark, str(tmp_path)).read().count() == 1


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    # Stub a SparkSession running on a cluster.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
