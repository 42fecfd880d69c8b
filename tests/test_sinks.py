"""Tests for scratch directories, catalog tables, writing named files and reading numbered lines."""

import os
from types import SimpleNamespace

import pytest

from salesmart.session import default_settings
from salesmart.sinks.catalog import (
    Database,
    find_superseded_versions,
    with_column_comments,
)
from salesmart.sinks.files import write_named_files
from salesmart.sinks.folders import HadoopFolder
from salesmart.sinks.workspace import get_shared_root, store
from salesmart.sources.lines import read_lines
from salesmart.sources.tables import create_literal_df
from tests.compare import assert_rows_equal


def session_stub(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_root_uses_configured_checkpoint_dir():
    assert (
        get_shared_root(
            session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_shared_root_falls_back_to_local_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session_stub("yarn", {}))
    assert os.path.isdir(get_shared_root(session_stub("local[2]", {})))


def test_replace_preserves_table_on_failure_and_existing_readers_on_success(
    spark, tmp_path
):
    database = Database(spark, "replacing", tmp_path / "it's here")
    original = database.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        database.replace("numbers", spark.range(5).selectExpr("1 div (id - 3) AS id"))
    assert_rows_equal(database.table("numbers"), [(0,), (1,)])
    database.replace("numbers", database.table("numbers").selectExpr("id + 10 AS id"))
    assert_rows_equal(spark.sql("SELECT * FROM replacing.numbers"), [(10,), (11,)])
    assert_rows_equal(original, [(0,), (1,)])


def test_process_deletes_only_its_own_superseded_versions_and_lists_remaining(
    spark, tmp_path
):
    (tmp_path / "numbers/0000000001").mkdir(parents=True)
    database = Database(spark, "versioned", tmp_path)
    for count in range(1, 5):
        database.replace("numbers", spark.range(count))
    assert (database.root / "numbers").version_numbers() == [
        1,
        4,
        5,
    ] and database.table("numbers").count() == 4
    assert [
        int(version.name) for version in find_superseded_versions(database.root)
    ] == [1, 4]


def test_replace_updates_schema_and_comments_in_catalog(spark, tmp_path):
    database = Database(spark, "described", tmp_path)
    database.replace("things", spark.range(1))
    column_comments = {"name": "What it's called."}
    database.replace(
        "things",
        with_column_comments(spark.sql("SELECT 'a' AS name"), column_comments),
        "All.",
    )
    assert spark.catalog.getTable("described.things").description == "All."
    assert {
        c.name: c.description for c in spark.catalog.listColumns("described.things")
    } == column_comments


def test_outputs_are_marked_complete_when_success_markers_are_disabled(spark, tmp_path):
    with default_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        Database(spark, "unmarked", tmp_path).replace("numbers", spark.range(1))
        store(spark.range(1), str(tmp_path / "dataset"))
    assert (
        HadoopFolder(spark, tmp_path / "numbers").current_version()
        and HadoopFolder(spark, tmp_path / "dataset").is_complete()
    )


def test_replace_does_not_drop_existing_managed_table(spark, tmp_path):
    database = Database(spark, "managed", tmp_path)
    spark.range(3).write.saveAsTable("managed.theirs")
    with pytest.raises(ValueError, match="not an external table"):
        database.replace("theirs", spark.sql("SELECT 'a' AS name"))
    assert spark.table("managed.theirs").count() == 3


def test_named_files_are_complete_and_ordered_when_written_by_multiple_tasks(
    spark, tmp_path
):
    line_counts = {"big.csv": 3000, ".hidden": 2, "_a b+%41:/é$.csv": 1}
    lines = [
        ("part", name, n, f"línea {n}")
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    df = create_literal_df(
        spark,
        reversed(lines),
        "folder string, file_name string, line_no bigint, line_text string",
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "5000",
    }
    with default_settings(spark, settings):
        write_named_files(
            df, ["line_no"], f"{tmp_path}/a b/part", encoding="ISO-8859-1"
        )
        assert_rows_equal(
            read_lines(spark, f"{tmp_path}/a b", {"part": "ISO-8859-1"}), lines
        )
    assert (tmp_path / "a b/part/big.csv").read_text("latin-1") == "".join(
        f"línea {n}\n" for n in range(1, 3001)
    )


def test_read_lines_preserves_empty_lines_and_carriage_returns_in_single_file(
    spark, tmp_path
):
    # The last byte is intentionally invalid UTF-8.
    (tmp_path / "Wanted.csv").write_bytes(b"a\r\n\nb\rc\n\xff")
    (tmp_path / "Other.csv").write_text("ignored")
    expected = [
        ("Wanted", "Wanted.csv", n, text)
        for n, text in enumerate(["a\r", "", "b\rc", "�"], start=1)
    ]
    assert_rows_equal(read_lines(spark, str(tmp_path), {"Wanted": "UTF-8"}), expected)
