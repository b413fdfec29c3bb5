from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerclose.plans.checklist import StepRunner
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import Folder, materialize, resolve_output_folder
from ledgerclose.sources.keyed_table import KeyedTable
from ledgerclose.sources.record_log import RecordLog
from ledgerclose.streaming.settlement import stream_open_items
from tests.support.results import assert_matches_sql, rows

SCHEMA = "key string, value int"


@pytest.fixture
def open_table(spark, output):
    return lambda: KeyedTable(Folder(spark, output), SCHEMA, ["key"], compact_after=2)


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, open_table):
    rng, expected, history = Random(9), {}, []
    assert rows(open_table().read()) == []
    for version in range(8):
        changes = {
            key: rng.randrange(3) for key in rng.sample(["a", "b", "c", "", None], 3)
        }
        table = open_table()
        table.merge(
            version, spark.createDataFrame(changes.items(), SCHEMA), F.col("value") == 0
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        history.append(expected)
        assert sorted(rows(table.read()), key=str) == sorted(expected.items(), key=str)
    assert [commit["version"] for commit in table.commits if commit["is_snapshot"]] == [
        0,
        3,
        6,
    ]
    assert dict(rows(table.read(version=4))) == history[4]


def test_merge_is_atomic_and_idempotent_per_version(spark, open_table, stop_at):
    def run_merge(version, value):
        open_table().merge(version, spark.sql(f"select 'a' as key, {value} as value"))

    run_merge(0, 1)
    with stop_at("changes/version=1"):
        run_merge(1, 2)
    assert rows(open_table().read()) == [("a", 1)]
    run_merge(1, 3)
    run_merge(1, 4)
    assert rows(open_table().read()) == [("a", 3)]


def test_concurrent_writer_cannot_overwrite_log_record(spark, output):
    first_writer = RecordLog(Folder(spark, output))
    second_writer = RecordLog(Folder(spark, output))
    first_writer.append(writer="one")
    with pytest.raises(FileExistsError):
        second_writer.append(writer="other")
    assert list(RecordLog(Folder(spark, output))) == [{"writer": "one"}]


def test_step_reruns_only_if_incomplete_or_inputs_changed(spark, output, stop_at):
    def run_step(year, value):
        return rows(
            StepRunner(Folder(spark, output), year=year).step(
                "data", spark.range(value, value + 1)
            )
        )

    with stop_at("data"):
        run_step(2025, 1)
    assert run_step(2025, 2) == run_step(2025, 3) == [(2,)]
    assert run_step(2026, 4) == [(4,)]
    statuses = [
        record["status"] for record in RecordLog(Folder(spark, output) / "steps")
    ]
    assert statuses == [
        "started",
        "failed",
        "started",
        "finished",
        "started",
        "finished",
    ]


def test_output_folder_must_be_empty_or_owned_by_job(spark, tmp_path, output):
    resolve_output_folder(spark, output, "one_job").write("data", spark.range(1))
    assert resolve_output_folder(spark, output, "one_job").has("data")
    for non_empty_dir in (output, str(tmp_path)):
        with pytest.raises(ValueError, match="neither empty nor"):
            resolve_output_folder(spark, non_empty_dir, "another_job")


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_source_tables_are_readable_in_each_format(
    spark, awkward_books, output, file_format
):
    items_df = Books(spark, awkward_books)["subledger_items"]
    Folder(spark, output).write(
        f"subledger_items.{file_format}", items_df, file_format=file_format
    )
    assert rows(Books(spark, output)["subledger_items"]) == rows(items_df)
    assert_matches_sql(
        stream_open_items(spark, output).toArrow(), stream_open_items, awkward_books
    )
    with pytest.raises(FileNotFoundError, match="parties"):
        Books(spark, output)["parties"]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(file.removeprefix("file:")).is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
        for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_output_folder(mock_spark, None, "job")
