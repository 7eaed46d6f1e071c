"""Tests that table writes are atomic and that a run deletes only files it created."""

import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flowlake.lake.files import Folder
from flowlake.lake.journal import ConcurrentWriteError, Journal
from flowlake.lake.lease import LeaseHeldError, lease
from flowlake.lake.scratch import ScratchDir, get_shared_folder
from flowlake.lake.table import (
    NULL_PARTITION,
    DatePartition,
    Watermark,
    Table,
    TableSpec,
)
from tests.support.interruptions import unreadable
from tests.support.tables import make_df

COLUMNS = {"key": "string", "at": "timestamp_ntz", "value": "bigint"}
PARTITIONED_SPEC = TableSpec(
    "test", "by_day", COLUMNS, DatePartition("day", "CAST(at AS date)")
)
UNPARTITIONED_SPEC = TableSpec("test", "flat", COLUMNS)


@pytest.fixture
def rows(spark):
    def build_df(*records):
        return make_df(
            spark,
            COLUMNS,
            [(k, day and datetime(2025, 1, day), v) for k, day, v in records],
        )

    return build_df


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), PARTITIONED_SPEC)


def content(df):
    return sorted(
        ((row.key, row.at and row.at.day, row.value) for row in df.collect()), key=str
    )


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == list(COLUMNS.items())
    assert table.create().exists() and table.read().count() == 0


def test_append_matches_columns_by_name(spark, table):
    assert (
        table.append(
            make_df(spark, "value int, extra string, key string", [(1, "x", "a")])
        )
        == 1
    )
    assert content(table.read()) == [("a", None, 1)]


def test_failed_replace_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1, 1), ("b", 2, 2)))
    failing_df = table.read().withColumn(
        "value", F.expr("IF(key = 'b', raise_error('torn'), 9)")
    )
    with pytest.raises(Exception, match="torn"):
        table.replace(failing_df)
    assert content(table.read()) == [("a", 1, 1), ("b", 2, 2)]


def test_reader_has_snapshot_isolation_during_replace(table, rows):
    table.replace(rows(("a", 1, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.lit(2)))
    assert (content(snapshot_df), content(table.read())) == (
        [("a", 1, 1)],
        [("a", 1, 2)],
    )


def test_append_with_watermark_is_idempotent_per_writer(table, rows):
    watermarks = [
        Watermark("one", 0),
        Watermark("one", 0),
        Watermark("other", 0),
        Watermark("one", 2),
        Watermark("one", 1),
    ]
    assert [table.append(rows(("a", 1, 1)), watermark) for watermark in watermarks] == [
        1,
        0,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_merge_moves_rows_across_partitions_and_matches_null_keys(
    spark, tmp_path, rows, spec
):
    table = Table(spark, str(tmp_path), spec)
    table.merge(rows(("a", 1, 1), ("b", 2, 1), (None, None, 1)), ["key"])
    table.merge(rows(("a", 2, 2), (None, 3, 2), ("c", None, 2)), ["key"])
    assert content(table.read()) == [
        ("a", 2, 2),
        ("b", 2, 1),
        ("c", None, 2),
        (None, 3, 2),
    ]


def test_merge_rewrites_only_partitions_with_matched_rows(table, rows):
    table.replace(rows(("a", 1, 1), ("b", 2, 1)))
    day1_folder, day2_folder = table.snapshot().folders
    table.merge(rows(("a", 1, 2), ("c", 2, 2)), ["key"])
    assert (
        day2_folder in table.snapshot().folders
        and day1_folder not in table.snapshot().folders
    )


def test_external_files_are_read_in_place_and_never_modified(table, rows, tmp_path):
    source_dir = tmp_path / "source"
    rows(("a", 1, 1), ("b", None, 1)).write.parquet(str(source_dir))
    files_before = sorted(source_dir.iterdir())
    table.adopt(str(source_dir)).append(rows(("c", 2, 1)))
    assert content(table.read([NULL_PARTITION, "2025-01-02"])) == [
        ("b", None, 1),
        ("c", 2, 1),
    ]
    table.drop_partitions(["2025-01-01"])
    table.vacuum(keep_versions=0)
    assert content(table.read()) == [("b", None, 1), ("c", 2, 1)]
    assert sorted(source_dir.iterdir()) == files_before


def test_conflicting_rewrite_fails_without_committing(spark, tmp_path, rows):
    writer, concurrent_writer = (
        Table(spark, str(tmp_path), UNPARTITIONED_SPEC) for _ in range(2)
    )

    def transform_with_concurrent_write(_):
        concurrent_writer.replace(rows(("winner", 1, 1)))
        return rows(("loser", 1, 1))

    with pytest.raises(ConcurrentWriteError):
        writer.rewrite(transform_with_concurrent_write)
    assert content(writer.read()) == [("winner", 1, 1)]


def test_vacuum_retains_recent_versions_and_folders_from_other_runs(
    spark, tmp_path, rows
):
    Table(spark, str(tmp_path), UNPARTITIONED_SPEC).replace(rows(("a", 1, 1)))
    table = Table(spark, str(tmp_path), UNPARTITIONED_SPEC)
    for value in (2, 3, 4):
        table.replace(rows(("a", 1, value)))
    table.vacuum(keep_versions=2)
    assert len(table.unused_folders()) == 2
    assert [content(table.read(version=v))[0][2] for v in (1, 3, 4)] == [1, 3, 4]


def test_folder_rejects_removal_of_unowned_paths(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    for name in ("theirs", "", f"{folder.fresh_name('mine')}/.."):
        with pytest.raises(PermissionError):
            folder.remove_own(name)


def test_journal_finds_latest_version_for_any_log_length(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for version in range(1, 10):
        Journal(folder, "log").write(version, {})
        assert Journal(folder, "log").latest() == version


def test_scratch_dir_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with ScratchDir(spark) as scratch:
        staged_df, metrics = scratch.stage_measuring(
            spark.range(5), odd="count_if(id % 2 = 1)"
        )
        assert (staged_df.count(), metrics) == (5, {"odd": 2})
        location = Path(scratch.location.removeprefix("file:"))
        assert location.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not location.exists()


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_lease_is_renewed_while_held_and_released_on_exit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with lease(folder, "job", seconds=1.5):
        time.sleep(2)
        with pytest.raises(LeaseHeldError), lease(folder, "job"):
            pass
    with lease(folder, "job"):
        pass


def test_expired_lease_from_killed_run_can_be_acquired(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    Journal(folder, "_leases/job").write(1, {"expires": time.time() - 1})
    with lease(folder, "job"):
        pass


def test_lease_with_wait_blocks_until_available(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    expires_at = time.time() + 1
    Journal(folder, "_leases/job").write(1, {"expires": expires_at})
    with lease(folder, "job", wait=True):
        assert time.time() >= expires_at


def test_append_rebases_onto_concurrent_commit(spark, tmp_path, rows, monkeypatch):
    writer, concurrent_writer = (
        Table(spark, str(tmp_path), UNPARTITIONED_SPEC) for _ in range(2)
    )

    def commit_after_concurrent_append(*args):
        monkeypatch.undo()
        concurrent_writer.append(rows(("first", 1, 1)))
        writer._commit(*args)

    monkeypatch.setattr(writer, "_commit", commit_after_concurrent_append)
    assert writer.append(rows(("second", 1, 1))) == 1
    assert content(writer.read()) == [("first", 1, 1), ("second", 1, 1)]


def test_indexed_merge_reads_only_partitions_with_matching_keys(spark, tmp_path, rows):
    table = Table(
        spark,
        str(tmp_path / "it's a table"),
        replace(PARTITIONED_SPEC, indexed_by="key"),
    )
    table.replace(rows(("old", 1, 1), ("a", 2, 1), (None, None, 1)))
    table.merge(rows(("a", 3, 2), ("b", 3, 2)), ["key"])
    with unreadable(table, ["2025-01-01"]):
        table.merge(rows(("a", 4, 3), (None, 4, 3)), ["key"])
        assert content(table.read_keys(rows(("b", 1, 0), ("new", 1, 0)))) == [
            ("b", 3, 2)
        ]
    assert content(table.read()) == [
        ("a", 4, 3),
        ("b", 3, 2),
        ("old", 1, 1),
        (None, 4, 3),
    ]
