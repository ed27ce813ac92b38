"""Tests for table store commits and the shared checkpoint directory."""

import shutil

import pytest

from ladderflow.session import materialize
from ladderflow.sources.store import ConcurrentCommitError, TableStore
from ladderflow.sources.warehouse import Warehouse
from ladderflow.streaming import live_tables
from tests.comparing import assert_same_rows

ID_SCHEMA = {"id": "bigint"}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store+%20"))


def test_writes_are_not_visible_until_committed(spark, store):
    staged_folders = store.write("numbers", spark.range(3))
    assert store.current("numbers", ID_SCHEMA).count() == 0
    store.commit(store.snapshot(), append={"numbers": staged_folders})
    assert (
        store.current("numbers", ID_SCHEMA).count()
        == store.snapshot().row_count("numbers")
        == 3
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    first_snapshot = store.commit(
        store.snapshot(), append={"numbers": store.write("numbers", spark.range(3))}
    )
    snapshot_df = store.current("numbers")
    store.commit(
        first_snapshot, replace={"numbers": store.write("numbers", spark.range(5))}
    )
    assert (snapshot_df.count(), store.current("numbers").count()) == (3, 5)
    assert store.superseded_folders() == list(first_snapshot.folders("numbers"))


def test_uncommitted_write_is_superseded_only_after_later_commit(spark, store):
    first_snapshot = store.commit(store.snapshot(), replace={"numbers": {}})
    uncommitted_folders = store.write("numbers", spark.range(3))
    assert store.superseded_folders() == []
    store.commit(
        first_snapshot, append={"numbers": store.write("numbers", spark.range(3))}
    )
    assert store.superseded_folders() == list(uncommitted_folders)


def test_copied_store_reads_files_from_new_location(spark, store, tmp_path):
    store.commit(
        store.snapshot(), append={"numbers": store.write("numbers", spark.range(3))}
    )
    copy_path = shutil.copytree(store.location.removeprefix("file:"), tmp_path / "copy")
    df = TableStore(spark, str(copy_path)).current("numbers")
    assert df.count() == 3 and all("/copy/" in file for file in df.inputFiles())


def test_commit_from_stale_snapshot_raises_conflict(store):
    base_snapshot = store.snapshot()
    store.commit(base_snapshot, state={"writer": "first"})
    with pytest.raises(ConcurrentCommitError):
        store.commit(base_snapshot, state={"writer": "second"})
    assert store.snapshot().state == {"writer": "first"}


def test_latest_version_tracks_each_commit(store):
    for version in range(19):
        assert store.latest_version() == version
        store.commit(store.snapshot())


def test_finds_folders_containing_matching_rows(spark, store):
    low_id_folders = store.write("numbers", spark.range(3))
    high_id_folders = store.write("numbers", spark.range(3, 6))
    assert (
        store.folders_holding(
            low_id_folders | high_id_folders, ID_SCHEMA, spark.range(5, 9)
        )
        == high_id_folders
    )


def test_reading_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).tables()


def test_live_table_compaction_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_tables, "_MAX_FOLDERS", 2)
    table = live_tables.LiveTable(spark, str(tmp_path))
    table.create_if_absent(
        {"id": "bigint", "step": "int", live_tables.WITHDRAWN: "boolean"}, ["id"]
    )
    for step in range(4):
        table.upsert(
            spark.range(step, 5).selectExpr(
                "id", f"{step} AS step", "id = 1 AND step = 1 AS is_withdrawn"
            )
        )
    assert_same_rows(table.rows().collect(), [(0, 0), (2, 2), (3, 3), (4, 3)])
    assert len(table.snapshot().folders("changes")) == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        f"{checkpoint_dir}/" in file
        for file in materialize(spark.range(3)).inputFiles()
    )
