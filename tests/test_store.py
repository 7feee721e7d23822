from __future__ import annotations

import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from blotter.concurrency import run_concurrently
from blotter.schema import AREA, WEAPON
from blotter.sources.folders import create_unique_folder, remove_if_owned
from blotter.sources.parquet import write_table
from blotter.sources.scratch import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    get_shared_root,
)
from blotter.sources.store import TableStore
from tests.support import to_multiset, frame


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), [AREA, WEAPON])


def test_new_store_has_empty_tables_with_declared_schemas(store):
    assert store.read(AREA).dtypes == list(AREA.columns.items())
    assert store.read(AREA).isEmpty()


def test_publish_is_atomic_and_preserves_previous_versions(spark, store):
    draft = store.draft()
    draft.append(AREA, frame(spark, AREA, [(1, "North")]))
    draft.replace(WEAPON, frame(spark, WEAPON, [(2, "Cord"), (3, None)]))
    assert TableStore(spark, store.root, [AREA, WEAPON]).read(AREA).isEmpty()
    draft.publish("both")
    reopened = TableStore(spark, store.root, [AREA, WEAPON])
    assert to_multiset(reopened.read(AREA)) == to_multiset([(1, "North")])
    assert reopened.latest.rows_after == {"area": 1, "weapon": 2}
    assert reopened.read(WEAPON, reopened.version(0)).isEmpty()


def test_publish_fails_on_write_conflict(spark, store):
    stale_draft = TableStore(spark, store.root, [AREA, WEAPON]).draft()
    store.draft().publish("first")
    with pytest.raises(FileExistsError):
        stale_draft.publish("second")
    assert store.version(1).label == "first"


def test_opening_store_with_mismatched_tables_fails(spark, store):
    with pytest.raises(ValueError, match="other tables"):
        TableStore(spark, store.root, [AREA])


def test_cleanup_reports_and_preserves_folders_owned_by_another_process(
    spark, store, tmp_path
):
    unowned_dir = tmp_path / "staging" / "load-of-another-process"
    unowned_dir.mkdir(parents=True)
    create_unique_folder(spark, f"{store.root}/staging", "load")
    store.draft()
    assert store.clear_leftovers() == [f"{store.root}/staging/{unowned_dir.name}"]
    assert list((tmp_path / "staging").iterdir()) == [unowned_dir]
    assert not list((tmp_path / "data").iterdir())


def test_orphaned_folders_are_still_reported_after_later_publish(
    spark, store, monkeypatch
):
    store.draft().stage({AREA: frame(spark, AREA, [(1, "North")])})
    orphaned_paths = store.leftovers()
    monkeypatch.setattr("blotter.sources.folders._made_here", set())
    draft = store.draft()
    draft.append(AREA, frame(spark, AREA, [(2, "South")]))
    draft.publish("restart")
    assert store.clear_leftovers() == orphaned_paths and len(orphaned_paths) == 2
    assert to_multiset(store.read(AREA)) == to_multiset([(2, "South")])


def test_user_supplied_folder_is_never_removed_or_overwritten(spark, tmp_path):
    write_table(frame(spark, AREA, [(1, "North")]), str(tmp_path), AREA)
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(frame(spark, AREA, []), str(tmp_path), AREA)
    assert not remove_if_owned(spark, str(tmp_path))
    assert (tmp_path / "stored_area.parquet").exists()


def test_scratch_folders_are_under_shared_root(spark):
    assert Path(resolve_output_folder(spark)).parent == Path(get_shared_root(spark))


def test_scratch_scope_removes_only_in_scope_files_across_threads(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = run_concurrently(spark, write_scratch_file, write_scratch_file)
        assert all(file.exists() for file in scoped_files)
    assert [file.exists() for file in (unscoped_file, *scoped_files)] == [
        True,
        False,
        False,
    ]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_actions_run_concurrently_and_failure_is_raised_after_all_complete(spark):
    barrier = threading.Barrier(2, timeout=30)
    completed = []

    def fail():
        barrier.wait()
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, fail, lambda: completed.append(barrier.wait()))
    assert len(completed) == 1
