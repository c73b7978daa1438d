"""Tests for store commits and scratch space."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, sha2

from shopsift.sources import files, scratch
from shopsift.sources import store as stores
from shopsift.sources.store import Append, Replace, Store, DeleteInsert, upsert
from tests.helpers import settings, collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key long, value string")


@pytest.fixture
def store(spark, tmp_path, rows):
    new_store = Store(spark, str(tmp_path / "a store"))
    new_store.commit(
        {"one": Replace(rows((1, "a"), (1, "b"), (2, "c"))), "two": Append(rows())},
        {"step": 1},
    )
    return new_store


def test_changes_apply_in_order(spark, store, rows):
    store.commit({"one": Append(rows((3, "d")))})
    store.commit(
        {
            "one": DeleteInsert(
                rows((1, ""), (3, "")).select("key"), rows((1, "x"), (1, "y"))
            )
        }
    )
    store.commit({"one": Append(rows((3, "e")))})
    store.commit({"one": upsert(rows((2, None), (4, "f")), "key")}, {"done": True})
    reopened = Store(spark, store.location)
    assert collect_tuples(reopened.read("one")) == [
        (1, "x"),
        (1, "y"),
        (2, None),
        (3, "e"),
        (4, "f"),
    ]
    assert (reopened.version, reopened.notes) == (5, {"step": 1, "done": True})


def test_failed_commit_leaves_store_unchanged(spark, store, rows):
    failing_df = rows((1, "x")).withColumn(
        "value", raise_error("made to fail").cast("string")
    )
    with pytest.raises(PySparkException, match="made to fail"):
        store.commit({"one": Replace(rows()), "two": Append(failing_df)}, {"step": 2})
    reopened = Store(spark, store.location)
    assert (
        reopened.read("one").count(),
        reopened.read("two").count(),
        reopened.notes,
    ) == (3, 0, {"step": 1})


def test_readers_keep_snapshot_and_conflicting_commit_is_rejected(spark, store, rows):
    stale_store = Store(spark, store.location)
    store.commit({"one": Replace(rows())})
    assert stale_store.read("one").count() == 3
    with pytest.raises(FileExistsError):
        stale_store.commit({"one": Replace(rows((9, "z")))})
    assert Store(spark, store.location).read("one").isEmpty()


def test_table_is_compacted_after_many_changes_and_readable_without_unused_folders(
    spark, store, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_FOLDERS", 2)
    for value in "xyz":
        store.commit({"one": upsert(rows((1, value)), "key")})
    unused_folders = [Path(folder).name for folder in store.unused_folders()]
    assert len(unused_folders) == 4
    copy_path = shutil.copytree(
        tmp_path / "a store",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(*unused_folders),
    )
    assert collect_tuples(Store(spark, str(copy_path)).read("one")) == [
        (1, "z"),
        (2, "c"),
    ]


def test_table_is_compacted_only_when_deltas_exceed_base_size(
    spark, store, rows, monkeypatch
):
    monkeypatch.setattr(stores, "FOLDERS_PER_WEIGHING", 2)
    base_df = spark.range(20_000).selectExpr(
        "id AS key", "sha2(string(id), 256) AS value"
    )
    store.commit({"large": Replace(base_df)})
    for updates_df in (
        rows((1, "x")),
        rows((1, "y")),
        base_df.withColumn("value", sha2("value", 512)),
    ):
        store.commit({"large": upsert(updates_df, "key")})
        assert store.unused_folders() == []
    store.commit({"large": upsert(rows((1, "z")), "key")})
    assert len(store.unused_folders()) == 4 and store.read("large").count() == 20_000


def test_rows_are_routed_to_target_tables(store, rows):
    routed_df = rows((7, "one"), (8, "three")).withColumn("table", col("value"))
    store.commit(
        store.route(
            routed_df,
            {"one": ["key", "value"], "two": ["key", "value"], "three": ["key"]},
        )
    )
    assert [
        collect_tuples(store.read(table))[-1:] for table in ("one", "two", "three")
    ] == [[(7, "one")], [], [(8,)]]
    assert store.unused_folders() == [] and store.changed_at("two") == 2


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer(spark)
    first_df = checkpointer.advance(spark.range(3))
    checkpoint_files = first_df.inputFiles()
    assert checkpointer.advance(first_df.union(first_df)).count() == 6 and not any(
        files.exists(spark, path) for path in checkpoint_files
    )


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table three"):
        store.read("three")


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "foreign.txt").write_text("not ours")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            retained_df = scratch.materialize(spark.range(3))
            with scratch.scratch_scope(spark):
                scratch.materialize(spark.range(3))
                assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 2 and (tmp_path / "foreign.txt").exists()
    assert retained_df.count() == 3 and all(
        str(tmp_path) in path for path in retained_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.shopsift.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.scratch_path(spark, "step")


def test_staged_rows_are_written_once_and_replace_table_only_on_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit({"numbers": Replace(spark.range(2))})
    staged = store.stage("numbers", spark.range(5, 6))
    assert collect_tuples(staged.rows) == [(5,)] and collect_tuples(
        store.read("numbers")
    ) == [(0,), (1,)]
    store.commit({"numbers": staged})
    assert collect_tuples(Store(spark, str(tmp_path)).read("numbers")) == [(5,)]
    assert len(list((tmp_path / "numbers").iterdir())) == 2
