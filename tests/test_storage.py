"""Tests for the table store, backups, upserts, catalog tables and scratch storage."""

from functools import partial
from pathlib import Path
from threading import Event
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, floor

from parcelmill.operators.aggregates import merge_partial_sums
from parcelmill.operators.rows import latest_per_key
from parcelmill.session import run_concurrently
from parcelmill.sources import backups, catalog, parquet, scratch
from parcelmill.sources.keyed import KeyedTable
from parcelmill.sources.store import TableStore
from tests.helpers import (
    LARGE_DATA_CONFIG,
    configured,
    failing,
    get_physical_plan,
    rows,
)


@pytest.fixture
def numbers(frame):
    return lambda *values: frame("n long", *zip(values))


def doubled(df):
    return df.withColumn("n", col("n") * 2)


def test_table_can_be_overwritten_from_its_own_data(store, numbers):
    original_df = store.replace("t", numbers(1, 2))
    store.replace("t", doubled(original_df))
    assert rows(TableStore(store.spark, store.root).read("t")) == [(2,), (4,)]
    assert rows(original_df) == [(1,), (2,)]


def test_failed_write_leaves_table_unchanged(store, numbers):
    store.replace("t", numbers(1), {"step": 1})
    for name in ("t", "new"):
        with pytest.raises(Exception, match="stopped"):
            store.replace(name, failing(numbers(2, 3)), {"step": 2})
    assert (rows(store.read("t")), store.note("t")) == ([(1,)], {"step": 1})
    with pytest.raises(FileNotFoundError, match="'new'"):
        store.read("new")


def test_version_listing_ignores_uncommitted_and_unrelated_files(store, numbers):
    versions_dir = Path(store.root, "t", "_versions")
    versions_dir.mkdir(parents=True)
    for name in (".draft-left-behind", "0000000001.json~", "notes.json"):
        (versions_dir / name).write_text("{")
    assert not store.exists("t")
    assert rows(store.replace("t", numbers(1))) == [(1,)]


def test_empty_table_preserves_schema(store, numbers):
    assert store.replace("t", numbers()).dtypes == [("n", "bigint")]
    assert store.version("t").shape == (0, 1)


def test_stored_folders_are_plain_parquet(spark, store, numbers):
    store.append("t", numbers(1), "first")
    store.append("t", numbers(2), "second")
    assert rows(spark.read.parquet(*store.folders("t"))) == [(1,), (2,)]


def test_concurrent_appends_are_all_committed(spark, store, numbers):
    run_concurrently(
        spark, *(partial(store.append, "t", numbers(n), f"part {n}") for n in range(8))
    )
    assert rows(store.read("t")) == list(zip(range(8)))


def test_append_rejects_schema_mismatch(store, numbers, frame):
    store.append("t", numbers(1), "first")
    with pytest.raises(ValueError, match="n:string"):
        store.append("t", frame("n string", ("x",)), "second")


def test_replace_slices_overwrites_or_clears_only_listed_partitions(store, numbers):
    partition_expr = floor(col("n") / 10)
    store.replace_slices("t", numbers(11, 21, 31), partition_expr, [1, 2, 3])
    untouched_partition = store.version("t").parts["1"]
    store.replace_slices("t", numbers(19, 22, 23), partition_expr, [2, 3])
    assert rows(store.read("t")) == [(11,), (22,), (23,)]
    assert store.version("t").parts["1"] == untouched_partition


def test_row_count_falls_back_to_files_when_observation_times_out(
    store, numbers, monkeypatch
):
    def blocking_get(observation):
        unblock_event.wait()
        return {"value": None}

    unblock_event = Event()
    monkeypatch.setattr(Observation, "get", property(blocking_get))
    monkeypatch.setattr(parquet, "_PATIENCE_SECONDS", 0.1)
    store.replace("whole", numbers(1, 2))
    store.replace_slices("sliced", numbers(1, 1), col("n"), [1, 2])
    unblock_event.set()
    assert store.version("whole").rows == 2
    assert [part.rows for part in store.version("sliced").parts.values()] == [2, 0]


def test_copy_is_unaffected_by_later_writes_to_source(store, numbers):
    store.replace("t", numbers(1))
    store.copy("t", "copy")
    store.replace("t", numbers(2))
    assert rows(store.read("copy")) == [(1,)]


def test_rewrite_and_restore_are_idempotent(store, numbers):
    store.replace("t", numbers(1, 1))
    for _ in range(2):
        assert rows(backups.rewrite_with_backup(store, "t", doubled)) == [(2,), (2,)]
        assert rows(store.read("t_old")) == [(1,), (1,)]
    for _ in range(2):
        backups.restore_backups(store, ["t"], "_rv")
        assert (rows(store.read("t")), rows(store.read("t_rv"))) == (
            [(1,), (1,)],
            [(2,), (2,)],
        )


def test_failed_rewrite_preserves_table_and_backup(store, numbers):
    store.replace("t", numbers(1))
    with pytest.raises(Exception, match="stopped"):
        backups.rewrite_with_backup(store, "t", failing)
    assert rows(store.read("t")) == rows(store.read("t_old")) == [(1,)]


def test_rebuilt_table_is_not_rewritten_from_stale_backup(store, numbers):
    for value in (1, 5):
        store.replace("t", numbers(value))
        assert rows(backups.rewrite_with_backup(store, "t", doubled)) == [(2 * value,)]


def test_restore_changes_nothing_if_any_backup_is_missing(store, numbers):
    store.replace("t", numbers(1))
    store.replace("other", numbers(1))
    backups.rewrite_with_backup(store, "t", doubled)
    with pytest.raises(FileNotFoundError, match="other"):
        backups.restore_backups(store, ["t", "other"], "_rv")
    assert rows(store.read("t")) == [(2,)] and not store.exists("t_rv")


def test_upsert_skips_replayed_batch_and_rejects_older_batch(store, frame):
    totals = KeyedTable(
        store, "t", ["key"], lambda df: merge_partial_sums([df], ["key"])
    )
    batch = frame("key string, n long", (None, 1))
    for batch_id in (0, 1, 1):
        totals.upsert(batch, batch_id)
    assert rows(store.read("t")) == [(None, 2)]
    with pytest.raises(ValueError, match="cannot go back"):
        totals.upsert(batch, 0)


def test_upsert_deduplicates_by_key_and_rewrites_only_affected_partitions(store, frame):
    keep_max = partial(latest_per_key, keys=["key"], order=["n"])
    table = KeyedTable(store, "t", ["key"], keep_max, sliced_by=floor(col("key") / 10))
    table.upsert(frame("key int, n int", *[(key, 5) for key in range(30)]))
    before = store.version("t").parts
    for _ in range(2):
        table.upsert(frame("key int, n int", *[(n, n) for n in range(10)]))
        assert rows(store.read("t")) == [
            (key, max(key, 5) if key < 10 else 5) for key in range(30)
        ]
    assert [
        key for key, part in store.version("t").parts.items() if part != before[key]
    ] == ["0"]


def test_failed_or_empty_upsert_leaves_table_intact(store, numbers):
    table = KeyedTable(store, "t", ["n"])
    table.upsert(numbers())
    assert store.read("t").dtypes == [("n", "bigint")]
    table.upsert(numbers(1, None))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing(numbers(2)))
    table.upsert(numbers(None))
    assert rows(store.read("t")) == [(None,), (1,)]


def test_bucketed_table_is_replaced_and_aggregates_without_shuffle(
    spark, numbers, tmp_path
):
    old_files = catalog.replace_table(
        numbers(1), "bucketed", ["n"], str(tmp_path), 2
    ).inputFiles()
    bucketed_df = catalog.replace_table(
        numbers(2, 3), "bucketed", ["n"], str(tmp_path), 2
    )
    assert rows(spark.sql("SELECT n FROM bucketed")) == [(2,), (3,)]
    assert rows(spark.read.parquet(*old_files)) == [(1,)]
    with configured(spark, LARGE_DATA_CONFIG):
        assert "Exchange" not in get_physical_plan(bucketed_df.groupBy("n").count())


def test_replace_table_rejects_managed_table(spark, numbers, tmp_path):
    numbers(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="delete its data"):
        catalog.replace_table(numbers(2), "managed", ["n"], str(tmp_path))
    assert rows(spark.table("managed")) == [(1,)]


def test_materialize_writes_to_checkpoint_dir(spark, numbers):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in scratch.materialize(numbers(1)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark, store, numbers):
    outer_df = scratch.materialize(numbers(1))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: scratch.materialize(numbers(2)))
        stored_df = store.replace("t", scoped_df)
        files = scoped_df.inputFiles()
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert (rows(outer_df), rows(stored_df)) == ([(1,)], [(2,)])


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert (
        Path(scratch.scratch_folder(make_stub_session("local[2]"))).parents[1].is_dir()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(make_stub_session("yarn"))
