"""Tests for JDBC reads and batch publishing, using an embedded in-process database."""

from datetime import date

import pytest
from parcelmill.sources.jdbc import DatabaseTarget, embedded_database
from parcelmill.sources.targets import FolderTarget
from tests.helpers import failing, rows

EVENTS = [
    ("007 ", date(2024, 1, 31)),
    ("007 ", date(2024, 1, 31)),
    (None, date(2024, 2, 1)),
    ("b", date(2024, 3, 1)),
    ("c", None),
]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def events(database, frame):
    events_df = frame("CODE string, SEEN date", *EVENTS)
    database.write("events", events_df)
    return events_df


@pytest.fixture(params=["database", "folder"])
def target(request, spark, tmp_path):
    if request.param == "folder":
        return FolderTarget(spark, str(tmp_path))
    return DatabaseTarget(request.getfixturevalue("database"))


def test_partitioned_query_does_not_drop_or_duplicate_rows(database, events):
    result_df = database.query("SELECT * FROM events", split_by="seen")
    assert result_df.rdd.getNumPartitions() > 1
    assert rows(result_df) == rows(events)
    assert (
        rows(database.query("SELECT * FROM events WHERE 1 = 0", split_by="seen")) == []
    )


def test_monthly_read_uses_one_partition_per_month(database, events):
    result_df = database.months("events", "seen", [202401, 202402])
    assert result_df.rdd.getNumPartitions() == 2
    assert rows(result_df) == rows(events.filter("SEEN < '2024-03-01'"))


def test_append_is_idempotent_and_skips_empty_batches(target, frame):
    batch = frame(
        "code string, n double, unwanted int", ("007", 1.5), ("007", 1.5), (None, None)
    )
    assert (target.append("t", batch.limit(0), "first"), target.count("t")) == (0, 0)
    batch_names = ["first", "first", "next"]
    appended_counts = [
        target.append("t", batch, name, ["code", "n"]) for name in batch_names
    ]
    assert appended_counts == [3, 0, 3]
    assert (
        rows(target.read("t"), "code", "n") == [(None, None)] * 2 + [("007", 1.5)] * 4
    )
    assert rows(target.read_batch("t", "next")) == rows(batch, "code", "n")


def test_failed_append_writes_no_rows_and_can_be_retried(target, frame):
    batch = frame("n int", (1,), (2,))
    with pytest.raises(Exception, match="stopped"):
        target.append("t", batch.union(failing(batch)), "first")
    assert target.count("t") == 0
    assert target.append("t", batch, "first") == 2


def test_constraint_violation_rolls_back_entire_batch(database, frame):
    database.execute('CREATE TABLE t ("n" INT CHECK ("n" < 99))')
    target = DatabaseTarget(database)
    with pytest.raises(Exception, match="check constraint"):
        target.append("t", frame("n int", *zip(range(100))), "first")
    assert target.count("t") == 0 and not target.holds("t", "first")
    assert rows(
        database.query("SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    ) == [
        ("PUBLISHED_BATCHES",),
        ("T",),
    ]


def test_rows_staged_twice_by_task_retry_are_published_once(
    database, frame, monkeypatch
):
    original_write, repeats = database.write, [2]

    def write_with_one_retry(table, df, mode="error"):
        for _ in range(repeats.pop() if mode == "append" and repeats else 1):
            original_write(table, df, mode)

    monkeypatch.setattr(database, "write", write_with_one_retry)
    target = DatabaseTarget(database)
    assert target.append("t", frame("n int", (1,), (2,)), "first") == 2
    assert not repeats and rows(target.read("t")) == [(1, "first"), (2, "first")]
