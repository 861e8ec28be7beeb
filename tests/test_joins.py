"""Tests for lookup joins and account exclusions, with and without key skew."""

import pytest
from pyspark.sql.functions import col, when

from parcelmill.operators import joins
from tests.helpers import (
    LARGE_DATA_CONFIG,
    configured,
    largest_partition_share,
    get_physical_plan,
    rows,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and a third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    return spark.range(6000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def table(frame):
    """Return a lookup table whose key type is narrower than the fact table's.

    It has two rows for the hot key and one row each for half of the other keys.
    """
    return frame(
        "key int, label string", (0, "a"), (None, "b"), *[(k, "c") for k in range(3000)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, facts, table, how):
    with configured(spark, LARGE_DATA_CONFIG):
        joined_df = joins.lookup_join(facts, table, ["key"], how)
        assert "_salt" in get_physical_plan(joined_df)
        assert rows(joined_df) == rows(facts.join(table, "key", how))


def test_salting_spreads_hot_key_across_partitions(spark, facts, table):
    with configured(spark, LARGE_DATA_CONFIG):
        assert largest_partition_share(facts.join(table, "key", "left")) > 0.5
        assert (
            largest_partition_share(joins.lookup_join(facts, table, ["key"], "left"))
            < 0.3
        )


def test_finds_all_hot_keys_with_high_task_count(spark):
    row_id = col("id")
    key = when(row_id % 2 == 0, row_id % 800).otherwise(-row_id)
    hot_keys = joins._find_hot_keys(
        spark.range(200_000, numPartitions=4), key, tasks=20_000
    )
    assert sorted(hot_keys) == list(range(0, 800, 2))


def test_small_lookup_table_is_broadcast_without_salting(facts, table):
    plan = get_physical_plan(joins.lookup_join(facts, table, ["key"], "left"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_join_rejects_full_outer_join(facts, table):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(facts, table, ["key"], "full")


@pytest.mark.parametrize(
    ("listed", "not_in", "excluded"),
    [
        (["a", "a", None], ["b"], [None, "b"]),
        ([None], [None, "a", "b"], [None, "a", "b"]),
        ([], [None, "a", "b"], [None, "a", "b"]),
    ],
)
def test_exclusion_variants_differ_in_null_account_handling(
    frame, listed, not_in, excluded
):
    accounts = frame("abrnr string", ("a",), ("b",), (None,))
    listed = frame("abrnr string", *zip(listed))
    assert rows(joins.exclude_not_in(accounts, listed)) == list(zip(not_in))
    assert rows(joins.exclude_accounts(accounts, listed)) == list(zip(excluded))
    for drops_null, expected_accounts in [(True, not_in), (False, excluded)]:
        counts = joins.exclusion_counts(accounts, listed, drops_null).first()
        assert counts.rows_out == len(expected_accounts)


def test_null_safe_join_matches_null_keys(frame):
    left = frame("a int, b int, x string", (1, None, "x1"), (None, None, "x2"))
    right = frame("a int, b int, y string", (None, None, "y2"), (None, 1, "y3"))
    assert rows(joins.join_null_safe(left, right, ["a", "b"], "full")) == [
        (None, None, "x2", "y2"),
        (None, 1, None, "y3"),
        (1, None, "x1", None),
    ]
