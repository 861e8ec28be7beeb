"""Tests for row selection, ranking and reshaping."""

import random
from collections import Counter
from decimal import Decimal
from statistics import median

from pyspark.sql.functions import desc

from parcelmill.operators import aggregates, columns
from parcelmill.operators.rows import top_n_rows, latest_per_key, sample_rows, union_all
from parcelmill.sources.tables import Sources
from tests.helpers import get_physical_plan, rows


def test_latest_per_key_breaks_ties_on_remaining_columns(frame):
    df = frame(
        "key string, day int, value int",
        *[("a", 1, 9), ("a", 2, None), ("a", 2, 3), ("a", None, 99)],
        *[(None, None, 1), (None, None, 2)],
    )
    assert rows(latest_per_key(df, ["key"], ["day"])) == [(None, None, 2), ("a", 2, 3)]


def test_top_n_rows_avoids_global_sort(spark):
    top_df = top_n_rows(spark.range(1000, numPartitions=4), [desc("id")], 2)
    assert rows(top_df) == [(1, 999), (2, 998)]
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_df
    ) and "Exchange" not in get_physical_plan(top_df)


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_tables):
    df = Sources(spark, awkward_tables)["contract_partners"]
    sampled_rows = rows(sample_rows(df))
    assert len(sampled_rows) == 5 and not Counter(sampled_rows) - Counter(rows(df))
    assert rows(sample_rows(df.repartition(7))) == sampled_rows
    assert rows(sample_rows(df, seed=1)) != sampled_rows


def test_sample_is_uniform(spark, frame):
    counts = Counter(
        row.id // 2500 for row in sample_rows(spark.range(10_000), 800).collect()
    )
    assert all(150 < counts[quartile] < 250 for quartile in range(4))
    assert rows(sample_rows(frame("x int", (1,), (1,), (None,)))) == [
        (None,),
        (1,),
        (1,),
    ]


def test_pivot_months_returns_unrounded_mean_column_per_month(frame):
    long_df = frame(
        "key string, month int, x decimal(9,3)",
        *[("a", 202401, Decimal(x)) for x in (1, 0, 0)],
        *[("b", 202401, None), (None, 202401, Decimal(1)), ("c", 202312, Decimal(1))],
    )
    wide_df = aggregates.pivot_months(
        long_df, ["key"], "month", [202401, 202402], ["x"]
    )
    assert wide_df.columns == ["key", "x_202401", "x_202402"]
    assert rows(wide_df) == [("a", 1 / 3, None)]


def test_merge_partial_sums_preserves_types_and_null_keys(frame):
    partial_df = frame(
        "key string, x decimal(19,3)", ("a", Decimal(1)), (None, Decimal(2))
    )
    merged_df = aggregates.merge_partial_sums([partial_df, partial_df], ["key"])
    assert merged_df.dtypes == partial_df.dtypes
    assert rows(merged_df) == [(None, 4), ("a", 2)]


def test_union_all_aligns_columns_by_name(frame):
    union_df = union_all([frame("a int, b int", (1, 2)), frame("c int, a int", (3, 4))])
    assert rows(union_df) == [(1, 2, None), (4, None, 3)]


def test_column_names_may_contain_dots(frame):
    raw_df = frame("`Auftr.geb.` string, `Verf.` string", (" 7 ", "x"))
    column_types = {"Auftr.geb.": "long", "Verf.": "int", "absent": "int"}
    assert rows(columns.trim_all(raw_df)) == [("7", "x")]
    assert rows(columns.cast_columns(raw_df, column_types, lenient=True)) == [(7, None)]
    assert columns.select_matching(raw_df, "geb").columns == ["Auftr.geb."]
    assert columns.select_and_rename(raw_df, {"Verf.": "verf"}).first().asDict() == {
        "verf": "x"
    }


def test_add_identifier_keeps_separators_for_null_values(frame):
    keyed_df = columns.add_identifier(
        frame("a string, b int", ("x", 1), (None, None)), ["a", "b"]
    )
    assert rows(keyed_df, "identifier") == [("-",), ("x-1",)]
