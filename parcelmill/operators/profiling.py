"""Profiling of a table's size, freshness and keys, returned as small DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from parcelmill.functions.aggregates import total
from parcelmill.operators.rows import values_to_df, union_all


def table_shape(df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row with ``row_count``, ``column_count`` and any extra named aggregates."""
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def date_bounds(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the minimum, maximum and null count of a date or timestamp column."""
    return df.agg(
        lit(column).alias("column_name"),
        F.min(column).cast("timestamp_ntz").alias("earliest"),
        F.max(column).cast("timestamp_ntz").alias("latest"),
        (count("*") - count(column)).alias("null_rows"),
    )


def count_distinct_keys(
    df: DataFrame, keys: Mapping[str, Sequence[str]], scopes: Mapping[str, Column]
) -> DataFrame:
    """Return one row per scope with its ``row_count`` and the exact distinct count of each key.

    A scope is a named row predicate. Key values with a null in any column are not counted.
    """
    key_cols = dict.fromkeys(name for key in keys.values() for name in key)
    scope_flags = [
        predicate.alias(f"_in_{i}") for i, predicate in enumerate(scopes.values())
    ]
    scope_names = array(*(when(col(f"_in_{i}"), name) for i, name in enumerate(scopes)))
    key_counts = df.groupBy(*key_cols, *scope_flags).count()
    key_counts = key_counts.withColumn("scope", explode(array_compact(scope_names)))
    all_scopes = values_to_df(df.sparkSession, "scope", list(scopes))
    distinct_counts = [count_distinct(*key).alias(name) for name, key in keys.items()]
    by_scope = union_all([key_counts, all_scopes]).groupBy("scope")
    return by_scope.agg(total("count").alias("row_count"), *distinct_counts)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count`` and ``distinct_rows``.

    Rows with a null in any key column are ignored.
    """
    row_counts = (
        df.dropna(subset=list(keys))
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    key_counts = row_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.filter(col("row_count") > 1)
