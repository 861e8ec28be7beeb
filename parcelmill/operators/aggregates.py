"""Grouped sums and monthly pivots. Each needs a single shuffle of partial aggregates."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from parcelmill.operators.rows import union_all


def grouped_sum(
    df: DataFrame, keys: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Sum each measure by key, keeping its column name. With no keys, return the grand total."""
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def merge_partial_sums(
    partial_dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Merge partial sums by key, preserving column names and types."""
    unioned = union_all(partial_dfs)
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in unioned.dtypes
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*sums)


def month_columns(
    month_col: str,
    months: Sequence[int],
    measures: Mapping[str, str],
    agg_func: Callable[[Column], Column],
) -> list[Column]:
    """Build conditional aggregates that pivot measures into ``<prefix>_<yyyymm>`` columns.

    ``measures`` maps each prefix to its source column. Every month gets its columns, even if it
    has no data. Unlike ``pivot``, these expressions can be combined with other aggregates and need
    one shuffle instead of two.
    """
    return [
        agg_func(when(col(month_col) == month, col(measure))).alias(f"{prefix}_{month}")
        for prefix, measure in measures.items()
        for month in months
    ]


def pivot_months(
    df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    months: Sequence[int],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, with the mean of each measure for each month.

    Rows with a null in any key column, or in every measure, are dropped.
    """
    filtered = df.filter(col(month_col).isin(*months)).dropna(subset=list(keys))
    means = month_columns(
        month_col, months, {name: name for name in measures}, _unrounded_mean
    )
    return filtered.dropna(how="all", subset=list(measures)).groupBy(*keys).agg(*means)


def _unrounded_mean(value: Column) -> Column:
    """Compute the mean as a double, since ``avg`` rounds decimals to the input scale plus four."""
    return try_divide(F.sum(value).cast("double"), count(value))
