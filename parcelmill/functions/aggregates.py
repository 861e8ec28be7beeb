"""Aggregate expressions. All support map-side partial aggregation, and decimal sums stay exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, min_by, when

from parcelmill.functions import ColumnOrName, as_column
from parcelmill.functions.numbers import safe_divide


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def total_where(condition: Column, value: ColumnOrName) -> Column:
    """Return the :func:`total` of the rows that match ``condition``."""
    return total(when(condition, as_column(value)))


def conditional_sum(condition: Column, value: ColumnOrName) -> Column:
    """Sum a column, treating rows that do not match ``condition`` as 0.

    Unlike :func:`total_where`, this returns null if every row matches and all values are null.
    """
    return F.sum(when(condition, as_column(value)).otherwise(0))


def weighted_total(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the sum of ``value * weight``, e.g. per-unit values times their unit counts."""
    return F.sum(as_column(value) * as_column(weight))


def non_null_weight_sum(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Sum the weights of the rows where ``value`` is not null."""
    return F.sum(when(as_column(value).isNotNull(), as_column(weight)))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean, ignoring rows with a null input; null if the weights sum to 0."""
    return safe_divide(
        weighted_total(value, weight), non_null_weight_sum(value, weight)
    )


def first_non_null(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Return the first non-null value by ascending ``order``, which must have no ties."""
    value = as_column(value)
    return min_by(value, when(value.isNotNull(), as_column(order)))


def approx_top_values(value: ColumnOrName, top: int, tracked: int) -> Column:
    """Return up to ``top`` of the most frequent values as an array of (``item``, ``count``).

    Counts come from a sketch with ``tracked`` counters, so each can be overestimated by up to
    ``3.5 / tracked`` of the total row count.
    """
    return call_function("approx_top_k", as_column(value), lit(top), lit(tracked))
