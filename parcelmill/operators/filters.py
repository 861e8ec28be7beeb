"""Row filters written to allow predicate pushdown to file and database scans."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelmill.functions.numbers import whole_number


def filter_month_range(
    df: DataFrame, column: str, start: int | None, end: int
) -> DataFrame:
    """Keep rows whose yyyymm month is from ``start`` (if given) to ``end``, inclusive."""
    month = col(column)
    return df.filter(month <= end if start is None else month.between(start, end))


def filter_date_range(
    df: DataFrame, column: str, start: date, end: date, lookback_days: int = 0
) -> DataFrame:
    """Keep rows dated from ``lookback_days`` before ``start`` through the entire ``end`` day."""
    lower_bound = start - timedelta(days=lookback_days)
    upper_bound = end + timedelta(days=1)
    return df.filter((col(column) >= lower_bound) & (col(column) < upper_bound))


def filter_valid_at(
    df: DataFrame, start_col: str, end_col: str, as_of: date | int
) -> DataFrame:
    """Keep rows whose validity period contains ``as_of``, with both bounds inclusive.

    Rows with a null end are dropped, not treated as open-ended.
    """
    return df.filter((col(start_col) <= as_of) & (col(end_col) >= as_of))


def filter_key_range(
    df: DataFrame, column: str, min_key: int, max_key: int
) -> DataFrame:
    """Keep rows whose code parses as an integer from ``min_key`` to ``max_key``, inclusive."""
    return df.filter(whole_number(column).between(min_key, max_key))


def filter_any_not_null(df: DataFrame, *column_groups: Sequence[str]) -> DataFrame:
    """Keep rows that have at least one non-null value in every column group."""
    for group in column_groups:
        df = df.dropna(how="all", subset=list(group))
    return df
