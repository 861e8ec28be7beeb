"""Helpers for yyyymmdd date keys and yyyymm month keys. None of them uses a time zone."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, floor, lit, try_make_timestamp_ntz, when

from parcelmill.functions import ColumnOrName, as_column
from parcelmill.months import add_months, first_day


def to_year_month(date_col: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyymm integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def make_year_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Build a yyyymm integer from a year and a month; null if either is out of range."""
    year, month = as_column(year), as_column(month)
    return when(year.between(1, 9999) & month.between(1, 12), year * 100 + month)


def month_index(year_month: ColumnOrName) -> Column:
    """Convert a yyyymm integer to a sequential month index, so months can be subtracted."""
    year_month = as_column(year_month)
    return floor(year_month / 100).cast("int") * 12 + year_month % 100 - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Convert a :func:`month_index` value back to a yyyymm integer."""
    index = as_column(index)
    return floor(index / 12).cast("int") * 100 + index % 12 + 1


def month_start(year_month: ColumnOrName) -> Column:
    """Return the first day of a yyyymm month; null if the month is invalid."""
    return date_from_number(as_column(year_month).cast("long") * 100 + 1)


def to_date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyymmdd integer."""
    return to_year_month(date_col) * 100 + dayofmonth(date_col)


def date_from_number(number: ColumnOrName) -> Column:
    """Convert a yyyymmdd integer to a date; null if the date is invalid."""
    number = as_column(number)
    return _try_make_date(
        floor(number / 10_000), floor(number / 100) % 100, number % 100
    )


def date_from_dotted(text: ColumnOrName) -> Column:
    """Parse a dd.mm.yyyy string; null for any other format or an invalid date."""
    text = as_column(text)
    parsed_date = _try_make_date(
        text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    return when(text.rlike(r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"), parsed_date)


def in_months(date_col: ColumnOrName, months: Collection[int]) -> Column:
    """Check whether a date or timestamp falls in one of the given yyyymm months.

    Uses one range filter per run of consecutive months to allow predicate pushdown.
    """
    date_col = as_column(date_col)
    starts = sorted(
        month for month in set(months) if add_months(month, -1) not in months
    )
    ends = sorted(month for month in set(months) if add_months(month, 1) not in months)
    predicate = lit(False)
    for start, end in zip(starts, ends):
        predicate |= (date_col >= first_day(start)) & (
            date_col < first_day(add_months(end, 1))
        )
    return predicate


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    year, month, day = (part.try_cast("int") for part in (year, month, day))
    timestamp = try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0))
    return when(year.between(1, 9999), timestamp.cast("date"))
