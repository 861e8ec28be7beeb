"""Helpers for calendar months, represented as yyyymm integers."""

from datetime import date, timedelta


def date_to_month(day: date) -> int:
    """Convert a date to its yyyymm month."""
    return day.year * 100 + day.month


def add_months(month: int, offset: int) -> int:
    """Return the month ``offset`` months later, or earlier if the offset is negative."""
    year, month_index = divmod(month // 100 * 12 + month % 100 - 1 + offset, 12)
    return year * 100 + month_index + 1


def months_around(
    reference_date: date, start_offset: int, end_offset: int
) -> list[int]:
    """Return the months between the two offsets, inclusive. Offset 0 is the reference month."""
    return [
        add_months(date_to_month(reference_date), n)
        for n in range(start_offset, end_offset + 1)
    ]


def months_before(reference_date: date, count: int = 12) -> list[int]:
    """Return the last ``count`` full months before the reference date, oldest first."""
    return months_around(reference_date, -count, -1)


def first_day(month: int) -> date:
    """Return the first day of a month."""
    return date(month // 100, month % 100, 1)


def last_day(month: int) -> date:
    """Return the last day of a month."""
    return first_day(add_months(month, 1)) - timedelta(days=1)
