"""Ratios, rounding and numeric parsing. Invalid input returns null instead of raising."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    greatest,
    length,
    lit,
    rint,
    translate,
    try_divide,
    when,
)

from parcelmill.functions import ColumnOrName, as_column


def row_sum(cols: Iterable[ColumnOrName]) -> Column:
    """Sum several columns row-wise; null if any of them is null."""
    return reduce(add, map(as_column, cols))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two columns as doubles; null if the divisor is zero.

    Both operands are cast first because dividing high-precision decimals keeps a scale of only 6.
    """
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def per_unit(amount: ColumnOrName, units: ColumnOrName) -> Column:
    """Return the amount per unit; null unless ``units`` is positive."""
    return when(as_column(units) > 0, safe_divide(amount, units))


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round a double by scaling it, rounding half to even, and scaling it back.

    ``bround`` uses the decimal string representation instead, so it rounds 1.015 to 1.02, not 1.01.
    """
    scale = 10.0**decimals
    return rint(as_column(value).cast("double") * scale) / scale


def round_significant(value: ColumnOrName, digits: int = 2) -> Column:
    """Round an integer half to even to its significant digits. A minus sign counts as a digit."""
    value = as_column(value)
    excess_digits = greatest(length(value.cast("string")) - digits, lit(0))
    step = F.pow(lit(10), excess_digits).cast("decimal(19,0)")
    return (bround(value.cast("decimal(19,0)") / step) * step).cast("long")


def whole_number(text: ColumnOrName) -> Column:
    """Parse a code as an integer, ignoring leading and trailing spaces and tabs."""
    text = btrim(as_column(text).cast("string"), lit(" \t"))
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def amount_from_text(text: ColumnOrName) -> Column:
    """Parse a monetary amount like ``-1234,50`` or ``-1.234,50`` with up to 16 integer digits."""
    text = as_column(text)
    normalized = translate(text, ",.", ".")
    is_well_formed = text.rlike(r"\A-?([0-9]+|[0-9]{1,3}(\.[0-9]{3}){1,5}),[0-9]{2}\z")
    fits_precision = normalized.rlike(r"\A-?[0-9]{1,16}\.")
    return when(is_well_formed & fits_precision, normalized.try_cast("decimal(18,2)"))
