"""Helpers for customer numbers and billing account keys.

A billing account key (``abrnr``) concatenates a customer number (``ekpnr``, ten characters), a
procedure code (``verfa``, two) and a participation code (``teiln``, two).
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, when

from parcelmill.functions import ColumnOrName, as_column
from parcelmill.functions.text import zero_pad

CUSTOMER_WIDTH = 10
PROCEDURE_WIDTH = 2
PARTICIPATION_WIDTH = 2

# Inclusive range of customer numbers that are in scope for pricing.
CUSTOMER_RANGE = (5_000_000_000, 7_000_000_000)


def customer_of(account: ColumnOrName) -> Column:
    """Extract the customer number from an account key."""
    return as_column(account).substr(1, CUSTOMER_WIDTH)


def procedure_of(account: ColumnOrName) -> Column:
    """Extract the procedure code, which identifies the billed product, from an account key."""
    return as_column(account).substr(CUSTOMER_WIDTH + 1, PROCEDURE_WIDTH)


def account_key(
    customer: ColumnOrName, procedure: ColumnOrName, participation: ColumnOrName
) -> Column:
    """Build an account key from its three components; null if any component is null."""
    return concat(as_column(customer), as_column(procedure), as_column(participation))


def format_customer_number(customer_number: ColumnOrName) -> Column:
    """Format a numeric customer number as a zero-padded string."""
    return zero_pad(customer_number, CUSTOMER_WIDTH)


def is_customer_in_scope(customer_number: ColumnOrName) -> Column:
    """Check whether a numeric customer number is in scope for pricing."""
    return as_column(customer_number).between(*CUSTOMER_RANGE)


def label_account_key() -> Column:
    """Build a scanned label's account key; null if a part is missing or the customer unreadable."""
    account = account_key(format_customer_number("auftraggeber_ekp"), "verf", "teiln")
    return when(col("auftraggeber_ekp") > 0, account)
