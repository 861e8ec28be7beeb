"""Resolve the weight and paying customer for each parcel and month.

The weight comes from the parcel's latest scan in the month. The customer comes from the latest
announcement between the lookback start and month end, falling back to the scanned label.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    sequence,
    when,
)

from parcelmill.functions.dates import (
    in_months,
    month_from_index,
    month_index,
    to_year_month,
)
from parcelmill.functions.keys import format_customer_number, is_customer_in_scope
from parcelmill.months import first_day, last_day, months_around
from parcelmill.operators.filters import filter_date_range
from parcelmill.operators.rows import latest_per_key

# An announcement also applies to months that start up to this many days after it.
LOOKBACK_DAYS = 30

PARCEL_MONTH_KEYS = ["sendungs_code", "monat"]
SCAN_ORDER_COLUMNS = ["ereignis_datum", "gewicht", "scanned_ekp"]
ANNOUNCEMENT_ORDER_COLUMNS = ["announced_at", "announced_ekp"]

# Label fields that, together with the customer number, identify the account.
LABEL_COLUMNS = ["verf", "teiln"]


def get_weight_months(reference_date: date) -> list[int]:
    """Return the 13 reporting months, from 11 before the reference month to one after it."""
    return months_around(reference_date, -11, 1)


def select_weighed_scans(scans: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select positive-weight scans with their month, ``scanned_ekp`` and the ``carry`` columns."""
    return scans.filter(col("gewicht") > 0).select(
        "sendungs_code",
        to_year_month("ereignis_datum").alias("monat"),
        "ereignis_datum",
        "gewicht",
        col("auftraggeber_ekp").alias("scanned_ekp"),
        *carry,
    )


def explode_announcements_by_month(
    announcements: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Explode each announcement into one row per month it applies to, usually two.

    This turns a date range join into an equi-join.
    """
    load_date = col("load_dtm").cast("date")
    start_index, end_index = (
        month_index(to_year_month(d))
        for d in (load_date, date_add(load_date, lookback_days))
    )
    valid_df = announcements.filter(
        col("shipment_code").isNotNull() & load_date.isNotNull()
    )
    return valid_df.withColumn(
        "index", explode(sequence(start_index, end_index))
    ).select(
        col("shipment_code").alias("sendungs_code"),
        month_from_index("index").alias("monat"),
        col("load_dtm").alias("announced_at"),
        col("ekp_no").alias("announced_ekp"),
    )


def paying_customer() -> Column:
    """Return the announced customer, falling back to the scanned customer."""
    return coalesce("announced_ekp", "scanned_ekp")


def attribute_parcels(
    scans: DataFrame,
    announcements: DataFrame,
    months: Sequence[int],
    carry: Sequence[str] = (),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return one row per parcel and month with its scan, announcement and paying ``customer``.

    ``carry`` lists extra scan columns to pass through, which also act as final tiebreakers.

    Each side is deduplicated map-side by parcel and month before its only shuffle, so a hot key
    such as a code shared by many unreadable labels contributes one row per task.
    """
    weighed_scans = select_weighed_scans(
        scans.filter(in_months("ereignis_datum", months)), carry
    )
    start_date = first_day(min(months))
    end_date = last_day(max(months))
    in_range_df = filter_date_range(
        announcements, "load_dtm", start_date, end_date, lookback_days
    )
    exploded_df = explode_announcements_by_month(in_range_df, lookback_days).filter(
        col("monat").isin(*months)
    )
    return (
        latest_per_key(weighed_scans, PARCEL_MONTH_KEYS, SCAN_ORDER_COLUMNS)
        .join(
            latest_per_key(exploded_df, PARCEL_MONTH_KEYS, ANNOUNCEMENT_ORDER_COLUMNS),
            PARCEL_MONTH_KEYS,
            "left",
        )
        .withColumn("customer", paying_customer())
    )


def select_in_scope_parcels(parcels: DataFrame) -> DataFrame:
    """Filter parcels to in-scope customers and add the formatted customer number as ``ekpnr``."""
    return parcels.filter(is_customer_in_scope("customer")).withColumn(
        "ekpnr", format_customer_number("customer")
    )


def attribution_shifts(parcels: DataFrame) -> DataFrame:
    """Aggregate parcels reassigned by an announcement, by scanned and announced customer.

    ``effect`` indicates whether they enter, leave, move within or stay outside the pricing scope.
    """
    scanned = col("scanned_ekp")
    announced = col("announced_ekp")
    effect = (
        when(is_customer_in_scope(scanned) & is_customer_in_scope(announced), "moves")
        .when(is_customer_in_scope(announced), "enters")
        .when(is_customer_in_scope(scanned), "leaves")
        .otherwise("outside")
    )
    return (
        parcels.filter(announced.isNotNull() & ~announced.eqNullSafe(scanned))
        .groupBy(scanned, announced)
        .agg(count("*").alias("parcels"), F.sum("gewicht").alias("gewicht_sum"))
        .withColumn("effect", effect)
    )
