"""Monthly shipment counts and recorded start months, with the standard account and month keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from parcelmill.functions.aggregates import total, weighted_mean
from parcelmill.functions.dates import make_year_month
from parcelmill.functions.keys import account_key
from parcelmill.products import PROCEDURES, Product

_ACCOUNT_COLUMN_MAPPING = {
    "auftraggeber_ekp": "ekpnr",
    "auftraggeber_verfahren": "verfa",
    "auftraggeber_teilnahme": "teiln",
}


def select_monthly_volume(
    monthly_volume: DataFrame, months: Sequence[int] | None = None
) -> DataFrame:
    """Select the given months (default: all) with the account key parts, ``abrnr`` and month key.

    ``abrnr`` is null if any key part is null. ``jahr_monat`` is null if the row has no valid
    calendar month.
    """
    volumes = monthly_volume.withColumnsRenamed(_ACCOUNT_COLUMN_MAPPING).withColumns(
        {
            "abrnr": account_key("ekpnr", "verfa", "teiln"),
            "jahr_monat": make_year_month("jahr", "monat"),
        }
    )
    if months is None:
        return volumes
    # A filter on the derived month cannot prune files, so also filter on the raw year column.
    in_year_range = col("jahr").between(min(months) // 100, max(months) // 100)
    return volumes.filter(in_year_range & col("jahr_monat").isin(*months))


def select_valid_account_volume(
    monthly_volume: DataFrame, months: Sequence[int] | None = None
) -> DataFrame:
    """Return the :func:`select_monthly_volume` rows with a complete account key and a valid month."""
    volumes = select_monthly_volume(monthly_volume, months)
    return volumes.dropna(subset=[*_ACCOUNT_COLUMN_MAPPING.values(), "jahr_monat"])


def active_months(monthly_volume: DataFrame, months: Sequence[int]) -> DataFrame:
    """Sum ``shipments`` per account and active month, excluding corrections."""
    positive_volumes = select_valid_account_volume(monthly_volume, months).filter(
        col("num_sendung") > 0
    )
    return positive_volumes.groupBy("abrnr", "jahr_monat").agg(
        F.sum("num_sendung").alias("shipments")
    )


def collect_shipping_months(monthly_volume: DataFrame, last_month: int) -> set[int]:
    """Collect the distinct months up to and including ``last_month`` in which any account shipped."""
    positive_volumes = select_valid_account_volume(monthly_volume).filter(
        col("num_sendung") > 0
    )
    months = (
        positive_volumes.select("jahr_monat")
        .filter(col("jahr_monat") <= last_month)
        .distinct()
    )
    return {row.jahr_monat for row in months.collect()}


def aggregate_account_shipments(
    monthly_volume: DataFrame, product: Product, months: Sequence[int]
) -> DataFrame:
    """Compute total ``shipments`` and mean ``shipment_litres`` per account for a product."""
    volumes = select_valid_account_volume(monthly_volume, months).filter(
        col("verfa") == product.procedure
    )
    return volumes.groupBy("abrnr").agg(
        total("num_sendung").alias("shipments"),
        weighted_mean("vol_ber", "num_sendung").alias("shipment_litres"),
    )


def get_recorded_start_months(customer_since: DataFrame) -> DataFrame:
    """Return the earliest ``recorded`` start month for each account that has one."""
    valid_starts = customer_since.filter(
        col("abrnr").isNotNull() & col("kunden_seit").isNotNull()
    )
    return valid_starts.groupBy("abrnr").agg(F.min("kunden_seit").alias("recorded"))


def build_procedure_filters() -> dict[str, Column]:
    """Build named filter conditions: one for all rows and one per product procedure code."""
    return {"all": lit(True), **{code: col("verfa") == code for code in PROCEDURES}}
