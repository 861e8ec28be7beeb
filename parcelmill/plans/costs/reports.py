"""The three cost-system reports and the account-level aggregates used by downstream analyses.

The reports intentionally use different filters: only the cost report excludes promotional
accounts, and the cost-driver report has no lower bound on the month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nullifzero, zeroifnull

from parcelmill.functions.aggregates import (
    conditional_sum,
    non_null_weight_sum,
    total,
    total_where,
    weighted_mean,
    weighted_total,
)
from parcelmill.functions.keys import customer_of
from parcelmill.functions.numbers import per_unit
from parcelmill.months import months_before
from parcelmill.operators.filters import filter_month_range
from parcelmill.operators.joins import exclude_not_in, exclude_aggregated
from parcelmill.products import Product

# The prozessstufe_id for final delivery to the recipient.
DELIVERY_STAGE = 6

COST_MEASURES = ("prozessmenge", "fixkosten", "varkosten")


def select_product_bookings(process_costs: DataFrame, product: Product) -> DataFrame:
    """Return a product's cost bookings, with the account column renamed to ``abrnr``."""
    bookings = process_costs.filter(col("produkt_id").isin(*product.cost_ids))
    return bookings.withColumnRenamed("abr", "abrnr")


def select_bookings_in_months(
    process_costs: DataFrame, product: Product, months: Sequence[int]
) -> DataFrame:
    """Filter :func:`select_product_bookings` to ``months[0]`` through ``months[-1]``."""
    return filter_month_range(
        select_product_bookings(process_costs, product), "monat", months[0], months[-1]
    )


def select_product_cost_drivers(cost_drivers: DataFrame, product: Product) -> DataFrame:
    """Return a product's cost-driver rows, with the account column renamed to ``abrnr``."""
    return cost_drivers.filter(col("produkt") == product.name).withColumnRenamed(
        "abr", "abrnr"
    )


def cost_report(
    process_costs: DataFrame,
    promo_accounts: DataFrame,
    product: Product,
    reference_date: date,
) -> DataFrame:
    """Sum twelve-month quantity and cost per non-promotional account and process level.

    Accounts are excluded after aggregation to avoid shuffling the raw bookings of large accounts.
    """
    bookings = select_bookings_in_months(
        process_costs, product, months_before(reference_date)
    )
    totals = bookings.groupBy("abrnr", "prozessebene_id").agg(
        F.sum("pmenge").alias("prozessmenge"),
        F.sum("fix_kosten").alias("fixkosten"),
        F.sum("var_kosten").alias("varkosten"),
    )
    non_promo_totals = exclude_not_in(totals, promo_accounts)
    return non_promo_totals.select(
        "abrnr", _customer_column(), "prozessebene_id", *COST_MEASURES
    )


def cost_driver_report(
    cost_drivers: DataFrame, product: Product, reference_date: date
) -> DataFrame:
    """Aggregate units and size per account and month, for all months before the reference date.

    ``menge`` counts all units and ``absatz`` only the measured ones. ``volumen`` is the total
    volume of the measured units in litres and ``raummass`` is their mean volume.
    """
    last_month = months_before(reference_date)[-1]
    units = filter_month_range(
        select_product_cost_drivers(cost_drivers, product), "monat", None, last_month
    )
    totals = units.groupBy("abrnr", "monat").agg(
        weighted_mean("volumen", "absatz").alias("raummass"),
        zeroifnull(weighted_total("volumen", "absatz")).alias("volumen"),
        nullifzero(non_null_weight_sum("volumen", "absatz")).alias("absatz"),
        total("absatz").alias("menge"),
    )
    return totals.select(_customer_column(), "*")


def delivery_report(
    process_costs: DataFrame, product: Product, reference_date: date
) -> DataFrame:
    """Sum the twelve-month quantity at the delivery stage (``rz``) per account."""
    bookings = select_bookings_in_months(
        process_costs, product, months_before(reference_date)
    )
    delivered_quantity = conditional_sum(
        col("prozessstufe_id") == DELIVERY_STAGE, "pmenge"
    )
    return bookings.groupBy("abrnr").agg(
        _customer_column(), delivered_quantity.alias("rz")
    )


def aggregate_account_costs(
    process_costs: DataFrame,
    promo_accounts: DataFrame,
    product: Product,
    months: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum quantities and costs per account and the additional grouping columns in ``by``.

    Null and promotional accounts are excluded. ``kosten`` is fixed plus variable cost. Totals
    with no non-null values default to 0.
    """
    bookings = select_bookings_in_months(process_costs, product, months).filter(
        col("abrnr").isNotNull()
    )
    totals = bookings.groupBy("abrnr", *by).agg(
        total("pmenge").alias("prozessmenge"),
        total("fix_kosten").alias("fixkosten"),
        total("var_kosten").alias("varkosten"),
        total_where(col("prozessstufe_id") == DELIVERY_STAGE, "pmenge").alias("rz"),
    )
    non_promo_totals = exclude_aggregated(totals, promo_accounts)
    return non_promo_totals.withColumn("kosten", col("fixkosten") + col("varkosten"))


def aggregate_account_units(
    cost_drivers: DataFrame, product: Product, months: Sequence[int]
) -> DataFrame:
    """Return each account's unit count (``menge``) and mean unit size in litres (``raummass``)."""
    units = filter_month_range(
        select_product_cost_drivers(cost_drivers, product),
        "monat",
        months[0],
        months[-1],
    )
    mean_size = per_unit(
        weighted_total("volumen", "absatz"), non_null_weight_sum("volumen", "absatz")
    )
    return units.groupBy("abrnr").agg(
        total("absatz").alias("menge"), mean_size.alias("raummass")
    )


def _customer_column() -> Column:
    return customer_of("abrnr").alias("ekpnr")
