"""Derive each calculation's price list from the billing system's price conditions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, struct, when

from parcelmill.functions.aggregates import first_non_null, total
from parcelmill.functions.dates import to_year_month
from parcelmill.functions.keys import account_key
from parcelmill.functions.text import blank_if_unlisted, strip
from parcelmill.months import first_day, months_before
from parcelmill.operators.joins import exclude_accounts, lookup_join
from parcelmill.operators.rows import latest_per_key
from parcelmill.plans.accounts.volumes import select_valid_account_volume
from parcelmill.products import Product

CALCULATION_KEYS = ["ekpnr", "kalknr"]
PRICE_ENTRY_COLUMNS = ["abrnr", "gueltig_ab", "gueltig_bis", "pl"]

# Ordering for deduplication: the condition that sorts highest on these columns takes precedence.
PRECEDENCE_COLUMNS = ["gueltig_ab", "gueltig_bis", "pl"]


def select_product_conditions(
    price_conditions: DataFrame, product: Product
) -> DataFrame:
    """Return a product's conditions, filling null price lists and materials with empty strings."""
    matches_product = col("material").isin(*product.materials)
    if product.price_list_pattern:
        matches_product |= col("pl").rlike(product.price_list_pattern)
    filled = price_conditions.fillna("", ["pl", "material"])
    return filled.filter((strip("verf") == product.procedure) & matches_product)


def resolve_validity(
    price_conditions: DataFrame, small_parcel_accounts: DataFrame, product: Product
) -> DataFrame:
    """Resolve one validity period for each of a product's conditions and blank unlisted price lists.

    Small-parcel accounts are excluded using the source account key. The output account key
    is rebuilt from its components.
    """
    product_conditions = select_product_conditions(price_conditions, product)
    conditions = exclude_accounts(product_conditions, small_parcel_accounts)
    start, end = _resolve_validity_period(col("pl").isin(*product.price_lists))
    return conditions.select(
        "ekpnr",
        account_key("ekpnr", "verf", "teiln").alias("abrnr"),
        "material",
        blank_if_unlisted("pl", product.price_lists).alias("pl"),
        start.alias("gueltig_ab"),
        end.alias("gueltig_bis"),
    )


def current_price_list(conditions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Reduce resolved conditions to one price list and validity period per customer and calculation.

    Each account keeps its highest-precedence condition, even if future or expired. A calculation
    takes the first non-null price list and start date in account order, and the latest end date.
    """
    keyed_conditions = conditions.select("ekpnr", *PRICE_ENTRY_COLUMNS).filter(
        col("abrnr").isNotNull()
    )
    latest_conditions = latest_per_key(
        keyed_conditions, ["ekpnr", "abrnr"], PRECEDENCE_COLUMNS
    )
    calculations = mapping.select("abrnr", "kalknr").dropna()
    return (
        lookup_join(calculations, latest_conditions, ["abrnr"])
        .groupBy(*CALCULATION_KEYS)
        .agg(
            F.min("abrnr").alias("abrnr"),
            first_non_null("gueltig_ab", "abrnr").alias("gueltig_ab"),
            F.max("gueltig_bis").alias("gueltig_bis"),
            first_non_null("pl", "abrnr").alias("pl"),
        )
    )


def price_list_changes(old_prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Return the entries inserted or updated in the new price list relative to the old one."""
    old_entry = col("held")
    old_entries = old_prices.select(
        *CALCULATION_KEYS, struct(*PRICE_ENTRY_COLUMNS).alias("held")
    )
    joined = new_prices.join(old_entries, CALCULATION_KEYS, "left")
    return joined.filter(~old_entry.eqNullSafe(struct(*PRICE_ENTRY_COLUMNS))).select(
        *CALCULATION_KEYS,
        *PRICE_ENTRY_COLUMNS,
        old_entry["pl"].alias("pl_old"),
        when(old_entry.isNull(), "inserted").otherwise("updated").alias("outcome"),
    )


def price_list_by_month(
    monthly_volume: DataFrame,
    conditions: DataFrame,
    product: Product,
    reference_date: date,
) -> DataFrame:
    """Return shipments per account and month with the condition effective on the month's first day.

    Conditions are deduplicated per account and month before the join to avoid double-counting.
    """
    months = months_before(reference_date)
    monthly_shipments = (
        select_valid_account_volume(monthly_volume, months)
        .filter(col("verfa") == product.procedure)
        .groupBy("abrnr", "jahr_monat")
        .agg(total("num_sendung").alias("shipments"))
    )
    candidates = (
        conditions.withColumn(
            "day", explode(lit([first_day(month) for month in months]))
        )
        .filter(col("day").between(col("gueltig_ab"), col("gueltig_bis")))
        .select(
            "abrnr",
            to_year_month("day").alias("jahr_monat"),
            "pl",
            "gueltig_ab",
            "gueltig_bis",
        )
    )
    effective_conditions = latest_per_key(
        candidates, ["abrnr", "jahr_monat"], PRECEDENCE_COLUMNS
    )
    return monthly_shipments.join(effective_conditions, ["abrnr", "jahr_monat"], "left")


def _resolve_validity_period(is_listed: Column) -> tuple[Column, Column]:
    """Return a condition's start and end dates, chosen from its two candidate periods.

    For a listed price list, use the left period and fill nulls from the right. Otherwise use the
    period that starts later. If the starts are equal or either is null, use the right period and
    fill nulls from the left.
    """
    left_start = col("gueltig_ab_l")
    left_end = col("gueltig_bis_l")
    right_start = col("gueltig_ab_r")
    right_end = col("gueltig_bis_r")
    start = when(is_listed, coalesce(left_start, right_start)).otherwise(
        greatest(left_start, right_start)
    )
    end = (
        when(is_listed, coalesce(left_end, right_end))
        .when(left_start > right_start, left_end)
        .when(left_start < right_start, right_end)
        .otherwise(coalesce(right_end, left_end))
    )
    return start, end
