"""Reconciliation of shipment counts against the cost system and the master data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, greatest, least, when

from parcelmill.functions.aggregates import total, weighted_mean
from parcelmill.functions.dates import to_year_month
from parcelmill.functions.keys import label_account_key
from parcelmill.months import months_before
from parcelmill.operators.rows import union_all, union_with_source
from parcelmill.plans.accounts.volumes import select_valid_account_volume
from parcelmill.products import PROCEDURES


def reconcile_volumes(
    cost_drivers: DataFrame, monthly_volume: DataFrame, reference_date: date
) -> DataFrame:
    """Compare units and mean litres per account and month between cost and shipment data."""
    months = months_before(reference_date)
    driver_totals = (
        cost_drivers.filter(col("monat").isin(months) & col("abr").isNotNull())
        .groupBy(col("abr").alias("abrnr"), "monat")
        .agg(
            total("absatz").alias("driver_units"),
            weighted_mean("volumen", "absatz").alias("driver_volume"),
        )
    )
    shipment_totals = (
        select_valid_account_volume(monthly_volume, months)
        .filter(col("verfa").isin(PROCEDURES))
        .groupBy("abrnr", col("jahr_monat").alias("monat"))
        .agg(
            total("num_sendung").alias("shipments"),
            weighted_mean("vol_ber", "num_sendung").alias("shipment_volume"),
        )
    )
    status = (
        when(col("shipments").isNull(), "drivers_only")
        .when(col("driver_units").isNull(), "shipments_only")
        .when(col("driver_units") == col("shipments"), "equal")
        .otherwise("different")
    )
    measures = ["driver_units", "shipments", "driver_volume", "shipment_volume"]
    joined = driver_totals.join(shipment_totals, ["abrnr", "monat"], "full")
    return joined.select("abrnr", "monat", *measures, status.alias("status"))


def find_orphan_accounts(
    monthly_volume: DataFrame,
    account_contracts: DataFrame,
    customer_since: DataFrame,
    price_conditions: DataFrame,
    reference_date: date,
) -> DataFrame:
    """Find accounts from the last twelve months missing a contract, calculation, start or price.

    Uses a union and a single aggregation instead of a chain of joins.
    """
    volumes = select_valid_account_volume(monthly_volume, months_before(reference_date))
    source_dfs = {
        "volume": volumes.select("abrnr", "num_sendung"),
        "contract": account_contracts.select("abrnr", "kalknr"),
        "start": customer_since.select("abrnr", "kunden_seit"),
        "price": price_conditions.select("abrnr"),
    }
    source = col("source")
    missing_flags = {
        "no_contract": bool_and(source != "contract"),
        "no_calculation": count("kalknr") == 0,
        "no_start": count("kunden_seit") == 0,
        "no_price": bool_and(source != "price"),
    }
    return (
        union_with_source(source_dfs, "source")
        .groupBy("abrnr")
        .agg(
            when(bool_or(source == "volume"), total("num_sendung")).alias("shipments"),
            *(flag.alias(name) for name, flag in missing_flags.items()),
        )
        .filter(col("shipments").isNotNull() & greatest(*missing_flags))
    )


def repair_start_months(
    customer_since: DataFrame, monthly_volume: DataFrame, scans: DataFrame
) -> DataFrame:
    """Set each account's start to the earliest of its recorded, first volume and first scan months."""
    positive_volume = select_valid_account_volume(monthly_volume).filter(
        col("num_sendung") > 0
    )
    # Group by the raw label columns so the account key is built once per group, not once per scan.
    first_scans = scans.groupBy("auftraggeber_ekp", "verf", "teiln").agg(
        to_year_month(F.min("ereignis_datum")).alias("first_scan")
    )
    start_candidates = union_all(
        [
            customer_since.select("abrnr", col("kunden_seit").alias("recorded")),
            positive_volume.select("abrnr", col("jahr_monat").alias("first_volume")),
            first_scans.select(label_account_key().alias("abrnr"), "first_scan"),
        ]
    )
    month_cols = ["recorded", "first_volume", "first_scan"]
    return (
        start_candidates.groupBy("abrnr")
        .agg(*(F.min(name).alias(name) for name in month_cols))
        .withColumn("kunden_seit", least(*month_cols))
        .dropna(subset=["abrnr", "kunden_seit"])
        .withColumn("corrected", ~col("recorded").eqNullSafe(col("kunden_seit")))
    )
