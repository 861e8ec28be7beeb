"""Parcel-level tracking from announcement to first scan and between consecutive scans."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    datediff,
    desc_nulls_last,
    lead,
    percentile,
)

from parcelmill.functions.aggregates import total_where
from parcelmill.functions.weights import WeightClasses
from parcelmill.operators.rows import best_per_key, latest_per_key


def announcement_quality(scans: DataFrame, announcements: DataFrame) -> DataFrame:
    """Return on-time, late and unannounced parcel counts and median lead days per customer."""
    valid_scans = scans.select(
        "sendungs_code", "ereignis_datum", "auftraggeber_ekp"
    ).filter(col("sendungs_code").isNotNull() & col("ereignis_datum").isNotNull())
    first_scans = best_per_key(
        valid_scans,
        ["sendungs_code"],
        [asc("ereignis_datum"), desc_nulls_last("auftraggeber_ekp")],
    )
    first_announcements = announcements.groupBy(
        col("shipment_code").alias("sendungs_code")
    ).agg(F.min("load_dtm").cast("date").alias("announced_on"))
    # Pre-aggregate so the median processes one row per lead time instead of one per parcel.
    lead_time_counts = (
        first_scans.join(first_announcements, "sendungs_code", "left")
        .groupBy(
            col("auftraggeber_ekp").alias("customer"),
            datediff("ereignis_datum", "announced_on").alias("lead"),
        )
        .count()
    )
    lead_days = col("lead")
    return lead_time_counts.groupBy("customer").agg(
        F.sum("count").alias("parcels"),
        total_where(lead_days >= 0, "count").alias("on_time"),
        total_where(lead_days < 0, "count").alias("late"),
        total_where(lead_days.isNull(), "count").alias("unannounced"),
        percentile(lead_days, 0.5, col("count")).alias("median_lead_days"),
    )


def unscanned_announcements(
    announcements: DataFrame,
    scans: DataFrame,
    reference_date: date,
    grace_days: int = 30,
) -> DataFrame:
    """Return parcels announced before the reference date but not scanned in time.

    The deadline is ``grace_days`` after the latest such announcement.
    """
    valid_announcements = announcements.filter(
        col("shipment_code").isNotNull() & (col("load_dtm") < reference_date)
    )
    first_scans = scans.groupBy(col("sendungs_code").alias("shipment_code")).agg(
        F.min("ereignis_datum").alias("first_scan")
    )
    days_to_scan = datediff("first_scan", col("load_dtm").cast("date"))
    return (
        latest_per_key(valid_announcements, ["shipment_code"], ["load_dtm", "ekp_no"])
        .join(first_scans, "shipment_code", "left")
        .filter(days_to_scan.isNull() | (days_to_scan > grace_days))
    )


def reweigh_class_changes(scans: DataFrame, classes: WeightClasses) -> DataFrame:
    """Aggregate weight class transitions between each parcel's successive daily weighings.

    Scans are pre-aggregated to one row per code and day, so hot keys do not skew the window.
    """
    daily_weights = (
        scans.filter(col("gewicht") > 0)
        .dropna(subset=["sendungs_code", "ereignis_datum"])
        .groupBy("sendungs_code", "ereignis_datum")
        .agg(F.max("gewicht").alias("before"))
    )
    parcel_window = Window.partitionBy("sendungs_code").orderBy("ereignis_datum")
    transitions = daily_weights.withColumn(
        "after", lead("before").over(parcel_window)
    ).dropna(subset=["after"])
    return transitions.groupBy(
        classes.number("before").alias("class_before"),
        classes.number("after").alias("class_after"),
    ).agg(
        count("*").alias("pairs"),
        count_distinct("sendungs_code").alias("parcels"),
        F.sum(col("after") - col("before")).alias("gewicht_change"),
    )
