"""Tables partitioned by month, so that each month can be reprocessed independently."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day

from parcelmill.functions.dates import in_months, to_year_month, month_start
from parcelmill.operators.rows import values_to_df, union_all
from parcelmill.plans.weights.attribution import (
    attribute_parcels,
    select_in_scope_parcels,
)
from parcelmill.sources.store import TableStore

log = logging.getLogger(__name__)

SCAN_PARTITIONS_TABLE = "scan_slices"
MONTHLY_TOTALS_TABLE = "monthly_weight_totals"


def extract_scans(
    store: TableStore,
    scans: DataFrame,
    months: Sequence[int],
    refresh: bool = False,
    months_per_batch: int = 3,
) -> DataFrame:
    """Load the scans for ``months`` into one partition per month and return the full table.

    Existing partitions are skipped unless ``refresh`` is set. The rest are committed
    ``months_per_batch`` at a time, so a failure loses only the current batch. Each batch reads
    only its own dates from the source.
    """
    existing_partitions = store.version(SCAN_PARTITIONS_TABLE).parts
    pending_months = [
        month for month in months if refresh or str(month) not in existing_partitions
    ]
    for offset in range(0, len(pending_months), months_per_batch):
        batch_months = pending_months[offset : offset + months_per_batch]
        batch_df = scans.filter(in_months("ereignis_datum", batch_months))
        store.replace_slices(
            SCAN_PARTITIONS_TABLE,
            batch_df,
            to_year_month("ereignis_datum"),
            batch_months,
        )
    return store.read(SCAN_PARTITIONS_TABLE)


def summarize_month_partitions(
    stored_scans: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Return each month's date bounds, scan count and total weight, including empty months."""
    scans = stored_scans.select(
        to_year_month("ereignis_datum").alias("monat"), "ereignis_datum", "gewicht"
    )
    month_spine = values_to_df(stored_scans.sparkSession, "monat", months)
    return (
        union_all([scans.filter(col("monat").isin(*months)), month_spine])
        .groupBy("monat")
        .agg(
            month_start("monat").alias("first_day"),
            last_day(month_start("monat")).alias("last_day"),
            count("ereignis_datum").alias("row_count"),
            F.sum("gewicht").alias("gewicht_sum"),
        )
    )


def is_late_arriving() -> Column:
    """Return whether a scan was loaded into the warehouse after its event month ended."""
    return col("ladedatum") > last_day("ereignis_datum")


def store_monthly_totals(
    store: TableStore, scans: DataFrame, announcements: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Overwrite parcel and weight totals per paying customer for ``months``; return the full table."""
    totals = (
        select_in_scope_parcels(attribute_parcels(scans, announcements, months))
        .groupBy("monat", "ekpnr")
        .agg(count("*").alias("parcels"), F.sum("gewicht").alias("gewicht"))
    )
    store.replace_slices(MONTHLY_TOTALS_TABLE, totals, col("monat"), months)
    return store.read(MONTHLY_TOTALS_TABLE)


def backfill_monthly_totals(
    store: TableStore, scans: DataFrame, announcements: DataFrame, is_new: Column
) -> DataFrame:
    """Recompute the stored months that have a scan matching ``is_new``.

    A late scan can supersede a parcel's earlier scan, so the month is fully recomputed rather
    than updated incrementally.
    """
    stored_months = [int(month) for month in store.version(MONTHLY_TOTALS_TABLE).parts]
    new_scans = scans.filter(is_new & in_months("ereignis_datum", stored_months))
    affected_months = [
        row[0]
        for row in new_scans.select(to_year_month("ereignis_datum"))
        .distinct()
        .collect()
    ]
    log.info(
        "Late scans touch %d of %d stored months",
        len(affected_months),
        len(stored_months),
    )
    if not affected_months:
        return store.read(MONTHLY_TOTALS_TABLE)
    return store_monthly_totals(store, scans, announcements, sorted(affected_months))


def diff_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the months and customers whose totals differ, treating missing totals as 0."""
    join_keys = ["monat", "ekpnr"]
    measures = ["parcels", "gewicht"]
    old_df = before.withColumnsRenamed({name: f"{name}_before" for name in measures})
    new_df = after.withColumnsRenamed({name: f"{name}_after" for name in measures})
    return (
        old_df.join(new_df, join_keys, "full")
        .fillna(0)
        .filter("parcels_before != parcels_after OR gewicht_before != gewicht_after")
    )
