"""Compute weight totals from the scan and announcement streams."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from parcelmill.functions.aggregates import total_where
from parcelmill.functions.dates import to_year_month
from parcelmill.operators.aggregates import merge_partial_sums
from parcelmill.operators.rows import union_all
from parcelmill.plans.weights import attribution
from parcelmill.plans.weights.attribution import (
    ANNOUNCEMENT_ORDER_COLUMNS,
    PARCEL_MONTH_KEYS,
    SCAN_ORDER_COLUMNS,
)
from parcelmill.run import Run
from parcelmill.sources.filesystem import FileSystem
from parcelmill.sources.keyed import KeyedTable
from parcelmill.sources.scratch import materialize_with
from parcelmill.streaming.base import StreamJob

_EVENT_TYPES = ("scan", "notice")


class DailyWeightClasses(StreamJob):
    """Aggregate streamed scans into weight and per-class parcel counts by day and procedure.

    Redelivered rows are deduplicated regardless of their load date.
    """

    name = "daily_weight_classes"
    inputs = ("parcel_scans",)
    keys = ("ereignis_datum", "verf")

    def __init__(self, run: Run):
        super().__init__(run)
        self._classes = run.settings.weight_classes
        sum_totals = partial(_sum_nonzero_totals, keys=self.keys)
        month = to_year_month("ereignis_datum")
        self._totals = KeyedTable(run.store, self.name, self.keys, sum_totals, month)

    def prepare(self, scans: DataFrame) -> DataFrame:
        weighed_df = scans.filter(
            col("ereignis_datum").isNotNull() & (col("gewicht") > 0)
        )
        return weighed_df.drop("ladedatum").dropDuplicates()

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = batch_df.groupBy(*self.keys).agg(
            *self._classes.histogram("gewicht")
        )
        self._totals.upsert(deltas_df, batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()


class ParcelAttribution(StreamJob):
    """Aggregate scans and announcements into parcel counts and weight by month and paying customer.

    The state for each parcel and month is its best (highest-ranked) scan and announcement. When a
    later event completes or corrects that state, the parcel's previous contribution is retracted
    from the totals.

    To recover the previous contribution, the state also keeps the first and last row of each event
    type with their batch timestamps. This is sufficient for a parcel with one scan and one
    announcement. Only when rows of the same type differ does a batch write a receipt: a record of
    the rows it counted, which the next batch reads back into the state. Scans without a shipment
    code cannot be tracked and are dropped.
    """

    name = "parcel_attribution"
    inputs = ("parcel_scans", "announcements")
    keys = ("monat", "ekpnr")

    def __init__(self, run: Run):
        super().__init__(run)
        sum_totals = partial(_sum_nonzero_totals, keys=self.keys)
        self._totals = KeyedTable(
            run.store, self.name, self.keys, sum_totals, col("monat")
        )
        self._receipts = f"{run.store.root}/_checkpoints/{self.name}_receipts"

    def prepare(self, scans: DataFrame, announcements: DataFrame) -> DataFrame:
        weighed_df = attribution.select_weighed_scans(scans).dropna(
            subset=PARCEL_MONTH_KEYS
        )
        announced_df = attribution.explode_announcements_by_month(announcements)
        events_df = union_all(
            [
                weighed_df.select(
                    *PARCEL_MONTH_KEYS, struct(*SCAN_ORDER_COLUMNS).alias("scan")
                ),
                announced_df.select(
                    *PARCEL_MONTH_KEYS,
                    struct(*ANNOUNCEMENT_ORDER_COLUMNS).alias("notice"),
                ),
            ]
        )
        FileSystem(events_df.sparkSession, self._receipts).make_folder(self._receipts)
        # No maxFilesPerTrigger on this source, so each batch sees the receipts of all earlier ones.
        receipts_df = (
            self.reader().schema(_receipts(events_df, 0).schema).parquet(self._receipts)
        )
        combined_df = union_all([events_df, receipts_df]).withColumn(
            "arrival", self.arrival()
        )
        return combined_df.groupBy(*PARCEL_MONTH_KEYS).agg(
            *(F.max(event_type).alias(event_type) for event_type in _EVENT_TYPES),
            *(
                _previous_best_row(event_type, self.arrival()).alias(
                    f"earlier_{event_type}"
                )
                for event_type in _EVENT_TYPES
            ),
            (
                _is_best_row_recoverable("scan") & _is_best_row_recoverable("notice")
            ).alias("remembered"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df, receipt_count = materialize_with(
            _compute_state_changes(batch_df), count("receipt")
        )
        self._totals.upsert(self._sums(changes_df), batch_id)
        if receipt_count:
            pending_df = changes_df.dropna(subset=["receipt"]).select(
                "monat", "receipt.*"
            )
            _receipts(pending_df, batch_id).write.mode("append").parquet(self._receipts)

    def result(self) -> DataFrame:
        return self._totals.read()

    def _sums(self, changes_df: DataFrame) -> DataFrame:
        deltas_df = union_all(
            changes_df.select("monat", f"{contribution_col}.*").withColumns(
                {"sign": lit(sign), "gewicht": sign * col("gewicht")}
            )
            for contribution_col, sign in (("now", 1), ("before", -1))
        )
        attributed_df = deltas_df.withColumn("customer", attribution.paying_customer())
        by_customer = attribution.select_in_scope_parcels(attributed_df).groupBy(
            *self.keys
        )
        return by_customer.agg(
            F.sum("sign").alias("parcels"),
            F.sum("gewicht").alias("gewicht_sum"),
            total_where(col("announced_ekp").isNotNull(), "sign").alias(
                "announced_parcels"
            ),
        )


def _first_and_last_rows(event_type: str) -> tuple[Column, Column]:
    """Return the first and last row of an event type by batch timestamp.

    A single batch never replaces both, even if the clock moves backwards.
    """
    timestamped_row = when(
        col(event_type).isNotNull(), struct("arrival", col(event_type).alias("row"))
    )
    return F.min(timestamped_row), F.max(timestamped_row)


def _previous_best_row(event_type: str, batch_timestamp: Column) -> Column:
    """Return the row that was counted before this batch.

    Use the latest receipt if there is one, otherwise the first or last row from another batch.
    """
    latest_receipt = F.max("counted")
    candidates = (
        when(entry["arrival"] != batch_timestamp, entry["row"])
        for entry in _first_and_last_rows(event_type)
    )
    return when(latest_receipt.isNotNull(), latest_receipt[event_type]).otherwise(
        coalesce(*candidates)
    )


def _is_best_row_recoverable(event_type: str) -> Column:
    """Return whether the next batch can recover the current best row without a new receipt."""
    best_row = F.max(event_type)
    latest_receipt = F.max("counted")
    first_is_best, last_is_best = (
        entry["row"].eqNullSafe(best_row) for entry in _first_and_last_rows(event_type)
    )
    return when(
        latest_receipt.isNotNull(), latest_receipt[event_type].eqNullSafe(best_row)
    ).otherwise(first_is_best & last_is_best)


def _compute_state_changes(state_df: DataFrame) -> DataFrame:
    """Return scanned parcels' ``now`` and ``before`` contributions and any required ``receipt``."""
    current = _contribution_to_totals("scan", "notice")
    previous = _contribution_to_totals("earlier_scan", "earlier_notice")
    needs_receipt = ~col("remembered")
    receipt = when(needs_receipt, struct("sendungs_code", *_EVENT_TYPES)).alias(
        "receipt"
    )
    changed_df = state_df.dropna(subset=["scan"]).filter(
        needs_receipt | ~current.eqNullSafe(previous)
    )
    return changed_df.select(
        "monat", current.alias("now"), previous.alias("before"), receipt
    )


def _contribution_to_totals(scan_col: str, announcement_col: str) -> Column:
    """Return the scan and announcement fields used in the totals, or null if there is no scan."""
    contribution = struct(
        f"{scan_col}.gewicht",
        f"{scan_col}.scanned_ekp",
        f"{announcement_col}.announced_ekp",
    )
    return when(col(scan_col).isNotNull(), contribution)


def _receipts(state_df: DataFrame, batch_id: int) -> DataFrame:
    receipt = struct(lit(batch_id).cast("long").alias("batch_id"), "scan", "notice")
    return state_df.select(*PARCEL_MONTH_KEYS, receipt.alias("counted"))


def _sum_nonzero_totals(totals: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Sum the totals per key and drop fully retracted rows, where every sum is zero."""
    sums_df = merge_partial_sums([totals], keys)
    return sums_df.filter(
        greatest(*(col(name) != 0 for name in sums_df.drop(*keys).columns))
    )
