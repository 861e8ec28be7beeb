"""Compute trailing shipment counts from the monthly volume stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from parcelmill.functions.aggregates import total_where, weighted_total
from parcelmill.months import date_to_month, months_before
from parcelmill.operators.joins import exclude_aggregated
from parcelmill.plans.accounts.profile import HORIZONS, shipment_count_column_name
from parcelmill.plans.accounts.volumes import select_valid_account_volume
from parcelmill.run import Run
from parcelmill.sources.keyed import KeyedTable
from parcelmill.sources.tables import PROMO, SMALL
from parcelmill.streaming.base import StreamJob


class AccountHorizons(StreamJob):
    """Maintain trailing shipment counts and annual volume in litres per non-excluded account.

    The state is one row per account, so Spark's built-in streaming aggregation is sufficient.
    Each micro-batch emits the updated accounts, which are upserted into the stored table.
    """

    name = "account_horizons"
    inputs = ("monthly_volume",)

    def __init__(self, run: Run):
        super().__init__(run)
        # State is only valid for the reference date it was built for.
        self.name = f"{self.name}_{date_to_month(run.reference_date)}"
        self._excluded = run.sources.listed(PROMO, SMALL)
        self._months = months_before(run.reference_date, max(HORIZONS))
        self._totals = KeyedTable(run.store, self.name, ["abrnr"])

    def prepare(self, monthly_volume: DataFrame) -> DataFrame:
        month = col("jahr_monat")
        shipment_counts = [
            total_where(month >= self._months[-horizon], "num_sendung").alias(
                shipment_count_column_name(horizon)
            )
            for horizon in HORIZONS
        ]
        litres = zeroifnull(weighted_total("vol_ber", "num_sendung"))
        by_account = select_valid_account_volume(monthly_volume, self._months).groupBy(
            "abrnr"
        )
        return by_account.agg(
            *shipment_counts, litres.alias("vol_12m"), F.max(month).alias("last_month")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(exclude_aggregated(batch_df, self._excluded), batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()
