"""Per-account shipment counts and litres, by month and over trailing horizons."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, least, lit, when

from parcelmill.functions.aggregates import total, total_where, weighted_total
from parcelmill.functions.dates import month_index
from parcelmill.functions.keys import account_key
from parcelmill.functions.numbers import safe_divide, round_half_even
from parcelmill.months import months_around, months_before
from parcelmill.operators.aggregates import month_columns
from parcelmill.operators.joins import exclude_aggregated
from parcelmill.plans.accounts.volumes import (
    select_valid_account_volume,
    get_recorded_start_months,
)

ACCOUNT_KEY_PARTS = ["ekpnr", "verfa", "teiln"]
ACCOUNT_COLUMNS = ["abrnr", *ACCOUNT_KEY_PARTS]

# Trailing window lengths, in months, for the account metrics.
HORIZONS = (1, 3, 6, 9, 12)


def aggregate_monthly_totals(
    monthly_volume: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Sum litres (``vol_ber``) and shipments (``num_sendung``) per account and month."""
    by_month = select_valid_account_volume(monthly_volume, months).groupBy(
        "jahr_monat", *ACCOUNT_KEY_PARTS
    )
    totals = by_month.agg(
        account_key(*ACCOUNT_KEY_PARTS).alias("abrnr"),
        weighted_total("vol_ber", "num_sendung").alias("vol_ber"),
        F.sum("num_sendung").alias("num_sendung"),
    )
    return totals.select("jahr_monat", *ACCOUNT_COLUMNS, "vol_ber", "num_sendung")


def attach_customer_since(totals: DataFrame, customer_since: DataFrame) -> DataFrame:
    """Add ``kunden_seit``: the recorded start month, if any, capped at the row's month."""
    capped_start = when(col("recorded").isNotNull(), least("recorded", "jahr_monat"))
    joined = totals.join(get_recorded_start_months(customer_since), "abrnr", "left")
    return joined.select(*totals.columns, capped_start.alias("kunden_seit"))


def build_account_month_base(
    monthly_volume: DataFrame,
    customer_since: DataFrame,
    excluded: DataFrame,
    reference_date: date,
) -> DataFrame:
    """Return the last twelve months of totals for each non-excluded account, with its start month.

    Aggregating first leaves at most twelve rows per account. These are repartitioned once, so both
    joins and any downstream aggregation by account reuse the same partitioning.
    """
    totals = aggregate_monthly_totals(
        monthly_volume, months_before(reference_date)
    ).repartition("abrnr")
    base = attach_customer_since(exclude_aggregated(totals, excluded), customer_since)
    return base.select(
        "jahr_monat", *ACCOUNT_COLUMNS, "kunden_seit", "vol_ber", "num_sendung"
    )


def find_start_month_conflicts(base: DataFrame) -> DataFrame:
    """Find accounts with conflicting start months, caused by shipments before the recorded start."""
    start_month_counts = base.groupBy("abrnr").agg(
        count_distinct("kunden_seit").alias("start_months")
    )
    return start_month_counts.filter(col("start_months") > 1)


def build_horizon_aggregates(
    reference_date: date, horizons: Sequence[int] = HORIZONS
) -> list[Column]:
    """Build aggregates for an account's start month and each horizon's shipments and mean litres.

    A horizon that begins before the account's start is null rather than misleadingly low.
    """
    start_month = F.min("kunden_seit")
    columns = [start_month.alias("kunden_seit")]
    for horizon in horizons:
        first_month = months_before(reference_date, horizon)[0]
        in_horizon = col("jahr_monat") >= first_month
        has_full_history = start_month <= first_month
        shipment_count = total_where(in_horizon, "num_sendung")
        mean_litres = round_half_even(
            safe_divide(total_where(in_horizon, "vol_ber"), shipment_count), 2
        )
        columns.append(
            when(has_full_history, shipment_count).alias(
                shipment_count_column_name(horizon)
            )
        )
        columns.append(
            when(has_full_history, mean_litres).alias(f"vol_{horizon:02}m_avg")
        )
    return columns


def account_profile(base: DataFrame, reference_date: date) -> DataFrame:
    """Return one row per account with a start month: twelve pivoted months, then horizon metrics."""
    measures = {"mnt": "num_sendung", "vol": "vol_ber"}
    pivoted_columns = month_columns(
        "jahr_monat", months_before(reference_date), measures, total
    )
    with_start_month = base.filter(col("kunden_seit").isNotNull())
    return with_start_month.groupBy(*ACCOUNT_COLUMNS).agg(
        *pivoted_columns, *build_horizon_aggregates(reference_date)
    )


def rolling_horizons(
    monthly_volume: DataFrame,
    excluded: DataFrame,
    reference_date: date,
    num_months: int = 12,
) -> DataFrame:
    """Compute trailing shipment counts for the last ``num_months`` reference months in one pass."""
    max_horizon = max(HORIZONS)
    totals = aggregate_monthly_totals(
        monthly_volume, months_before(reference_date, num_months + max_horizon - 1)
    )
    # There is one row per account and month here. Repartition before exploding by reference
    # month to avoid shuffling the exploded rows.
    included_totals = exclude_aggregated(totals.repartition("abrnr"), excluded)
    reference_months = months_around(reference_date, 1 - num_months, 0)
    age = col("age")
    return (
        included_totals.withColumn("ref_month", explode(lit(reference_months)))
        .withColumn("age", month_index("ref_month") - month_index("jahr_monat"))
        .filter(age.between(1, max_horizon))
        .groupBy("abrnr", "ref_month")
        .agg(
            *(
                total_where(age <= n, "num_sendung").alias(
                    shipment_count_column_name(n)
                )
                for n in HORIZONS
            ),
            safe_divide(total("vol_ber"), total("num_sendung")).alias(
                f"vol_{max_horizon:02}m_avg"
            ),
        )
    )


def shipment_count_column_name(horizon: int) -> str:
    """Return the name of the shipment count column for a horizon."""
    return f"amount_{horizon:02}m"
