"""Parcel volume per framework contract.

Active contracts are resolved once per account and day, so each scan joins only to the contracts
that apply to it, usually one. For accounts with many concurrent contracts, parcels are
pre-aggregated so that only the counts fan out in the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    floor,
    lit,
    when,
)

from parcelmill.functions.aggregates import total
from parcelmill.functions.dates import to_date_key, to_year_month
from parcelmill.functions.keys import label_account_key
from parcelmill.operators.joins import lookup_join
from parcelmill.operators.periods import join_active_periods
from parcelmill.operators.rows import latest_per_key, union_all
from parcelmill.plans.contracts.framework import contract_periods
from parcelmill.sources.scratch import materialize

_ACCOUNT_DAY_KEYS = ["abrnr", "day"]
_PARCEL_MONTH_KEYS = ["sendungs_code", "monat"]


def contract_parcel_volume(
    scans: DataFrame, framework_contracts: DataFrame, fanout_threshold: int = 8
) -> DataFrame:
    """Count distinct parcels and accounts per month and contract active on the scan date.

    Scans with no active contract are counted under a null contract. Parcels are pre-aggregated for
    account-days with at least ``fanout_threshold`` contracts; this does not affect the result.
    """
    weighed_scans = materialize(_filter_weighed_scans(scans))
    active_periods = join_active_periods(
        contract_periods(framework_contracts), weighed_scans, ["abrnr"]
    )
    daily_contracts = materialize(
        active_periods.select(*_ACCOUNT_DAY_KEYS, "contract").distinct()
    )
    high_fanout_days = materialize(
        daily_contracts.groupBy(_ACCOUNT_DAY_KEYS)
        .count()
        .filter(col("count") >= fanout_threshold)
    )
    contract_parcels = _pool_contract_parcels(
        weighed_scans, daily_contracts, high_fanout_days
    )
    return contract_parcels.groupBy(
        col("contract").alias("rahmenvertrag"), "monat"
    ).agg(
        (count_distinct("sendungs_code") + total("pooled")).alias("parcels"),
        count_distinct("abrnr").alias("accounts"),
    )


def _filter_weighed_scans(scans: DataFrame) -> DataFrame:
    return (
        scans.filter((col("gewicht") > 0) & (col("auftraggeber_ekp") > 0))
        .dropna(subset=["sendungs_code", "ereignis_datum", "verf", "teiln"])
        .select(
            "sendungs_code",
            label_account_key().alias("abrnr"),
            to_date_key("ereignis_datum").alias("day"),
            to_year_month("ereignis_datum").alias("monat"),
        )
    )


def _pool_contract_parcels(
    weighed_scans: DataFrame, daily_contracts: DataFrame, high_fanout_days: DataFrame
) -> DataFrame:
    """Return parcels per contract and month, as pre-aggregated ``pooled`` counts or parcel codes.

    A parcel's ``pool`` is its account with the most concurrent contracts that month, and ``days``
    is a bitmask of the high-fan-out days on which it was scanned there. To avoid double counting,
    its remaining scans keep the parcel code only for contracts that the pool does not cover.
    """
    pool_candidates = (
        lookup_join(weighed_scans, high_fanout_days, _ACCOUNT_DAY_KEYS)
        .groupBy(*_PARCEL_MONTH_KEYS, col("abrnr").alias("pool"))
        .agg(F.max("count").alias("contracts"), bit_or(_day_bitmask()).alias("days"))
    )
    parcel_pools = materialize(
        latest_per_key(pool_candidates, _PARCEL_MONTH_KEYS, ["contracts"]).drop(
            "contracts"
        )
    )
    month = floor(col("day") / 100).cast("int").alias("monat")
    by_month = daily_contracts.groupBy(col("abrnr").alias("pool"), month, "contract")
    pool_contracts = materialize(
        by_month.agg(bit_or(_day_bitmask()).alias("contract_days"))
    )
    is_counted_in_pool = col("days").bitwiseAND(col("contract_days")) != 0

    pool_sizes = parcel_pools.groupBy("pool", "monat", "days").agg(
        count("*").alias("pooled")
    )
    pooled_counts = lookup_join(pool_sizes, pool_contracts, ["pool", "monat"]).filter(
        is_counted_in_pool
    )

    is_pooled_scan = (col("abrnr") == col("pool")) & (
        col("days").bitwiseAND(_day_bitmask()) != 0
    )
    unpooled_scans = lookup_join(
        weighed_scans, parcel_pools, _PARCEL_MONTH_KEYS, "left"
    ).filter(_is_false_or_null(is_pooled_scan))
    scan_contracts = materialize(
        lookup_join(unpooled_scans, daily_contracts, _ACCOUNT_DAY_KEYS, "left")
    )
    with_pool_coverage = lookup_join(
        scan_contracts, pool_contracts, ["pool", "monat", "contract"], "left"
    )
    uncounted_code = when(_is_false_or_null(is_counted_in_pool), col("sendungs_code"))
    return union_all(
        [
            pooled_counts.withColumnRenamed("pool", "abrnr"),
            with_pool_coverage.withColumn("sendungs_code", uncounted_code),
        ]
    )


def _day_bitmask() -> Column:
    """Encode a yyyymmdd day as a single bit, so that a month's set of days fits in one long."""
    return call_function("shiftleft", lit(1).cast("long"), col("day") % 100)


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
