"""Approximate scan aggregates using bounded-size sketches, without shuffling the raw scans."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from parcelmill.functions.aggregates import approx_top_values
from parcelmill.functions.dates import in_months, month_index, to_year_month
from parcelmill.functions.keys import is_customer_in_scope
from parcelmill.months import date_to_month
from parcelmill.products import PROCEDURES

# 2**15 registers give a standard error below 0.6% in a 32 kB sketch.
_HLL_LG_CONFIG_K = 15

# The rank error of a quantile is at most 1/accuracy of the customer's row count.
_QUANTILE_ACCURACY = 2000

# With this many counters, a customer's count is overestimated by under 0.06% of the month's rows.
_NUM_COUNTERS = 6000
_COUNT_MARGIN = 0.001


def select_customer_scans(scans: DataFrame, months: Sequence[int]) -> DataFrame:
    """Select scans in ``months`` with a positive weight and an in-scope label ``customer``."""
    predicate = in_months("ereignis_datum", months) & is_customer_in_scope(
        "auftraggeber_ekp"
    )
    weighed_scans = scans.filter(predicate & (col("gewicht") > 0))
    return weighed_scans.withColumnRenamed("auftraggeber_ekp", "customer")


def build_monthly_sketches(scans: DataFrame, months: Sequence[int]) -> DataFrame:
    """Build scan counts and HLL sketches of parcels and customers per procedure and month."""
    predicate = in_months("ereignis_datum", months) & col("verf").isin(PROCEDURES)
    return (
        scans.filter(predicate & (col("gewicht") > 0))
        .groupBy("verf", to_year_month("ereignis_datum").alias("monat"))
        .agg(
            count("*").alias("scans"),
            _distinct_sketch("sendungs_code").alias("parcels"),
            _distinct_sketch("auftraggeber_ekp").alias("customers"),
        )
    )


def estimate_distinct_by_horizon(
    sketches: DataFrame, reference_date: date, horizons: Sequence[int]
) -> DataFrame:
    """Estimate distinct parcels and customers per trailing horizon by merging monthly sketches."""
    months_ago = month_index(lit(date_to_month(reference_date))) - month_index("monat")
    return (
        sketches.withColumn("horizon_months", explode(lit(list(horizons))))
        .filter(months_ago.between(1, col("horizon_months")))
        .groupBy("verf", "horizon_months")
        .agg(
            F.sum("scans").alias("scans"),
            hll_sketch_estimate(hll_union_agg("parcels")).alias("parcels_est"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_est"),
        )
    )


def estimate_weight_quantiles(
    scans: DataFrame, months: Sequence[int], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each customer's scan count and approximate weight percentiles."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantile_array = percentile_approx(
        col("gewicht").cast("double"), fractions, _QUANTILE_ACCURACY
    )
    quantiles = [
        quantile_array[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    by_customer = select_customer_scans(scans, months).groupBy("customer")
    return by_customer.agg(count("*").alias("scans"), *quantiles)


def find_heavy_hitters(scans: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all customers with at least ``min_share`` of a month's scans.

    The result may include false positives just below that share.
    """
    if min_share < 2 * _COUNT_MARGIN:
        raise ValueError(
            f"The sketch cannot tell shares below {2 * _COUNT_MARGIN} apart"
        )
    threshold = min_share - _COUNT_MARGIN
    top_customers = approx_top_values(
        "auftraggeber_ekp", int(1 / threshold), _NUM_COUNTERS
    )
    return (
        scans.filter(
            col("ereignis_datum").isNotNull() & col("auftraggeber_ekp").isNotNull()
        )
        .groupBy(to_year_month("ereignis_datum").alias("monat"))
        .agg(top_customers.alias("frequent"), count("*").alias("month_scans"))
        .select(
            "monat", inline("frequent").alias("customer", "scans_est"), "month_scans"
        )
        .filter(col("scans_est") >= threshold * col("month_scans"))
    )


def _distinct_sketch(column_name: str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        when(col(column_name).isNotNull(), xxhash64(column_name)), _HLL_LG_CONFIG_K
    )
