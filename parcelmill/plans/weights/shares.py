"""Distribution of parcels across weight classes, by account and by mean weight.

Shares are rounded to six decimal places and mean weights to one. Rounded shares are summed as
decimals, so results do not depend on aggregation order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, concat, count, struct, when

from parcelmill.functions.numbers import safe_divide, round_half_even, row_sum
from parcelmill.functions.weights import WeightClasses
from parcelmill.operators.joins import lookup_join
from parcelmill.plans.weights.attribution import LABEL_COLUMNS, select_in_scope_parcels

SHARE_DECIMALS = 6
WEIGHT_DECIMALS = 1


def parcel_weight_histogram(parcels: DataFrame, classes: WeightClasses) -> DataFrame:
    """Aggregate total weight and class counts for each account of an in-scope paying customer.

    The account key concatenates the customer number with the procedure and participation from the
    scanned label. If those columns are absent, the customer number alone is used.
    """
    label_columns = [name for name in LABEL_COLUMNS if name in parcels.columns]
    in_scope_df = select_in_scope_parcels(parcels).withColumn(
        "abrnr", concat("ekpnr", *label_columns)
    )
    return in_scope_df.groupBy("abrnr", "ekpnr").agg(*classes.histogram("gewicht"))


def with_shares(histogram: DataFrame, classes: WeightClasses) -> DataFrame:
    """Add the parcel count (``anz_sdg``), rounded mean weight and rounded class shares."""
    shares = {
        name: round_half_even(s, SHARE_DECIMALS) for name, s in classes.shares().items()
    }
    mean_weight = round_half_even(
        safe_divide("gewicht_sum", classes.parcels()), WEIGHT_DECIMALS
    )
    return histogram.withColumns(
        {"anz_sdg": classes.parcels(), "gewicht_avg": mean_weight, **shares}
    )


def weight_shares(
    histogram: DataFrame, mapping: DataFrame, classes: WeightClasses
) -> DataFrame:
    """Return account mean weights and class shares, one row per mapping row with a calculation."""
    joined_df = lookup_join(
        _select_account_calculations(mapping),
        histogram.dropna(subset=["abrnr"]),
        ["abrnr"],
    )
    return with_shares(joined_df.select(*histogram.columns, "kalknr"), classes)


def weight_distribution(shares: DataFrame, classes: WeightClasses) -> DataFrame:
    """Average the class shares for each mean weight, without weighting by account volume."""
    share_sums = {
        name: F.sum(_share_as_decimal(name)) for name in classes.share_columns
    }
    account_count = bround(row_sum(share_sums.values())).cast("long")
    estimates = [
        round_half_even(safe_divide(total, account_count), SHARE_DECIMALS).alias(
            f"{name}_est"
        )
        for name, total in share_sums.items()
    ]
    return (
        shares.dropna(subset=["gewicht_avg"])
        .groupBy(col("gewicht_avg").alias("gewicht_avg_est"))
        .agg(account_count.alias("anz_kunde"), *estimates)
    )


def compute_weight_estimate_error(
    shares: DataFrame, distribution: DataFrame, classes: WeightClasses
) -> DataFrame:
    """Compute the fraction of each account's parcels that the estimated shares misclassify."""
    accounts = shares.select(
        "abrnr", "anz_sdg", "gewicht_avg", *classes.share_columns
    ).distinct()
    estimates = distribution.withColumnRenamed("gewicht_avg_est", "gewicht_avg")
    abs_errors = [
        F.abs(_share_as_decimal(name) - _share_as_decimal(f"{name}_est"))
        for name in classes.share_columns
    ]
    return lookup_join(accounts, estimates, ["gewicht_avg"]).select(
        "abrnr",
        "anz_sdg",
        "gewicht_avg",
        "anz_kunde",
        (row_sum(abs_errors) / 2).alias("misplaced_share"),
    )


def calculation_weight_shares(
    histogram: DataFrame, mapping: DataFrame, classes: WeightClasses
) -> DataFrame:
    """Return the unrounded mean weight and class shares per customer and price calculation."""
    accounts = histogram.dropna(subset=["abrnr"])
    calculation_totals = (
        lookup_join(
            _select_account_calculations(mapping).distinct(), accounts, ["abrnr"]
        )
        .groupBy("ekpnr", "kalknr")
        .agg(
            count("*").alias("accounts"),
            *(
                F.sum(name).alias(name)
                for name in ("gewicht_sum", *classes.count_columns)
            ),
        )
    )
    return calculation_totals.select(
        "ekpnr",
        "kalknr",
        "accounts",
        classes.parcels().alias("anz_sdg"),
        safe_divide("gewicht_sum", classes.parcels()).alias("gewicht_avg"),
        *(share.alias(name) for name, share in classes.shares().items()),
    )


def weight_mix_drift(
    parcels: DataFrame, recent_months: Sequence[int], classes: WeightClasses
) -> DataFrame:
    """Compare each customer's class shares in ``recent_months`` with those in all other months.

    ``drift`` is the total variation distance: the share of parcels that would have to change
    class for the two distributions to match.
    """
    is_recent = col("monat").isin(*recent_months)
    periods = {"earlier": ~is_recent, "recent": is_recent}
    histograms = [
        struct(*classes.histogram(when(in_period, col("gewicht")))).alias(period)
        for period, in_period in periods.items()
    ]
    class_counts = {
        p: [col(p)[name] for name in classes.count_columns] for p in periods
    }
    totals = {p: row_sum(class_counts[p]) for p in periods}
    abs_diffs = [
        F.abs(
            safe_divide(earlier, totals["earlier"])
            - safe_divide(recent, totals["recent"])
        )
        for earlier, recent in zip(class_counts["earlier"], class_counts["recent"])
    ]
    customer_histograms = (
        select_in_scope_parcels(parcels).groupBy("ekpnr").agg(*histograms)
    )
    return customer_histograms.filter(
        (totals["earlier"] > 0) & (totals["recent"] > 0)
    ).select(
        "ekpnr",
        *(totals[p].alias(f"parcels_{p}") for p in periods),
        *(
            safe_divide(col(p)["gewicht_sum"], totals[p]).alias(f"gewicht_avg_{p}")
            for p in periods
        ),
        (row_sum(abs_diffs) / 2).alias("drift"),
    )


def _select_account_calculations(mapping: DataFrame) -> DataFrame:
    return mapping.select("abrnr", "kalknr").dropna()


def _share_as_decimal(column_name: str) -> Column:
    return col(column_name).cast(f"decimal({SHARE_DECIMALS + 1},{SHARE_DECIMALS})")
