"""A like-for-like monthly volume index, adjusted for new and churned accounts.

Each account is observed from its first active month to its last (its active span), and its monthly
count is modelled as an account level times a month factor. The fit depends on the data only through
the monthly totals of accounts with the same span. Spark aggregates any number of accounts to those
totals, at most 300 rows for two years, and the factors are then fitted on the driver.
"""

import logging
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode

from parcelmill.functions.aggregates import total_where
from parcelmill.months import months_before
from parcelmill.plans.accounts.volumes import select_valid_account_volume
from parcelmill.products import Product
from parcelmill.sources.scratch import materialize

log = logging.getLogger(__name__)

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200


def build_monthly_series(
    volumes: DataFrame, keys: Sequence[str], months: Sequence[int]
) -> DataFrame:
    """Aggregate each key's positive shipments into a ``counts`` array with one entry per month."""
    counts = [
        total_where(col("jahr_monat") == month, "num_sendung") for month in months
    ]
    return (
        volumes.filter(col("num_sendung") > 0)
        .groupBy(*keys)
        .agg(
            array(*counts).alias("counts"),
            F.min("jahr_monat").alias("first_month"),
            F.max("jahr_monat").alias("last_month"),
        )
    )


def aggregate_by_active_span(series: DataFrame, months: Sequence[int]) -> DataFrame:
    """Count ``accounts`` and sum their ``counts`` element-wise, grouped by first and last month."""
    monthly_totals = array(*(F.sum(col("counts")[idx]) for idx in range(len(months))))
    by_span = series.groupBy("first_month", "last_month")
    return by_span.agg(count("*").alias("accounts"), monthly_totals.alias("counts"))


def compute_month_factors(spans: DataFrame, months: Sequence[int]) -> dict[int, float]:
    """Fit a factor, normalized to mean 1, per active month from :func:`aggregate_by_active_span`."""
    rows = sorted(spans.select("first_month", "last_month", "counts").collect())
    if not rows:
        return {}
    first_months, last_months, counts = (np.array(values) for values in zip(*rows))
    active_mask = counts.any(axis=0)
    fitted_months = np.array(months)[active_mask]
    observed_mask = (first_months[:, None] <= fitted_months) & (
        fitted_months <= last_months[:, None]
    )
    return dict(
        zip(
            fitted_months.tolist(),
            _fit_month_factors(observed_mask, counts[:, active_mask]).tolist(),
        )
    )


def like_for_like_index(
    monthly_volume: DataFrame,
    product: Product,
    reference_date: date,
    num_months: int = 24,
) -> DataFrame:
    """Return the observed account count, shipment total and index for each month with shipments."""
    months = months_before(reference_date, num_months)
    volumes = select_valid_account_volume(monthly_volume, months).filter(
        col("verfa") == product.procedure
    )
    spans = materialize(
        aggregate_by_active_span(
            build_monthly_series(volumes, ["ekpnr", "teiln"], months), months
        )
    )
    factors = compute_month_factors(spans, months)
    month_factor = lit([factors.get(month, 0.0) for month in months])[col("place")]
    return (
        spans.select("*", posexplode("counts").alias("place", "count"))
        .withColumn("jahr_monat", lit(months)[col("place")])
        .filter(col("jahr_monat").between(col("first_month"), col("last_month")))
        .groupBy("jahr_monat")
        .agg(
            F.sum("accounts").alias("accounts"),
            F.sum("count").alias("shipments"),
            F.max(month_factor).alias("volume_index"),
        )
        .filter(col("shipments") > 0)
    )


def _fit_month_factors(observed_mask: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Solve for the month factors at which fitted and observed totals match per span and month.

    Newton's method on the log factors converges even when few accounts link two ranges of months,
    where iterative proportional fitting would be very slow.
    """
    span_totals = counts.sum(axis=1)
    month_totals = counts.sum(axis=0)
    log_factors = np.zeros(len(month_totals))
    for _ in range(_MAX_ITERATIONS):
        shares = observed_mask * np.exp(log_factors)
        shares /= shares.sum(axis=1, keepdims=True)
        fitted_totals = span_totals @ shares
        jacobian = (
            np.eye(len(log_factors))
            - (shares.T * span_totals) @ shares / fitted_totals[:, None]
        )
        step = np.linalg.lstsq(jacobian, month_totals / fitted_totals - 1, rcond=1e-13)[
            0
        ]
        log_factors += step / max(1.0, np.ptp(step))
        if np.ptp(step) < _TOLERANCE:
            break
    else:
        log.warning(
            "Month factors still move by %.2g after %d steps",
            np.ptp(step),
            _MAX_ITERATIONS,
        )
    factors = np.exp(log_factors - log_factors.max())
    return factors / factors.mean()
