"""Per-account shipment forecasts.

An account's level is an exponentially weighted mean of its recent months, after removing spikes
and seasonality. The forecast is that level times the seasonal factor of the target month. Seasonal
factors are estimated across all accounts and years, and the decay rate is selected by backtesting
on the most recent months.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    element_at,
    explode,
    floor,
    get,
    lit,
    posexplode,
    rint,
    signum,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from parcelmill.functions.numbers import safe_divide, row_sum
from parcelmill.months import months_around, months_before
from parcelmill.operators.columns import with_columns_evaluated_once
from parcelmill.plans.accounts.volume_index import (
    compute_month_factors,
    build_monthly_series,
    aggregate_by_active_span,
)
from parcelmill.plans.accounts.volumes import (
    select_valid_account_volume,
    active_months,
    collect_shipping_months,
)
from parcelmill.sources.scratch import materialize

# Candidate decay rates: the weight of a month relative to the following month.
DECAY_RATES = (0.4, 0.55, 0.7, 0.8, 0.9)

# An account with no shipments for this many months is treated as churned.
INACTIVE_MONTHS = 2

# A month above this multiple of the account's median is an outlier or data error, not a level shift.
SPIKE_FACTOR = 10

_BACKTEST_MONTHS = 6

# With few accounts a seasonal factor can be near zero, which would inflate the deseasonalized level.
_MIN_SEASONAL_FACTOR = 0.1


def volume_forecast(
    monthly_volume: DataFrame, reference_date: date, horizon: int = 2
) -> DataFrame:
    """Forecast ``horizon`` months from the reference date for accounts active in the last year.

    ``forecast`` uses only months before the reference date. For evaluation, the result includes
    the ``actual`` shipments recorded so far and the last year's monthly mean as a ``baseline``.
    """
    recent_months = months_before(reference_date, 12 + _BACKTEST_MONTHS)
    history_months = sorted(
        collect_shipping_months(monthly_volume, recent_months[-1]).union(recent_months)
    )
    forecast_months = months_around(reference_date, 0, horizon - 1)
    raw_series = build_monthly_series(
        select_valid_account_volume(monthly_volume, history_months),
        ["abrnr"],
        history_months,
    )
    last_year_total = row_sum(element_at("counts", -lag) for lag in range(1, 13))
    series = materialize(
        _replace_spikes_with_median(
            raw_series.withColumn("baseline", last_year_total / 12)
        )
    )
    seasonal_factors = _compute_seasonal_factors(series, history_months)
    history_factors = [seasonal_factors[month % 100] for month in history_months]
    level = _smoothed_level(
        lit(len(history_months)),
        lit(_select_decay_rate(series, history_factors)),
        history_factors,
    )
    forecasts = (
        series.filter(col("last_month") >= history_months[-12])
        .select("abrnr", "baseline", level.alias("level"))
        .select("*", posexplode(lit(forecast_months)).alias("step", "jahr_monat"))
    )
    forecast_factor = lit([seasonal_factors[month % 100] for month in forecast_months])[
        col("step")
    ]
    actuals = active_months(monthly_volume, forecast_months)
    return forecasts.join(actuals, ["abrnr", "jahr_monat"], "left").select(
        "abrnr",
        "jahr_monat",
        zeroifnull("shipments").alias("actual"),
        "baseline",
        (col("level") * forecast_factor).alias("forecast"),
    )


def _replace_spikes_with_median(series: DataFrame) -> DataFrame:
    """Replace each spike in ``counts`` with the account's median non-zero monthly count."""
    nonzero_counts = sort_array(array_remove("counts", 0))
    median_expr = get(nonzero_counts, floor((size(nonzero_counts) - 1) / 2).cast("int"))
    median_col = col("usual")
    counts = transform(
        "counts", lambda n: when(n / median_col > SPIKE_FACTOR, median_col).otherwise(n)
    )
    return (
        with_columns_evaluated_once(series, {"usual": median_expr})
        .withColumn("counts", counts)
        .drop("usual")
    )


def _compute_seasonal_factors(
    series: DataFrame, months: Sequence[int]
) -> dict[int, float]:
    """Return the mean like-for-like factor per month of the year, or 1 for months without data."""
    factors = defaultdict(list)
    for month, factor in compute_month_factors(
        aggregate_by_active_span(series, months), months
    ).items():
        factors[month % 100].append(max(factor, _MIN_SEASONAL_FACTOR))
    return {
        month_of_year: fmean(factors[month_of_year] or [1.0])
        for month_of_year in range(1, 13)
    }


def _smoothed_level(
    history_length: Column, decay_rate: Column, seasonal_factors: Sequence[float]
) -> Column:
    """Return an account's smoothed level over the last twelve months of ``counts[:history_length]``.

    Months without shipments are skipped: they are gaps in activity or precede the account's start,
    and the size of the forecast error depends on the typical month.
    """
    counts = col("counts")
    factors = lit(list(seasonal_factors))
    weighted_shipments = lit(0.0)
    exposure = lit(0.0)
    for idx in (history_length - lag for lag in range(12, 0, -1)):
        weighted_shipments = weighted_shipments * decay_rate + counts[idx]
        exposure = exposure * decay_rate + signum(counts[idx]) * factors[idx]
    is_active = (
        row_sum(counts[history_length - lag] for lag in range(1, INACTIVE_MONTHS + 1))
        > 0
    )
    return when(is_active, safe_divide(weighted_shipments, exposure)).otherwise(0.0)


def _select_decay_rate(series: DataFrame, seasonal_factors: Sequence[float]) -> float:
    """Return the decay rate with the lowest total absolute error over the backtest months."""
    history_length = col("known")
    backtests = series.withColumn("rate", explode(lit(list(DECAY_RATES)))).withColumn(
        "known",
        explode(
            lit(
                list(
                    range(
                        len(seasonal_factors) - _BACKTEST_MONTHS, len(seasonal_factors)
                    )
                )
            )
        ),
    )
    prediction = (
        _smoothed_level(history_length, col("rate"), seasonal_factors)
        * lit(list(seasonal_factors))[history_length]
    )
    # Round to whole shipments so the sum is order-independent and the selection is deterministic.
    total_abs_error = F.sum(F.abs(rint(prediction) - col("counts")[history_length]))
    errors_by_rate = dict(backtests.groupBy("rate").agg(total_abs_error).collect())
    return min(DECAY_RATES, key=lambda rate: errors_by_rate.get(rate, 0))
