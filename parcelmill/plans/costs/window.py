"""A rolling twelve-month cost report, updated incrementally by reading only the new month.

The report stores one ``cost_<yyyymm>`` column per month alongside the total. Expiring a month drops
its column, which removes exactly the amount originally added, even if the source has since changed.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when, zeroifnull

from parcelmill.functions.numbers import row_sum
from parcelmill.months import add_months
from parcelmill.operators.aggregates import month_columns
from parcelmill.operators.joins import exclude_aggregated, join_null_safe
from parcelmill.plans.costs.reports import select_product_bookings
from parcelmill.run import Run
from parcelmill.sources.tables import PROMO

log = logging.getLogger(__name__)

WINDOW_TABLE = "cost_window"
PREVIOUS_WINDOW_TABLE = "cost_window_previous"
WINDOW_MONTHS = 12
_KEY_COLUMNS = ["abrnr", "prozessebene_id"]


def build_window(run: Run, last_month: int) -> DataFrame:
    """Fully rebuild and save the report for the twelve months ending with ``last_month``."""
    return _store(
        run, _pivot_costs_by_month(run, _get_window_months(last_month)), last_month
    )


def get_last_stored_month(run: Run) -> int | None:
    """Return the last month of the stored report, or None if no report exists."""
    return run.store.note(WINDOW_TABLE).get("last_month")


def roll_forward(run: Run, month: int) -> DataFrame:
    """Add a month to the stored report and drop the oldest. Reapplying a month is a no-op."""
    stored_report = run.store.read(WINDOW_TABLE)
    last_month = get_last_stored_month(run)
    if month <= last_month:
        log.info("%s already covers %d", WINDOW_TABLE, month)
        return stored_report
    if month != add_months(last_month, 1):
        raise ValueError(
            f"{WINDOW_TABLE} ends with {last_month}, so {month} cannot be the next month"
        )
    run.store.copy(WINDOW_TABLE, PREVIOUS_WINDOW_TABLE)
    retained_costs = stored_report.drop(
        "cost", f"cost_{_get_window_months(last_month)[0]}"
    )
    return _store(
        run,
        join_null_safe(
            retained_costs, _pivot_costs_by_month(run, [month]), _KEY_COLUMNS, "full"
        ),
        month,
    )


def advance_window(run: Run, month: int) -> DataFrame:
    """Advance the stored report to ``month`` and return the month-over-month changes.

    A report that is missing or more than one month behind is first rebuilt for the previous month.
    A report already at ``month`` is left unchanged, and one past it raises ``ValueError``.
    See :func:`compute_cost_changes` for the result.
    """
    previous_month = add_months(month, -1)
    last_month = get_last_stored_month(run) or 0
    if last_month > month:
        raise ValueError(
            f"{WINDOW_TABLE} ends with {last_month} and cannot go back to {month}"
        )
    if last_month < previous_month:
        build_window(run, previous_month)
    current = roll_forward(run, month)
    if run.store.note(PREVIOUS_WINDOW_TABLE).get("last_month") == previous_month:
        return compute_cost_changes(run.store.read(PREVIOUS_WINDOW_TABLE), current)
    return compute_cost_changes(
        _build_window_report(
            _pivot_costs_by_month(run, _get_window_months(previous_month)),
            previous_month,
        ),
        current,
    )


def compute_cost_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two reports and classify the cost change per account and process level."""
    previous_cost = col("cost_previous")
    current_cost = col("cost_current")
    joined = join_null_safe(
        previous.select(*_KEY_COLUMNS, col("cost").alias("cost_previous")),
        current.select(*_KEY_COLUMNS, col("cost").alias("cost_current")),
        _KEY_COLUMNS,
        "full",
    )
    status = (
        when(previous_cost.isNull(), "added")
        .when(current_cost.isNull(), "removed")
        .when(previous_cost == current_cost, "same")
        .otherwise("changed")
    )
    return joined.withColumn("status", status)


def _get_window_months(last_month: int) -> list[int]:
    return [add_months(last_month, offset) for offset in range(1 - WINDOW_MONTHS, 1)]


def _pivot_costs_by_month(run: Run, months: list[int]) -> DataFrame:
    """Pivot costs to one column per month. Periods between December and January map to December."""
    period = col("monat")
    month_of_year = col("monat") % 100
    december = floor((period - 1) / 100).cast("int") * 100 + 12
    cost = zeroifnull("fix_kosten") + zeroifnull("var_kosten")
    totals = (
        select_product_bookings(run.sources["process_costs"], run.product)
        .filter((period >= months[0]) & (period < add_months(months[-1], 1)))
        .withColumn(
            "monat", when(month_of_year.between(1, 12), period).otherwise(december)
        )
        .withColumn("cost", cost)
        .groupBy(*_KEY_COLUMNS)
        .agg(*month_columns("monat", months, {"cost": "cost"}, F.sum))
    )
    return exclude_aggregated(
        totals.dropna(subset=["abrnr"]), run.sources.listed(PROMO)
    )


def _build_window_report(monthly_costs: DataFrame, last_month: int) -> DataFrame:
    cost_columns = [f"cost_{month}" for month in _get_window_months(last_month)]
    total_cost = row_sum(zeroifnull(name) for name in cost_columns).alias("cost")
    return monthly_costs.dropna(how="all", subset=cost_columns).select(
        *_KEY_COLUMNS, total_cost, *cost_columns
    )


def _store(run: Run, monthly_costs: DataFrame, last_month: int) -> DataFrame:
    return run.store.replace(
        WINDOW_TABLE,
        _build_window_report(monthly_costs, last_month),
        {"last_month": last_month},
    )
