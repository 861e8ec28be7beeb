"""Entry points that compute margin results from a directory of source tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelmill.operators.columns import cast_decimals_to_double
from parcelmill.plans.margins import margins
from parcelmill.run import Run
from parcelmill.settings import DEFAULT_SETTINGS, Settings
from parcelmill.sources.tables import PROMO


def contribution_margins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's revenue, margin and cost coverage over twelve and six months."""
    run = Run(spark, data_dir, settings)
    return run.save(
        "contribution_margins", _run_analysis(run, margins.contribution_margins)
    )


def margin_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each customer's margin change into volume, price and unit cost effects."""
    return _run_analysis(Run(spark, data_dir, settings), margins.margin_bridge)


def _run_analysis(run: Run, analysis_fn: Callable[..., DataFrame]) -> DataFrame:
    bookings = margins.build_ledger(
        run.sources["account_revenue"], run.sources["process_costs"]
    )
    promo_accounts = run.sources.listed(PROMO)
    return cast_decimals_to_double(
        analysis_fn(bookings, promo_accounts, run.product, run.reference_date)
    )
