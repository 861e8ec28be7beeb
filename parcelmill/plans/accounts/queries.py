"""Account queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from parcelmill.months import months_before
from parcelmill.operators.columns import cast_decimals_to_double
from parcelmill.plans.accounts import (
    checks,
    dormancy,
    forecast,
    profile,
    trends,
    volume_index,
)
from parcelmill.run import Run
from parcelmill.settings import DEFAULT_SETTINGS, Settings
from parcelmill.sources.tables import PROMO, SINCE, SMALL, Sources


def start_month_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild start months from each account's first observed activity and save the result."""
    run = Run(spark, data_dir, settings)
    repaired = checks.repair_start_months(
        run.sources.listed(SINCE),
        run.sources["monthly_volume"],
        run.sources["parcel_scans"],
    )
    return run.save("customer_since", repaired)


def rolling_horizons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute trailing shipment counts as of each of the last twelve reference months."""
    sources = Sources(spark, data_dir)
    excluded = sources.listed(PROMO, SMALL)
    return profile.rolling_horizons(
        sources["monthly_volume"], excluded, settings.reference_date
    )


def seasonal_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly shipment shares per customer and overall, for peak surcharges."""
    volumes = Sources(spark, data_dir)["monthly_volume"]
    return trends.seasonal_distribution(
        volumes, settings.product, settings.reference_date
    )


def volume_year_over_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute and classify the year-over-year change in shipments by customer and product."""
    volumes = Sources(spark, data_dir)["monthly_volume"]
    return trends.compute_volume_year_over_year(volumes, settings.reference_date)


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly account retention for each start-month cohort."""
    sources = Sources(spark, data_dir)
    volumes = sources["monthly_volume"]
    return trends.cohort_retention(
        sources.listed(SINCE), volumes, settings.reference_date
    )


def top_customers_per_team(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten customers by shipment count for each key-account team."""
    sources = Sources(spark, data_dir)
    shipments = trends.aggregate_customer_shipments(
        sources["monthly_volume"], settings.reference_date
    )
    return trends.top_customers_per_team(shipments, sources["customer_groups"])


def volume_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the cost system's volumes with the shipment counts by account and month."""
    sources = Sources(spark, data_dir)
    return checks.reconcile_volumes(
        sources["cost_drivers"], sources["monthly_volume"], settings.reference_date
    )


def orphan_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find active accounts that would be dropped from reports because master data is missing."""
    sources = Sources(spark, data_dir)
    return checks.find_orphan_accounts(
        sources["monthly_volume"],
        sources["account_contracts"],
        sources.listed(SINCE),
        sources["price_conditions"],
        settings.reference_date,
    )


def like_for_like_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a two-year monthly volume index, adjusted for new and churned accounts."""
    volumes = Sources(spark, data_dir)["monthly_volume"]
    return volume_index.like_for_like_index(
        volumes, settings.product, settings.reference_date
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each account's shipments for the next two months, alongside the actuals."""
    volumes = Sources(spark, data_dir)["monthly_volume"]
    return forecast.volume_forecast(volumes, settings.reference_date)


def dormancy_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each account's dormancy risk as of one quarter ago and attach the observed outcome."""
    run = Run(spark, data_dir, settings)
    volumes = run.sources["monthly_volume"]
    as_of_month = months_before(run.reference_date, dormancy.MONTHS_PER_QUARTER + 1)[0]
    snapshots = dormancy.build_account_snapshots(volumes, as_of_month)
    model = dormancy.fit_dormancy_model(snapshots)
    run.save("dormancy_model", model.to_table(spark))
    return dormancy.with_outcomes(
        dormancy.score_accounts(snapshots, model, as_of_month), volumes, as_of_month
    )
