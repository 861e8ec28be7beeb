"""Entry points that compute cost results from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from parcelmill.months import months_before
from parcelmill.operators.columns import cast_decimals_to_double
from parcelmill.plans.contracts.master import account_mapping
from parcelmill.plans.costs import jobs, unit_costs, window
from parcelmill.run import Run
from parcelmill.settings import DEFAULT_SETTINGS, Settings


def cost_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return twelve-month quantity and cost per non-promotional account and process level."""
    return jobs.cost_report(Run(spark, data_dir, settings))


def cost_driver_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return unit counts and mean unit size per account and month."""
    return jobs.cost_driver_report(Run(spark, data_dir, settings))


def delivery_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the delivered quantity per account over the last twelve months."""
    return jobs.delivery_report(Run(spark, data_dir, settings))


def account_unit_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's cost per unit and per litre."""
    run = Run(spark, data_dir, settings)
    costs = jobs.build_account_costs(run)
    units = jobs.build_account_units(run)
    return cast_decimals_to_double(unit_costs.account_unit_costs(costs, units))


def calculation_actual_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return actual account costs per price calculation, for comparison with its price."""
    run = Run(spark, data_dir, settings)
    accounts = jobs.build_account_costs(run).join(
        jobs.build_account_units(run), "abrnr", "left"
    )
    mapping = account_mapping(run.sources["account_contracts"])
    return jobs.calculation_actual_costs(run, accounts, mapping)


def unit_cost_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return accounts whose unit cost at a process stage exceeds three times the stage median."""
    costs = jobs.build_account_costs(
        Run(spark, data_dir, settings), by=[unit_costs.STAGE_COLUMN]
    )
    return cast_decimals_to_double(unit_costs.unit_cost_outliers(costs))


def variable_cost_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a linear model of variable cost on parcel size per stage, for new-customer quotes."""
    run = Run(spark, data_dir, settings)
    observations = unit_costs.build_cost_observations(
        run.sources["process_costs"],
        run.sources["cost_drivers"],
        run.product,
        run.reference_date,
    )
    return run.save("variable_cost_model", unit_costs.variable_cost_model(observations))


def target_cost_estimate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each customer's target cost from the rates of accounts with similar parcel sizes."""
    run = Run(spark, data_dir, settings)
    return jobs.target_cost_estimate(run, jobs.account_facts(run))


def customer_cost_data(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per customer with quantities, actual cost, target cost and contract data."""
    run = Run(spark, data_dir, settings)
    return jobs.customer_cost_data(run, jobs.account_facts(run))


def cost_window_rollforward(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Advance the stored twelve-month cost window by one month and return the changes.

    If the run has no report for the previous month, it is built and saved first. The operation
    is idempotent: a rerun writes nothing.
    """
    run = Run(spark, data_dir, settings)
    return cast_decimals_to_double(
        window.advance_window(run, months_before(run.reference_date)[-1])
    )
