"""Pipeline steps that build and save the cost results of a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelmill.months import months_before
from parcelmill.operators.columns import cast_decimals_to_double, cast_columns
from parcelmill.plans.accounts.volumes import aggregate_account_shipments
from parcelmill.plans.costs import reports, rollups, target
from parcelmill.run import Run
from parcelmill.sources.tables import PROMO

# Cost report schema, as declared by the target system.
COST_REPORT_COLUMN_TYPES = {
    "abrnr": "string",
    "ekpnr": "string",
    "prozessebene_id": "int",
    "prozessmenge": "double",
    "fixkosten": "double",
    "varkosten": "double",
}


def build_cost_report(run: Run) -> DataFrame:
    """Build the cost report with exact decimal sums, without saving it."""
    bookings = run.sources["process_costs"]
    promo_accounts = run.sources.listed(PROMO)
    return reports.cost_report(
        bookings, promo_accounts, run.product, run.reference_date
    )


def build_cost_driver_report(run: Run) -> DataFrame:
    """Build the cost-driver report with exact decimal sums, without saving it."""
    return reports.cost_driver_report(
        run.sources["cost_drivers"], run.product, run.reference_date
    )


def build_delivery_report(run: Run) -> DataFrame:
    """Build the delivery report with exact decimal sums, without saving it."""
    return reports.delivery_report(
        run.sources["process_costs"], run.product, run.reference_date
    )


def build_account_costs(run: Run, by: Sequence[str] = ()) -> DataFrame:
    """Build twelve-month cost totals per account, without saving them."""
    bookings = run.sources["process_costs"]
    promo_accounts = run.sources.listed(PROMO)
    months = months_before(run.reference_date)
    return reports.aggregate_account_costs(
        bookings, promo_accounts, run.product, months, by
    )


def build_account_units(run: Run) -> DataFrame:
    """Build twelve-month unit totals per account, without saving them."""
    months = months_before(run.reference_date)
    return reports.aggregate_account_units(
        run.sources["cost_drivers"], run.product, months
    )


def cost_report(run: Run) -> DataFrame:
    """Save and publish the cost report, keeping a copy that is not affected by re-keying."""
    report = run.save(
        "cost_report", cast_columns(build_cost_report(run), COST_REPORT_COLUMN_TYPES)
    )
    run.store.copy("cost_report", "cost_report_copy")
    run.publish("cost_report")
    return report


def cost_driver_report(run: Run) -> DataFrame:
    """Build and save the cost-driver report."""
    return run.save(
        "cost_driver_report", cast_decimals_to_double(build_cost_driver_report(run))
    )


def delivery_report(run: Run) -> DataFrame:
    """Build and save the delivery report."""
    return run.save(
        "delivery_report", cast_decimals_to_double(build_delivery_report(run))
    )


def account_facts(run: Run) -> DataFrame:
    """Save costs, units and shipments per account as the input for downstream steps."""
    months = months_before(run.reference_date)
    shipments = aggregate_account_shipments(
        run.sources["monthly_volume"], run.product, months
    )
    costs = build_account_costs(run)
    units = build_account_units(run)
    facts = target.account_facts(costs, units, shipments, run.sources.listed(PROMO))
    return run.save("account_facts", facts)


def calculation_actual_costs(
    run: Run, accounts: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compute and save the actual cost of each price calculation."""
    actuals = rollups.calculation_actual_costs(accounts, mapping)
    return run.save("calculation_actual_costs", cast_decimals_to_double(actuals))


def target_cost_estimate(run: Run, accounts: DataFrame) -> DataFrame:
    """Estimate and save each customer's target cost."""
    return run.save(
        "target_cost_estimate",
        cast_decimals_to_double(target.target_cost_estimate(accounts)),
    )


def customer_cost_data(run: Run, accounts: DataFrame) -> DataFrame:
    """Save the target costs, then the customer dataset comparing actual and target costs."""
    estimate = target_cost_estimate(run, accounts)
    contracts = run.sources["account_contracts"]
    customers = target.customer_cost_data(accounts, estimate, contracts, run.product)
    return run.save("customer_cost_data", cast_decimals_to_double(customers))
