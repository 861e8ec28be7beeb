"""Stages of the monthly run. Steps within a stage run concurrently.

A failing step aborts the run and propagates its error. Completed results remain stored, and
``Settings(resume=True)`` resumes from them.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from parcelmill.operators.aggregates import merge_partial_sums
from parcelmill.operators.columns import cast_decimals_to_double
from parcelmill.operators.profiling import table_shape
from parcelmill.operators.rows import union_all, union_with_source
from parcelmill.plans.accounts import jobs as accounts
from parcelmill.plans.contracts import jobs as contracts
from parcelmill.plans.costs import jobs as costs
from parcelmill.plans.partners import jobs as partners
from parcelmill.plans.prices import jobs as prices
from parcelmill.plans.weights import jobs as weights
from parcelmill.run import Run
from parcelmill.session import run_concurrently

COST_SOURCES = ["framework_contracts", "process_costs", "cost_drivers", "account_lists"]
WAREHOUSE_SOURCES = [
    "customer_groups",
    "contract_partners",
    "parcel_scans",
    "announcements",
]
PROFILE_SOURCES = ["monthly_volume", "account_lists", "account_contracts"]
PRICING_SOURCES = ["price_conditions"]

COST_RESULTS = [
    "active_contracts",
    "cost_report",
    "cost_driver_report",
    "delivery_report",
]
WAREHOUSE_RESULTS = [
    "customer_group_dim",
    "current_partners",
    "parcel_weight_histogram",
]
PROFILE_RESULTS = ["account_profile", "account_mapping"]
WEIGHT_RESULTS = ["weight_shares", "weight_distribution"]
REFRESH_RESULTS = [*COST_RESULTS, *WAREHOUSE_RESULTS, *PROFILE_RESULTS, *WEIGHT_RESULTS]
PRICING_RESULTS = [
    "calculation_actual_costs",
    "target_cost_estimate",
    "customer_cost_data",
    "current_price_list",
    "pricing_fact_sheet",
]
PUBLISHED_RESULTS = [
    "cost_report",
    "parcel_weight_histogram",
    "weight_distribution",
    "current_price_list",
]

# The column summed to reconcile each result with its source.
CONTROL_TOTAL_COLUMNS = {
    "cost_report": "varkosten",
    "cost_driver_report": "volumen",
    "delivery_report": "rz",
    "parcel_weight_histogram": "gewicht_sum",
    "account_profile": "amount_12m",
}


def cost_stage(run: Run) -> None:
    """Store the active contracts and the three cost reports for the run's product."""
    run.sources.require(COST_SOURCES)
    _run_steps_concurrently(
        run,
        contracts.active_contracts,
        costs.cost_report,
        costs.cost_driver_report,
        costs.delivery_report,
    )


def warehouse_stage(run: Run) -> None:
    """Store both customer dimensions and the weight histogram."""
    run.sources.require(WAREHOUSE_SOURCES)
    _run_steps_concurrently(
        run,
        contracts.customer_group_dim,
        partners.current_partners,
        weights.parcel_weight_histogram,
    )


def profile_stage(run: Run) -> None:
    """Store the account profile and the mapping of accounts to price calculations."""
    run.sources.require(PROFILE_SOURCES)
    _run_steps_concurrently(run, accounts.account_profile, contracts.account_mapping)


def run_weight_stage(run: Run) -> None:
    """Build and store the weight shares and distribution from the stored histogram and mapping."""
    histogram, mapping = map(
        run.store.read, ["parcel_weight_histogram", "account_mapping"]
    )
    weights.weight_distribution(run, weights.weight_shares(run, histogram, mapping))


def run_pricing_stage(run: Run) -> None:
    """Store actual and target costs, the price list and the fact sheet. Depends on earlier stages."""
    run.sources.require(PRICING_SOURCES)
    _run_steps_concurrently(
        run, _store_actual_and_target_costs, _store_prices_and_fact_sheet
    )


def run_refresh(run: Run) -> None:
    """Build and publish the month's base results. Fails fast if a source is missing."""
    run.sources.require([*COST_SOURCES, *WAREHOUSE_SOURCES, *PROFILE_SOURCES])
    _run_steps_concurrently(run, cost_stage, warehouse_stage, profile_stage)
    run_weight_stage(run)


def close(run: Run) -> None:
    """Run the full monthly close: :func:`run_refresh` followed by the pricing stage."""
    run.sources.require(PRICING_SOURCES)
    run_refresh(run)
    run_pricing_stage(run)


def build_run_summary(run: Run, result_names: Sequence[str]) -> DataFrame:
    """Return each result's stored shape, target table row count and whether this run reused it."""

    def summarize_result(name: str) -> DataFrame:
        published_rows = lit(
            run.target.count(name) if name in PUBLISHED_RESULTS else None
        ).cast("long")
        reused = lit(name in run.reused)
        return table_shape(
            run.store.read(name), published_rows=published_rows, reused=reused
        )

    return union_with_source({name: summarize_result(name) for name in result_names})


def reconcile_results(run: Run, result_names: Sequence[str]) -> DataFrame:
    """Return the stored row count, published row count and control total per result and customer."""

    def aggregate_by_customer(df: DataFrame, **metrics: Column) -> DataFrame:
        customer_columns = [
            col(name) for name in ("ekpnr", "ag_ekp") if name in df.columns
        ]
        customer = customer_columns[0] if customer_columns else lit(None).cast("string")
        return df.groupBy(customer.alias("customer")).agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )

    def build_result_metrics(name: str) -> DataFrame:
        # The stored doubles represent amounts with four decimal places; cast to decimal for exact sums.
        amount = (
            col(CONTROL_TOTAL_COLUMNS[name])
            if name in CONTROL_TOTAL_COLUMNS
            else lit(None)
        )
        stored_metrics = aggregate_by_customer(
            run.store.read(name),
            row_count=count("*"),
            published_rows=lit(0 if name in PUBLISHED_RESULTS else None).cast("long"),
            total=F.sum(amount.cast("decimal(28,4)")),
        )
        if name not in PUBLISHED_RESULTS or not run.target.count(name):
            return stored_metrics
        return union_all(
            [
                stored_metrics,
                aggregate_by_customer(run.target.read(name), published_rows=count("*")),
            ]
        )

    partial_metrics = union_with_source(
        {name: build_result_metrics(name) for name in result_names}
    )
    by_customer = merge_partial_sums([partial_metrics], ["table_name", "customer"])
    return cast_decimals_to_double(by_customer.filter("row_count > 0"))


def _run_steps_concurrently(run: Run, *steps: Callable[[Run], object]) -> None:
    run_concurrently(run.spark, *(partial(step, run) for step in steps))


def _store_actual_and_target_costs(run: Run) -> None:
    facts = costs.account_facts(run)
    costs.calculation_actual_costs(run, facts, run.store.read("account_mapping"))
    costs.customer_cost_data(run, facts)


def _store_prices_and_fact_sheet(run: Run) -> None:
    metric_tables = map(
        run.store.read, ["account_profile", "cost_report", "parcel_weight_histogram"]
    )
    prices.pricing_fact_sheet(run, *metric_tables, prices.current_price_list(run))
