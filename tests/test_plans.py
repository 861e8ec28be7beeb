"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from parcelmill import Run
from parcelmill.plans.costs import jobs as costs
from parcelmill.plans.prices import jobs as prices
from parcelmill.plans.weights import jobs as weights
from parcelmill.queries import discover_queries
from tests.helpers import (
    LARGE_DATA_CONFIG,
    configured,
    executed_plans,
    get_physical_plan,
    count_file_scans,
)

SLOW_OPERATOR_PATTERN = "CartesianProduct|NestedLoop|Python|BroadcastExchange"


@pytest.fixture
def run(spark, tiny):
    with configured(spark, LARGE_DATA_CONFIG):
        yield Run(spark, tiny)


@pytest.mark.parametrize(
    ("build", "shuffles", "pushed"),
    [
        (
            costs.build_cost_driver_report,
            1,
            ["EqualTo(produkt,paket)", "(monat,202404)"],
        ),
        (costs.build_delivery_report, 1, ["EqualTo(produkt_id,1)", "(monat,202305)"]),
        (
            costs.build_cost_report,
            3,
            ["(monat,202305)", "(monat,202404)", "EqualTo(liste,promo)"],
        ),
        (
            weights.build_histogram,
            3,
            ["(ereignis_datum,2023-06-01)", "(load_dtm,2023-05-02"],
        ),
        (prices.build_price_list, 7, ["EqualTo(liste,small)"]),
    ],
)
def test_main_jobs_push_down_filters_and_limit_shuffles(run, build, shuffles, pushed):
    plan = get_physical_plan(build(run))
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert [predicate for predicate in pushed if predicate not in pushed_filters] == []
    assert len(re.findall(r"\) Exchange", plan)) <= shuffles
    assert not re.search(SLOW_OPERATOR_PATTERN, plan)


@pytest.mark.parametrize(
    "name",
    [
        "cohort_retention",
        "contract_parcel_volume",
        "exclusion_audit",
        "price_extract_file_audit",
        "price_list_by_month",
        "rolling_horizons",
        "seasonal_distribution",
        "unit_cost_outliers",
    ],
)
def test_range_grid_and_total_queries_avoid_cross_joins_and_broadcasts(run, tiny, name):
    assert not re.search(
        SLOW_OPERATOR_PATTERN,
        get_physical_plan(discover_queries()[name](run.spark, tiny)),
    )


@pytest.mark.parametrize("name", ["top_customers_per_team", "best_per_key"])
def test_top_n_queries_apply_window_group_limit_before_shuffle(run, tiny, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(discover_queries()[name](run.spark, tiny)),
    )


def test_unused_columns_are_pruned(run):
    assert "ladedatum" not in get_physical_plan(weights.build_histogram(run))
    assert "fix_kosten" not in get_physical_plan(costs.build_delivery_report(run))


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("contract_parcel_volume", "parcel_scans", 1),
        ("rekey_tables", "account_contracts", 1),
        ("left_lookup", "cost_drivers", 1),
        ("left_lookup", "account_contracts", 1),
        ("contribution_margins", "process_costs", 1),
        ("margin_bridge", "account_revenue", 1),
        # One scan for the headers and one for the records.
        ("price_extract_file_audit", "price_extract_lines", 2),
    ],
)
def test_large_tables_have_no_redundant_scans(run, tiny, name, table, scans):
    with executed_plans(run.spark) as plans:
        discover_queries()[name](run.spark, tiny).collect()
    assert count_file_scans(f"{table}.parquet", plans) == scans
