"""Test cost calculations against small, hand-computed examples."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, when, xxhash64

from parcelmill import PARCEL, Run
from parcelmill.plans.costs import jobs, reports, target, unit_costs, window
from tests.helpers import rows

REFERENCE_DATE = date(2024, 5, 1)


def make_booking_row(account, month, fixed_cost, variable_cost=0, quantity=1, stage=1):
    return account, month, 1, 1, stage, quantity, fixed_cost, variable_cost


def test_only_cost_report_excludes_promotions(run_over):
    run = run_over(
        process_costs=[
            *[
                make_booking_row("regular", month, 10, stage=6)
                for month in (202304, 202305, 202404, 202405)
            ],
            *[make_booking_row(account, 202401, 5) for account in ("promoted", None)],
        ],
        account_lists=[("promoted", None, "promo"), ("regular", None, "small")],
    )
    assert rows(jobs.cost_report(run), "abrnr", "fixkosten") == [("regular", 20)]
    delivery_rows = rows(jobs.delivery_report(run), "abrnr", "rz")
    assert delivery_rows == [(None, 0), ("promoted", 0), ("regular", 2)]
    published_df = run.target.read_batch("cost_report", run.batch)
    assert rows(run.store.read("cost_report_copy")) == rows(published_df)


def test_mean_size_excludes_unmeasured_units(frame):
    units = [
        ("a", 10, 2),
        ("a", 30, 4),
        ("a", 60, None),
        ("b", 5, None),
        ("c", None, 3),
    ]
    cost_drivers = frame(
        "cost_drivers", *[(account, 199901, "paket", *rest) for account, *rest in units]
    )
    report = reports.cost_driver_report(cost_drivers, PARCEL, REFERENCE_DATE)
    assert rows(report, "abrnr", "raummass", "volumen", "absatz", "menge") == [
        ("a", 3.5, 140, 40, 100),
        ("b", None, 0, None, 5),
        ("c", None, 0, None, 0),
    ]


def test_cost_regression_is_numerically_stable_for_near_equal_sizes(frame):
    near_equal_sizes = [
        (1, 1.0 + n, 3 + 0.5 * (1000 + n / 1024), 1000 + n / 1024) for n in range(9)
    ]
    two_sizes = [
        (2, 1.0, cost, litres) for cost, litres in [(1.0, 1.0), (2.0, 2.0), (3.0, 2.0)]
    ]
    schema = "prozessstufe_id int, quantity double, unit_cost double, litres double"
    fitted, unfitted = rows(
        unit_costs.variable_cost_model(frame(schema, *near_equal_sizes, *two_sizes))
    )
    assert fitted == pytest.approx((1, 9, 3, 0.5, 0), abs=1e-7)
    assert unfitted == (2, 3, None, None, None)


def test_incremental_window_matches_full_rebuild(run_over):
    bookings = [
        *[
            make_booking_row("leaves", 202304, 1),
            make_booking_row("joins", 202404, 2),
            make_booking_row("zero", 202309, 0),
        ],
        *[make_booking_row("stays", month, 4) for month in (202304, 202313, 202404)],
    ]
    run = run_over(process_costs=bookings)
    previous_df = window.build_window(run, 202403)
    rolled_df = window.roll_forward(run, 202404)
    assert rows(
        window.compute_cost_changes(previous_df, rolled_df),
        "abrnr",
        "cost_current",
        "status",
    ) == [
        ("joins", 2, "added"),
        ("leaves", None, "removed"),
        ("stays", 8, "same"),
        ("zero", 0, "same"),
    ]
    version = run.store.version(window.WINDOW_TABLE)
    assert rows(window.roll_forward(run, 202404)) == rows(rolled_df)
    assert run.store.version(window.WINDOW_TABLE) == version
    with pytest.raises(ValueError, match="next month"):
        window.roll_forward(run, 202406)
    assert rows(window.build_window(run, 202404)) == rows(rolled_df)


def test_repeated_roll_forward_writes_no_new_version(answer, run_over):
    bookings = [make_booking_row("a", 202304, 1), make_booking_row("a", 202404, 2)]
    first_result = rows(answer("cost_window_rollforward", process_costs=bookings))
    run = run_over()
    tables = [window.WINDOW_TABLE, window.PREVIOUS_WINDOW_TABLE]
    versions = list(map(run.store.version, tables))
    assert (
        rows(answer("cost_window_rollforward"))
        == first_result
        == [("a", 1, 1, 2, "changed")]
    )
    assert list(map(run.store.version, tables)) == versions
    with pytest.raises(ValueError, match="cannot go back"):
        window.advance_window(run, 202403)


def test_roll_forward_removes_stored_costs_of_expired_month(run_over):
    bookings = [make_booking_row("a", 202304, 1), make_booking_row("a", 202305, 10)]
    window.build_window(run_over(process_costs=bookings), 202403)
    restated_run = run_over(
        process_costs=[*bookings, make_booking_row("a", 202304, 500)]
    )
    assert rows(window.roll_forward(restated_run, 202404), "cost") == [(10,)]


def test_new_customer_costs_are_estimated_from_same_size_peers(run_over):
    peers = [
        (f"50000000{size}{n}0101", size)
        for size in (1, 9)
        for n in range(target.MIN_PEERS)
    ]
    run = run_over(
        process_costs=[
            make_booking_row(account, 202401, 100, 100 * size)
            for account, size in peers
        ],
        cost_drivers=[(account, 202401, "paket", 100, size) for account, size in peers],
        monthly_volume=[
            (customer, "01", "01", 2024, 1, litres, 10)
            for customer, litres in [
                ("6000000001", 8),
                ("6000000002", 70),
                ("6000000003", None),
            ]
        ],
    )
    customers = jobs.customer_cost_data(run, jobs.account_facts(run))
    new_customers = customers.filter(col("kosten").isNull())
    assert rows(new_customers, "ekpnr", "target_kosten", "product_rate_units") == [
        ("6000000001", 100, 0),
        ("6000000002", 60, 10),
        ("6000000003", 60, 10),
    ]


def test_missing_costs_are_not_reported_as_savings(answer):
    costed = "50000000010101"
    uncosted = "50000000010102"
    idle = "50000000010103"
    other = "6" * 14
    costs = {costed: 30, idle: 7, other: 10}
    units = {costed: 10, uncosted: 990, other: 10}
    customers = answer(
        "customer_cost_data",
        process_costs=[
            make_booking_row(account, 202401, cost) for account, cost in costs.items()
        ],
        cost_drivers=[
            (account, 202401, "paket", count) for account, count in units.items()
        ],
    )
    columns = [
        "cost_per_unit",
        "cost_over_target",
        "uncosted_units",
        "kosten_without_units",
    ]
    assert rows(customers, "ekpnr", "target_kosten", *columns) == [
        ("5000000001", 2000, 3, 10, 990, 7),
        ("6666666666", 20, 1, -10, 0, 0),
    ]


def test_size_buckets_outperform_single_rate_on_held_out_costs(spark, small):
    accounts = jobs.account_facts(Run(spark, small))
    is_held_out = xxhash64("ekpnr") > 0
    actual_df = (
        accounts.filter(is_held_out)
        .groupBy("ekpnr")
        .agg(F.sum("kosten").alias("actual"))
    )
    masked_df = accounts.withColumn("kosten", when(~is_held_out, col("kosten")))

    def median_relative_error(bucket_edges):
        joined_df = target.target_cost_estimate(masked_df, bucket_edges).join(
            actual_df, "ekpnr"
        )
        relative_error = F.abs(col("target_kosten") / col("actual") - 1)
        return (
            joined_df.filter(col("actual") > Decimal(0))
            .agg(median(relative_error))
            .first()[0]
        )

    assert median_relative_error(target.SIZE_BUCKET_EDGES) < median_relative_error(
        [10**6]
    )
