"""Test cost and margin queries against hand-calculated results."""

import pytest

from tests.helpers import rows

ONE = "5000000001"
TWO = "5000000002"
THREE = "5000000003"
A = f"{ONE}0101"
B = f"{ONE}0102"
C = f"{TWO}0101"
D = f"{THREE}0101"
PROMO_ROWS = [(D, None, "promo"), (None, None, "promo")]


def cost(
    account,
    fixed_cost,
    variable_cost=None,
    month=202401,
    product=1,
    level=1,
    stage=1,
    quantity=None,
):
    return account, month, product, level, stage, quantity, fixed_cost, variable_cost


def make_revenue_row(account, units, amount, month=202401, product=1):
    return account, month, product, units, amount


def test_unit_costs_require_positive_units(answer):
    result = answer(
        "account_unit_costs",
        process_costs=[
            *[
                cost(A, 30, 20, stage=6, quantity=4),
                cost(A, -10, quantity=99),
                cost(B, 5),
            ],
            *[
                cost(A, 999, month=202405),
                cost(A, 999, product=34),
                cost(D, 1),
                cost(None, 1),
            ],
            cost(C, None),
        ],
        cost_drivers=[
            (A, 202305, "paket", 2, 10),
            (A, 202404, "paket", 6),
            (B, 202401, "paket", -1, 3),
        ],
        account_lists=PROMO_ROWS,
    )
    assert rows(result) == [
        (A, 40, 4, 8, 10, 5, 0.5, 0.5),
        (B, 5, 0, -1, None, None, None, None),
        (C, 0, 0, 0, None, None, None, None),
    ]


def test_account_is_counted_once_per_calculation(answer):
    result = answer(
        "calculation_actual_costs",
        process_costs=[cost(A, 6, 2), cost(A, 6, 2), cost(C, 1)],
        cost_drivers=[(A, 202401, "paket", 4), (B, 202401, "paket", 100)],
        account_contracts=[
            *[(A, ONE, k) for k in "KKL"],
            (B, ONE, "K"),
            (C, TWO, "K"),
            (C, TWO),
        ],
    )
    assert rows(result) == [
        *[(ONE, calculation, 1, 12, 4, 4, 4) for calculation in "KL"],
        (TWO, "K", 1, 1, 0, 0, None),
    ]


def test_margins_report_unmatched_revenue_and_costs(answer):
    result = answer(
        "contribution_margins",
        account_revenue=[
            *[
                make_revenue_row(A, 10, 30),
                make_revenue_row(B, None, 6, 202311, product=None),
            ],
            *[
                make_revenue_row(A, 1, 999, 202405),
                make_revenue_row(D, 1, 1),
                make_revenue_row(C, None, None, 202305),
            ],
        ],
        process_costs=[cost(A, 10, 2, month=202310), cost(B, -3)],
        account_lists=PROMO_ROWS,
    )
    assert rows(result) == [
        (ONE, "kunde", 6, 10, 36, -3, 39, None, 30, 0),
        (ONE, "kunde", 12, 10, 36, 9, 27, 4, 0, 0),
        (ONE, "paket", 6, 10, 30, -3, 33, None, 30, -3),
        (ONE, "paket", 12, 10, 30, 9, 21, 30 / 9, 0, -3),
        *[(TWO, scope, 12, 0, 0, 0, 0, None, 0, 0) for scope in ("kunde", "paket")],
    ]


def test_margin_bridge_decomposes_change_by_driver(answer):
    result = answer(
        "margin_bridge",
        account_revenue=[
            *[
                make_revenue_row(A, 10, 50, 202304),
                make_revenue_row(A, 20, 120),
                make_revenue_row(A, 1, 999, 202305),
            ],
            *[
                make_revenue_row(B, 1, 7),
                make_revenue_row(C, 1, 4, 202301),
                make_revenue_row(C, 1, 9),
            ],
        ],
        process_costs=[cost(A, 30, month=202301), cost(A, 60, 10), cost(C, 2)],
    )
    first_row, second_row = rows(result)
    assert first_row[1:] == pytest.approx((20, 57, 20, 20, -10, 7))
    assert second_row == (TWO, 4, 7, 0, 0, 0, 3)
