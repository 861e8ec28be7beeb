"""Test column expressions on hand-picked values."""

from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmill import months
from parcelmill.functions import dates, keys, numbers, text
from parcelmill.functions.weights import WeightClasses

EDGE_CASE_CHARACTERS = "0+-7 \t\n\N{NO-BREAK SPACE}\N{EM SPACE}\N{PACKAGE}"


@pytest.fixture(scope="module")
def check(frame):
    """Return a helper that asserts a column expression maps each dictionary key to its value."""

    def assert_maps(expression, data_type, expected):
        df = frame(f"x {data_type}", *[(value,) for value in expected])
        assert dict(df.select("x", expression("x")).collect()) == expected

    return assert_maps


def test_month_arithmetic_crosses_year_boundaries():
    shifted = [months.add_months(202405, offset) for offset in (-1, -5, -12, 8)]
    assert shifted == [202404, 202312, 202305, 202501]
    assert months.months_before(date(2024, 2, 1), 3) == [202311, 202312, 202401]
    assert months.last_day(202402) == date(2024, 2, 29)


def test_month_index_crosses_year_boundary(check):
    next_months = {202312: 202401, 202311: 202312}
    check(
        lambda x: dates.month_from_index(dates.month_index(x) + 1), "int", next_months
    )


def test_invalid_dates_parse_to_null(check):
    invalid = dict.fromkeys([20230229, 20241301, 0, 101, -20240101, 202401011, None])
    check(dates.date_from_number, "int", {99991231: date(9999, 12, 31), **invalid})
    invalid = dict.fromkeys(
        ["29.02.2023", "1.2.2024", "01.02.24", "01.01.0000", "01.02.2024\n"]
    )
    check(
        dates.date_from_dotted, "string", {"29.02.2024": date(2024, 2, 29), **invalid}
    )


def test_in_months_handles_day_boundaries_and_non_contiguous_months(check):
    cases = {
        datetime(2023, 11, 30, 23, 59, 59): False,
        datetime(2023, 12, 1): True,
        datetime(2024, 1, 31, 23, 59, 59, 999999): True,
        datetime(2024, 2, 1): False,
        datetime(2024, 3, 15): True,
    }
    check(
        lambda x: dates.in_months(x, [202403, 202312, 202401]), "timestamp_ntz", cases
    )


def test_normalize_code_zero_pads_after_sign(check):
    padded = {
        "123": "0000000123",
        "-5": "-000000005",
        "+": "+000000000",
        " x": "00000000 x",
    }
    blank = dict.fromkeys(["", "0", "0" * 10, " \t", " " * 12], " ")
    unchanged = {"12345678901": "12345678901", "0" * 11: "0" * 11, None: None}
    check(lambda x: text.normalize_code(x, 10), "string", padded | blank | unchanged)


@settings(max_examples=10, deadline=None, database=None)
@given(st.sets(st.text(EDGE_CASE_CHARACTERS, max_size=8), min_size=20))
def test_zero_pad_and_strip_match_python(check, values):
    check(
        lambda x: text.zero_pad(x, 6),
        "string",
        {value: value.zfill(6) for value in values},
    )
    check(text.strip, "string", {value: value.strip() for value in values})


def test_extracts_customer_and_procedure_from_account_key(check):
    check(
        keys.customer_of,
        "string",
        {"50000000016201": "5000000001", "123": "123", None: None},
    )
    check(
        keys.procedure_of,
        "string",
        {"50000000016201": "62", "50000000016": "6", "123": ""},
    )


def test_round_half_even_scales_before_breaking_ties(check):
    ties = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01}
    check(lambda x: numbers.round_half_even(x, 2), "double", ties)


def test_rounds_to_two_significant_digits(check):
    cases = {
        0: 0,
        7: 7,
        99: 99,
        995: 1000,
        1250: 1200,
        1350: 1400,
        -15: -20,
        -1234: -1000,
    }
    check(numbers.round_significant, "long", {**cases, None: None})


@settings(max_examples=10, deadline=None, database=None)
@given(st.sets(st.integers(-(2**62), 2**62), min_size=20))
def test_round_significant_is_exact_for_large_numbers(check, values):
    def round_with_decimal(value):
        step = Decimal(1).scaleb(max(len(str(value)) - 2, 0))
        return int(Decimal(value).quantize(step, ROUND_HALF_EVEN))

    just_above_tie = 1_250_000_000_000_000_001
    check(
        numbers.round_significant,
        "long",
        {v: round_with_decimal(v) for v in {*values, just_above_tie}},
    )


def test_integer_parsing_trims_only_spaces_and_tabs(check):
    invalid = dict.fromkeys(["", "5X", "5.0", "5e3", "5\n", "9" * 30])
    check(numbers.whole_number, "string", {" 12\t": 12, "+007": 7, "-3": -3, **invalid})


def test_amount_parsing_accepts_optional_thousands_separators(check):
    valid = {"1.234,50": Decimal("1234.50"), "-7,05": Decimal("-7.05")}
    max_precision = {"9" * 16 + ",99": Decimal("9" * 16 + ".99")}
    invalid = dict.fromkeys(
        ["1,5", "12.34,50", "1234.567,00", "+1,00", "1", "0" * 17 + ",00"]
    )
    check(numbers.amount_from_text, "string", valid | max_precision | invalid)


def test_weight_class_upper_bound_is_inclusive(check):
    cases = {"0": None, "0.001": 1, "1": 1, "1.001": 2, "20": 5, "20.001": 6}
    check(
        WeightClasses().number,
        "decimal(9,3)",
        {Decimal(w): n for w, n in cases.items()},
    )


def test_weight_class_columns_are_named_after_edges():
    expected = ["gewicht_bis03kg", "gewicht_bis31_5kg", "gewicht_ue31_5kg"]
    assert WeightClasses((3, 31.5)).count_columns == expected


@pytest.mark.parametrize("edges", [(), (0, 1), (2, 1), (1, 1)])
def test_weight_class_edges_must_be_positive_and_ascending(edges):
    with pytest.raises(ValueError, match="ascending"):
        WeightClasses(edges)
