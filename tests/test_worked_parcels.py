"""Test parcel queries, end-to-end stages and their reports against hand-calculated results."""

from datetime import date, datetime

from tests.helpers import rows

ONE, TWO = 5000000001, 5000000002
A, B = f"{ONE}0101", f"{ONE}0102"
JAN, MAR, MAY, DEC = (date(2024, month, 1) for month in (1, 3, 5, 12))
NOON = datetime(2024, 3, 1, 12)


def scan(code, weight=1, day=MAR, customer=ONE, participation="01"):
    return code, day, weight, customer, "01", participation, MAY


def test_attribution_shifts_are_classified_by_pricing_scope(answer):
    label_customers = {"a": None, "b": ONE, "c": ONE, "d": 7, "e": ONE, "f": ONE}
    announcing_customers = {"a": ONE, "b": 7, "c": TWO, "d": 8, "e": ONE, "f": None}
    result = answer(
        "attribution_shifts",
        parcel_scans=[
            scan(code, 2, customer=customer)
            for code, customer in label_customers.items()
        ]
        * 2,
        announcements=[
            (code, NOON, customer) for code, customer in announcing_customers.items()
        ],
    )
    assert rows(result) == [
        (None, ONE, 1, 2, "enters"),
        (7, 8, 1, 2, "outside"),
        (ONE, 7, 1, 2, "leaves"),
        (ONE, TWO, 1, 2, "moves"),
    ]


def test_calculation_aggregates_parcels_across_its_accounts(answer):
    result = answer(
        "calculation_weight_shares",
        parcel_scans=[
            *map(scan, "abc"),
            scan("d", 21, participation="02"),
            scan("e", customer=TWO),
        ],
        account_contracts=[(account, str(ONE), "K") for account in (A, A, B)],
    )
    assert rows(result) == [(str(ONE), "K", 2, 4, 6, 0.75, 0, 0, 0, 0, 0.25)]


def test_drift_requires_parcels_in_both_periods(answer):
    baseline_scans = [scan("a", 1, date(2024, 1, 31)), scan("b", 2, date(2023, 6, 1))]
    later_scans = [
        scan("c", 2, date(2024, 2, 1)),
        scan("d", 30, MAY),
        scan("e", customer=TWO),
    ]
    result = answer("weight_mix_drift", parcel_scans=[*baseline_scans, *later_scans])
    assert rows(result) == [(str(ONE), 2, 1, 1.5, 2, 0.5)]


def test_lead_time_is_measured_from_first_announcement_to_first_scan(answer):
    result = answer(
        "announcement_quality",
        parcel_scans=[
            scan("a", -1),
            scan("a", 1, MAY, TWO),
            scan("b"),
            scan("c", customer=None),
        ],
        announcements=[
            ("a", NOON),
            ("a", datetime(2024, 4, 1)),
            ("b", datetime(2024, 3, 4)),
            ("c",),
        ],
    )
    assert rows(result) == [(None, 1, 0, 0, 1, None), (ONE, 2, 1, 1, 0, -1.5)]


def test_excludes_announcements_scanned_within_thirty_days(answer):
    scan_dates = {"in time": date(2024, 3, 31), "late": date(2024, 4, 1), "before": JAN}
    result = answer(
        "unscanned_announcements",
        parcel_scans=[
            *[scan(code, 0, day) for code, day in scan_dates.items()],
            scan("NEVER"),
        ],
        announcements=[
            *[(code, NOON, 1) for code in [*scan_dates, "never"]],
            ("never", datetime(2024, 5, 1)),
        ],
    )
    assert rows(result) == [
        ("late", NOON, 1, scan_dates["late"]),
        ("never", NOON, 1, None),
    ]


def test_reweigh_class_changes_use_max_weight_per_day(answer):
    measurements = [
        (1, JAN),
        (2, JAN),
        (3, MAR),
        (0, date(2024, 4, 1)),
        (2, MAY),
        (5, DEC),
    ]
    result = answer(
        "reweigh_class_changes", parcel_scans=[scan("a", *row) for row in measurements]
    )
    assert rows(result) == [(2, 3, 2, 1, 4), (3, 2, 1, 1, -1)]
