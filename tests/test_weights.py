"""Test parcel attribution, weight shares and monthly partitions against hand-calculated results."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from parcelmill.functions.weights import WeightClasses
from parcelmill.months import first_day
from parcelmill.plans.weights import attribution, shares, slices
from tests.helpers import rows

LABEL, ANNOUNCER = 5000000001, 6000000002
MARCH_5 = date(2024, 3, 5)


def scan(code, scan_date=MARCH_5, weight=1, loaded=None, customer=LABEL):
    return code, scan_date, weight, customer, "01", "01", loaded or scan_date


def test_attribution_uses_latest_valid_scan_and_announcement(frame):
    announced_codes = ["in reach", "too early", "after scan", "too late", "withdrawn"]
    scans = frame(
        "parcel_scans",
        *[scan("rescanned"), scan("rescanned", date(2024, 3, 9), 2)],
        *[scan("no weight"), scan("no weight", date(2024, 3, 9), 0)],
        *[scan("two months", date(2024, 3, 31)), scan("two months", date(2024, 4, 1))],
        *[scan(code) for code in [*announced_codes, None]],
    )
    announcements = frame(
        "announcements",
        ("in reach", datetime(2024, 1, 31), ANNOUNCER),
        ("too early", datetime(2024, 1, 30, 23, 59, 59), ANNOUNCER),
        ("after scan", datetime(2024, 3, 31, 23, 59, 59), ANNOUNCER),
        ("too late", datetime(2024, 4, 1), ANNOUNCER),
        ("withdrawn", datetime(2024, 3, 1), ANNOUNCER),
        ("withdrawn", datetime(2024, 3, 2), None),
        (None, datetime(2024, 3, 1), ANNOUNCER),
    )
    parcels = attribution.attribute_parcels(scans, announcements, [202403, 202404])
    assert rows(parcels, "sendungs_code", "monat", "gewicht", "customer") == [
        (None, 202403, 1, LABEL),
        ("after scan", 202403, 1, ANNOUNCER),
        ("in reach", 202403, 1, ANNOUNCER),
        ("no weight", 202403, 1, LABEL),
        ("rescanned", 202403, 2, LABEL),
        ("too early", 202403, 1, LABEL),
        ("too late", 202403, 1, LABEL),
        ("two months", 202403, 1, LABEL),
        ("two months", 202404, 1, LABEL),
        ("withdrawn", 202403, 1, LABEL),
    ]


@pytest.mark.parametrize(
    ("carry", "account"),
    [(attribution.LABEL_COLUMNS, f"{ANNOUNCER}0101"), ([], f"{ANNOUNCER}")],
)
def test_announcing_customer_determines_account_and_scope(frame, carry, account):
    announced_at = datetime(2024, 3, 1)
    scans = frame("parcel_scans", scan("enters", customer=0), scan("leaves"))
    announcements = frame(
        "announcements",
        ("enters", announced_at, ANNOUNCER),
        ("leaves", announced_at, 9999999999),
    )
    parcels = attribution.attribute_parcels(scans, announcements, [202403], carry)
    histogram = shares.parcel_weight_histogram(parcels, WeightClasses((1,)))
    assert rows(histogram) == [(account, str(ANNOUNCER), 1, 1, 0)]


def test_weight_distribution_is_unweighted_mean_of_account_shares(frame):
    classes = WeightClasses((1,))
    histogram = frame(
        "abrnr string, gewicht_sum double, gewicht_bis01kg long, gewicht_ue01kg long",
        *[("small", 4.0, 3, 1), ("large", 20.4, 10, 10), ("unmapped", 1.0, 1, 0)],
    )
    mapping = frame(
        "abrnr string, kalknr string", ("small", "K"), ("large", "K"), ("unmapped",)
    )
    actual_shares = shares.weight_shares(histogram, mapping, classes)
    distribution = shares.weight_distribution(actual_shares, classes)
    assert rows(distribution) == [(1.0, 2, 0.625, 0.375)]
    errors = shares.compute_weight_estimate_error(actual_shares, distribution, classes)
    assert rows(errors, "misplaced_share") == [(0.125,)] * 2


def test_extraction_resumes_and_refreshes_individual_partitions(store, frame):
    months = [202402, 202403, 202404]
    scans = frame("parcel_scans", scan("a", date(2024, 2, 29)), scan("b"), scan("b"))
    slices.extract_scans(store, scans, months[:1])
    february_partition = store.version(slices.SCAN_PARTITIONS_TABLE).parts["202402"]
    assert rows(slices.extract_scans(store, scans, months)) == rows(scans)

    corrected = frame("parcel_scans", scan("c"))
    refreshed = slices.extract_scans(store, corrected, [202403], refresh=True)
    assert (
        store.version(slices.SCAN_PARTITIONS_TABLE).parts["202402"]
        == february_partition
    )
    summary = slices.summarize_month_partitions(refreshed, months)
    assert rows(summary, "monat", "row_count") == [
        (202402, 1),
        (202403, 1),
        (202404, 0),
    ]


def test_failure_in_last_month_preserves_committed_partitions(store, frame):
    months = attribution.get_weight_months(date(2024, 5, 1))
    monthly_scans = [scan("a", first_day(month)) for month in months]
    scans = store.replace("source", frame("parcel_scans", *monthly_scans))
    error_expr = when(
        col("ereignis_datum") == first_day(months[-1]), raise_error(lit("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        slices.extract_scans(
            store, scans.withColumn("verf", error_expr.otherwise(col("verf"))), months
        )
    committed_partitions = store.version(slices.SCAN_PARTITIONS_TABLE).parts
    assert rows(slices.extract_scans(store, scans, months)) == rows(scans)
    assert (
        len(committed_partitions) == 12
        and committed_partitions.items()
        < store.version(slices.SCAN_PARTITIONS_TABLE).parts.items()
    )


def test_null_class_count_is_excluded_from_total(frame):
    counts = frame(
        "gewicht_sum double, gewicht_bis01kg long, gewicht_ue01kg long", (2.0, 4, None)
    )
    assert rows(shares.with_shares(counts, WeightClasses((1,)))) == [
        (2, 4, None, 4, 0.5, 1, None)
    ]


def test_late_arriving_scan_replaces_earlier_scan_in_its_partition_only(store, frame):
    scans = frame(
        "parcel_scans",
        *[scan("a", date(2024, 2, 1)), scan("b")],
        scan("b", date(2024, 3, 6), 4, loaded=date(2024, 4, 1), customer=ANNOUNCER),
    )
    announcements = frame("announcements")
    is_late = slices.is_late_arriving()
    before = slices.store_monthly_totals(
        store, scans.filter(~is_late), announcements, [202402, 202403]
    )
    february_partition = store.version(slices.MONTHLY_TOTALS_TABLE).parts["202402"]
    after = slices.backfill_monthly_totals(store, scans, announcements, is_new=is_late)
    assert (
        store.version(slices.MONTHLY_TOTALS_TABLE).parts["202402"] == february_partition
    )
    assert rows(slices.diff_monthly_totals(before, after)) == [
        (202403, str(LABEL), 1, 1, 0, 0),
        (202403, str(ANNOUNCER), 0, 0, 1, 4),
    ]
    assert rows(after) == rows(
        slices.store_monthly_totals(store, scans, announcements, [202402, 202403])
    )
