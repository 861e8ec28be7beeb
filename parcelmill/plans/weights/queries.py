"""Weight and parcel queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from parcelmill.months import months_before
from parcelmill.operators.columns import cast_decimals_to_double
from parcelmill.plans.accounts.profile import HORIZONS
from parcelmill.plans.contracts.master import account_mapping
from parcelmill.plans.weights import (
    attribution,
    jobs,
    segments,
    shares,
    sketches,
    slices,
    tracking,
)
from parcelmill.plans.weights.attribution import get_weight_months
from parcelmill.run import Run
from parcelmill.settings import DEFAULT_SETTINGS, Settings
from parcelmill.sources.tables import Sources


def attribute_parcels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest scan, announcement and paying customer for each parcel and month."""
    return cast_decimals_to_double(
        jobs.build_parcels(Run(spark, data_dir, settings)).drop("verf", "teiln")
    )


def attribution_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the parcels that announcements reassign from one customer to another."""
    parcels = jobs.build_parcels(Run(spark, data_dir, settings))
    return cast_decimals_to_double(attribution.attribution_shifts(parcels))


def parcel_weight_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each paying account's total weight and parcel count per weight class."""
    return jobs.parcel_weight_histogram(Run(spark, data_dir, settings))


def weight_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's mean weight, weight class shares and price calculation."""
    return _store_weight_shares(Run(spark, data_dir, settings))


def weight_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate weight class shares for customers for which only the mean weight is known."""
    run = Run(spark, data_dir, settings)
    return jobs.weight_distribution(run, _store_weight_shares(run))


def weight_estimate_error(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the error of the estimated class shares against each account's actual shares."""
    run = Run(spark, data_dir, settings)
    classes = settings.weight_classes
    actual_shares = _store_weight_shares(run)
    estimated_shares = shares.weight_distribution(actual_shares, classes)
    return cast_decimals_to_double(
        shares.compute_weight_estimate_error(actual_shares, estimated_shares, classes)
    )


def calculation_weight_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weight class shares across all parcels of each price calculation."""
    run = Run(spark, data_dir, settings)
    histogram = jobs.build_histogram(run)
    mapping = account_mapping(run.sources["account_contracts"])
    return shares.calculation_weight_shares(histogram, mapping, settings.weight_classes)


def weight_mix_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each customer's weight mix in the last three closed months with the prior eight."""
    closed_months = _get_closed_months(settings)
    parcels = jobs.build_parcels(Run(spark, data_dir, settings), closed_months)
    return shares.weight_mix_drift(parcels, closed_months[-3:], settings.weight_classes)


def announcement_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return announcement coverage and lead time in days for each customer."""
    sources = Sources(spark, data_dir)
    return tracking.announcement_quality(
        sources["parcel_scans"], sources["announcements"]
    )


def unscanned_announcements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return parcels that were announced but not scanned within 30 days."""
    sources = Sources(spark, data_dir)
    return tracking.unscanned_announcements(
        sources["announcements"], sources["parcel_scans"], settings.reference_date
    )


def reweigh_class_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count how often reweighing a parcel would change its billed weight class."""
    scans = Sources(spark, data_dir)["parcel_scans"]
    return cast_decimals_to_double(
        tracking.reweigh_class_changes(scans, settings.weight_classes)
    )


def approx_distinct_parcels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct parcels and customers per product and horizon from saved HLL sketches."""
    run = Run(spark, data_dir, settings)
    months = months_before(run.reference_date, max(HORIZONS))
    scans = run.sources["parcel_scans"]
    monthly_sketches = run.save(
        "scan_sketches", sketches.build_monthly_sketches(scans, months)
    )
    return sketches.estimate_distinct_by_horizon(
        monthly_sketches, run.reference_date, HORIZONS
    )


def approx_weight_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each customer's p50, p90 and p99 weight, for choosing weight class boundaries."""
    scans = Sources(spark, data_dir)["parcel_scans"]
    return sketches.estimate_weight_quantiles(
        scans, get_weight_months(settings.reference_date)
    )


def approx_heavy_shippers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for at least 1% of a month's scans."""
    return sketches.find_heavy_hitters(Sources(spark, data_dir)["parcel_scans"])


def weight_profile_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster customers into five segments by weight profile and save the segment means."""
    run = Run(spark, data_dir, settings)
    classes = settings.weight_classes
    months = get_weight_months(run.reference_date)
    profiles = segments.build_customer_profiles(
        run.sources["parcel_scans"], run.product, months, classes
    )
    assignments = segments.assign_segments(profiles, classes)
    segment_means = run.save(
        "weight_segments", segments.compute_segment_means(assignments, classes)
    )
    return segments.with_centroid_distance(assignments, segment_means, classes)


def late_scan_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the totals as of each month end, backfill late-arriving scans and return the diff."""
    run = Run(spark, data_dir, settings)
    scans = run.sources["parcel_scans"]
    announcements = run.sources["announcements"]
    months = _get_closed_months(settings)
    is_late = slices.is_late_arriving()
    before = slices.store_monthly_totals(
        run.store, scans.filter(~is_late), announcements, months
    )
    after = slices.backfill_monthly_totals(
        run.store, scans, announcements, is_new=is_late
    )
    return cast_decimals_to_double(slices.diff_monthly_totals(before, after))


def _store_weight_shares(run: Run) -> DataFrame:
    mapping = account_mapping(run.sources["account_contracts"])
    return jobs.weight_shares(run, jobs.build_histogram(run), mapping)


def _get_closed_months(settings: Settings) -> list[int]:
    """Return the weight reporting months that ended before the reference date."""
    return months_before(settings.reference_date, 11)
