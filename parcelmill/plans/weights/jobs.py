"""Pipeline steps that build, save and publish the weight tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from parcelmill.functions.aggregates import total
from parcelmill.operators.columns import cast_decimals_to_double
from parcelmill.operators.profiling import date_bounds, table_shape
from parcelmill.operators.rows import union_with_source
from parcelmill.plans.weights import attribution, shares
from parcelmill.run import Run
from parcelmill.session import run_concurrently


def build_parcels(
    run: Run, months: Sequence[int] | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Build attributed parcels for ``months`` (default: the run's 13 months) without saving."""
    scans = run.sources["parcel_scans"]
    announcements = run.sources["announcements"]
    months = months or attribution.get_weight_months(run.reference_date)
    return attribution.attribute_parcels(scans, announcements, months, carry)


def build_histogram(run: Run) -> DataFrame:
    """Build the run's weight histogram with exact weights, without saving it."""
    parcels = build_parcels(run, carry=attribution.LABEL_COLUMNS)
    return shares.parcel_weight_histogram(parcels, run.settings.weight_classes)


def parcel_weight_histogram(run: Run) -> DataFrame:
    """Save, profile and publish the histogram, and report the date range of each source."""
    source_bounds = {
        "parcel_scans": date_bounds(run.sources["parcel_scans"], "ereignis_datum"),
        "announcements": date_bounds(run.sources["announcements"], "load_dtm"),
    }
    histogram, _ = run_concurrently(
        run.spark,
        lambda: run.save(
            "parcel_weight_histogram", cast_decimals_to_double(build_histogram(run))
        ),
        lambda: run.report("weight_source_dates", union_with_source(source_bounds)),
    )
    shape = table_shape(histogram, customers=count_distinct("ekpnr"))
    run_concurrently(
        run.spark,
        lambda: run.report("parcel_weight_histogram", shape),
        lambda: run.publish("parcel_weight_histogram"),
    )
    return histogram


def weight_shares(run: Run, histogram: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute and save the weight class shares per account."""
    classes = run.settings.weight_classes
    return run.save(
        "weight_shares",
        shares.weight_shares(cast_decimals_to_double(histogram), mapping, classes),
    )


def weight_distribution(run: Run, account_shares: DataFrame) -> DataFrame:
    """Save and publish the estimated class shares, and report the underlying account count."""
    estimated_shares = shares.weight_distribution(
        account_shares, run.settings.weight_classes
    )
    distribution = run.save("weight_distribution", estimated_shares)
    account_count_df = distribution.agg(total("anz_kunde").alias("anz_kunde"))
    run_concurrently(
        run.spark,
        lambda: run.report("weight_distribution", account_count_df),
        lambda: run.publish("weight_distribution"),
    )
    return distribution
