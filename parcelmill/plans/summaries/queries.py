"""Aggregate queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from parcelmill.functions import aggregates, numbers
from parcelmill.functions.dates import to_year_month
from parcelmill.months import months_before
from parcelmill.operators import aggregates as grouped
from parcelmill.operators import columns, joins
from parcelmill.operators.columns import cast_decimals_to_double
from parcelmill.operators.rows import union_all
from parcelmill.plans.accounts import profile, trends
from parcelmill.plans.contracts.master import account_mapping, get_calculation_accounts
from parcelmill.plans.costs.reports import DELIVERY_STAGE
from parcelmill.plans.weights import shares
from parcelmill.plans.weights.slices import is_late_arriving
from parcelmill.run import Run
from parcelmill.settings import DEFAULT_SETTINGS, Settings
from parcelmill.sources.scratch import materialize
from parcelmill.sources.tables import PROMO, SINCE, Sources


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity and cost by month, product and process level for ledger reconciliation."""
    process_costs = Sources(spark, data_dir)["process_costs"]
    keys = ["monat", "produkt_id", "prozessebene_id"]
    return cast_decimals_to_double(
        grouped.grouped_sum(process_costs, keys, ["pmenge", "fix_kosten", "var_kosten"])
    )


def conditional_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the delivered quantity by month and product."""
    delivered_quantity = aggregates.conditional_sum(
        col("prozessstufe_id") == DELIVERY_STAGE, "pmenge"
    )
    process_costs = Sources(spark, data_dir)["process_costs"]
    return cast_decimals_to_double(
        process_costs.groupBy("monat", "produkt_id").agg(delivered_quantity.alias("rz"))
    )


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fixed and variable cost per unit by product and process stage."""
    unit_costs = [
        numbers.safe_divide(aggregates.total(cost_column), F.sum("pmenge")).alias(
            f"{cost_column}_per_unit"
        )
        for cost_column in ("fix_kosten", "var_kosten")
    ]
    process_costs = Sources(spark, data_dir)["process_costs"]
    return process_costs.groupBy("produkt_id", "prozessstufe_id").agg(*unit_costs)


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's weighted mean litres per unit over all months."""
    mean_volume = aggregates.weighted_mean("volumen", "absatz").alias("raummass")
    return (
        Sources(spark, data_dir)["cost_drivers"]
        .groupBy(col("abr").alias("abrnr"))
        .agg(mean_volume)
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each account's mean litres per unit to two decimal places, as quoted in offers."""
    mean_volumes = weighted_mean(spark, data_dir)
    return mean_volumes.withColumn("raummass", numbers.round_half_even("raummass", 2))


def round_significant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return yearly shipments per customer, exact and rounded to two significant digits for offers."""
    volumes = Sources(spark, data_dir)["monthly_volume"]
    shipments = trends.aggregate_customer_shipments(volumes, settings.reference_date)
    return shipments.withColumn(
        "shipments_rounded", numbers.round_significant("shipments")
    )


def pivot_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot each account's mean cost-driver units and litres into columns for twelve months."""
    cost_drivers = Sources(spark, data_dir)["cost_drivers"].withColumnRenamed(
        "abr", "abrnr"
    )
    months = months_before(settings.reference_date)
    return grouped.pivot_months(
        cost_drivers, ["abrnr", "produkt"], "monat", months, ["absatz", "volumen"]
    )


def weighted_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum litres and shipments per account and month over the last year, without exclusions."""
    volumes = Sources(spark, data_dir)["monthly_volume"]
    return cast_decimals_to_double(
        profile.aggregate_monthly_totals(
            volumes, months_before(settings.reference_date)
        )
    )


def attach_customer_since(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each account's start month to its monthly totals for the last year, without exclusions."""
    customer_since = Sources(spark, data_dir).listed(SINCE)
    return profile.attach_customer_since(
        weighted_total(spark, data_dir, settings), customer_since
    )


def exclude_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units per account over all months, excluding promotional accounts."""
    sources = Sources(spark, data_dir)
    return joins.exclude_not_in(
        _aggregate_account_units(sources), sources.listed(PROMO)
    )


def left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join account units to price calculations, keeping accounts without a calculation."""
    return _aggregate_units_by_calculation(Sources(spark, data_dir), "left")


def inner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join account units to price calculations."""
    return _aggregate_units_by_calculation(Sources(spark, data_dir), "inner")


def ordered_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null price list and holder per calculation from the contract master."""
    contracts = Sources(spark, data_dir)["account_contracts"].dropna(
        subset=["kalknr", "abrnr"]
    )
    first_values = [
        aggregates.first_non_null(name, struct("abrnr", name)).alias(name)
        for name in ("pl", "rv_ekp")
    ]
    return contracts.groupBy("kalknr").agg(*first_values)


def bucket_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate weight and scan counts per weight class by label customer, before attribution."""
    weighed_scans = Sources(spark, data_dir)["parcel_scans"].filter(col("gewicht") > 0)
    by_customer = weighed_scans.groupBy(col("auftraggeber_ekp").alias("customer"))
    return cast_decimals_to_double(
        by_customer.agg(*settings.weight_classes.histogram("gewicht"))
    )


def row_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the mean weight and weight class shares by label customer."""
    return shares.with_shares(
        bucket_histogram(spark, data_dir, settings), settings.weight_classes
    )


def distribution_by_mean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute typical class shares per mean weight from labels only, to validate attributed shares."""
    customer_shares = row_shares(spark, data_dir, settings)
    return shares.weight_distribution(customer_shares, settings.weight_classes)


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge on-time and late-arriving scan counts and weight totals per month and procedure."""
    scans = Sources(spark, data_dir)["parcel_scans"]
    is_late = is_late_arriving()

    def aggregate_scans(df: DataFrame) -> DataFrame:
        by_month = df.groupBy(to_year_month("ereignis_datum").alias("monat"), "verf")
        return by_month.agg(
            count("*").alias("scans"), F.sum("gewicht").alias("gewicht_sum")
        )

    late_totals = aggregate_scans(scans.filter(is_late)).withColumn(
        "late_scans", col("scans")
    )
    merged = grouped.merge_partial_sums(
        [aggregate_scans(scans.filter(~is_late)), late_totals], ["monat", "verf"]
    )
    return cast_decimals_to_double(merged.fillna({"late_scans": 0}))


def _aggregate_account_units(sources: Sources) -> DataFrame:
    cost_drivers = sources["cost_drivers"].withColumnRenamed("abr", "abrnr")
    return grouped.grouped_sum(cost_drivers, ["abrnr"], ["absatz"])


def _aggregate_units_by_calculation(sources: Sources, how: str) -> DataFrame:
    # An account has one units row but any number of calculations, so keep the calculations
    # distributed and use units as the lookup side.
    units = materialize(_aggregate_account_units(sources))
    calculations = materialize(
        get_calculation_accounts(account_mapping(sources["account_contracts"]))
    )
    output_columns = [*units.columns, *calculations.drop("abrnr").columns]
    matched = joins.lookup_join(calculations, units, ["abrnr"]).select(output_columns)
    if how == "inner":
        return matched
    return union_all([matched, joins.exclude_aggregated(units, calculations)])
