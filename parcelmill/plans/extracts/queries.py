"""Entry points that extract rows from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from parcelmill.functions.keys import CUSTOMER_RANGE
from parcelmill.months import first_day, last_day, months_before
from parcelmill.operators import filters, joins, rows
from parcelmill.operators.columns import cast_decimals_to_double
from parcelmill.plans.accounts.volumes import get_recorded_start_months
from parcelmill.plans.contracts.master import (
    account_mapping,
    get_calculation_accounts,
    filter_named_groups,
)
from parcelmill.plans.costs.reports import select_product_bookings
from parcelmill.plans.prices import conditions, extract
from parcelmill.plans.weights.attribution import LOOKBACK_DAYS, get_weight_months
from parcelmill.run import Run
from parcelmill.settings import DEFAULT_SETTINGS, Settings
from parcelmill.sources import catalog
from parcelmill.sources.files import read_table
from parcelmill.sources.tables import SINCE, SMALL, Sources


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five scans with the highest weight, which help to spot faulty scales."""
    sort_order = [
        desc_nulls_last("gewicht"),
        desc_nulls_last("ereignis_datum"),
        asc_nulls_last("sendungs_code"),
        asc_nulls_last("auftraggeber_ekp"),
    ]
    scans = Sources(spark, data_dir)["parcel_scans"]
    projected_scans = scans.select(
        "sendungs_code", "ereignis_datum", "gewicht", "auftraggeber_ekp"
    )
    return cast_decimals_to_double(rows.top_n_rows(projected_scans, sort_order))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five partner versions."""
    return rows.sample_rows(
        Sources(spark, data_dir)["contract_partners"], count=5, seed=42
    )


def month_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cost bookings for the twelve months covered by the cost reports."""
    months = months_before(settings.reference_date)
    bookings = Sources(spark, data_dir)["process_costs"]
    return filters.filter_month_range(bookings, "monat", months[0], months[-1])


def product_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all cost bookings for the configured product."""
    return select_product_bookings(
        Sources(spark, data_dir)["process_costs"], settings.product
    )


def date_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the announcements in the date range used for payer attribution in the weight results."""
    months = get_weight_months(settings.reference_date)
    start_date = first_day(months[0])
    end_date = last_day(months[-1])
    announcements = Sources(spark, data_dir)["announcements"]
    return filters.filter_date_range(
        announcements, "load_dtm", start_date, end_date, LOOKBACK_DAYS
    )


def valid_at(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the partner versions valid on the reference date."""
    versions = Sources(spark, data_dir)["contract_partners"]
    return filters.filter_valid_at(
        versions, "gueltig_von", "gueltig_bis", settings.reference_date
    )


def key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract master rows for in-scope customers."""
    contracts = Sources(spark, data_dir)["account_contracts"]
    return filters.filter_key_range(contracts, "ekpnr", *CUSTOMER_RANGE)


def price_condition_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the price conditions matching the product by procedure, material or price list."""
    price_conditions = Sources(spark, data_dir)["price_conditions"]
    return conditions.select_product_conditions(price_conditions, settings.product)


def require_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-group rows with the fields the dimension requires, including duplicates."""
    return filter_named_groups(Sources(spark, data_dir)["customer_groups"])


def exclude_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price conditions, excluding those of small-parcel accounts."""
    sources = Sources(spark, data_dir)
    return joins.exclude_accounts(sources["price_conditions"], sources.listed(SMALL))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts of each customer's price calculation."""
    return get_calculation_accounts(
        account_mapping(Sources(spark, data_dir)["account_contracts"])
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scan for each parcel code."""
    scans = Sources(spark, data_dir)["parcel_scans"]
    return rows.latest_per_key(scans, ["sendungs_code"], ["ereignis_datum"])


def best_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's earliest framework contract, breaking ties by latest end date."""
    contract_periods = Sources(spark, data_dir)["framework_contracts"].drop("rv_name")
    sort_order = [
        asc_nulls_last("rv_begin"),
        desc_nulls_last("rv_ende"),
        asc_nulls_last("rv_nr"),
    ]
    return rows.best_per_key(contract_periods, ["ab_nr"], sort_order)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the billing extract's price conditions with the valid records from delivered files."""
    sources = Sources(spark, data_dir)
    accepted_records = extract.select_accepted_records(
        extract.validate_records(sources["price_extract_lines"])
    )
    return rows.union_all([sources["price_conditions"], accepted_records])


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contract master using the schema stored in its files."""
    return read_table(spark, Sources(spark, data_dir).path("account_contracts"))


def parquet_sink(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the account lists with the run as an audit record of the exclusions it applied."""
    run = Run(spark, data_dir, settings)
    return run.save("account_lists", run.sources["account_lists"])


def copy_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the price conditions, plus a monthly snapshot that later months' runs do not overwrite."""
    run = Run(spark, data_dir, settings)
    run.save("price_conditions", run.sources["price_conditions"])
    snapshot_name = f"price_conditions_{run.reference_date:%Y%m}"
    run.store.copy("price_conditions", snapshot_name)
    return run.store.read(snapshot_name)


def replace_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write account start months to a catalog table named after the run and bucketed by account."""
    run = Run(spark, data_dir, settings)
    start_months = get_recorded_start_months(
        run.sources.listed(SINCE)
    ).withColumnRenamed("recorded", "kunden_seit")
    table_name = f"{settings.run_name}_customer_since"
    return catalog.replace_table(
        start_months, table_name, ["abrnr"], f"{run.store.root}/catalog"
    )
