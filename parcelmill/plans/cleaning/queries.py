"""Data cleaning queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day

from parcelmill.functions import dates, keys, text
from parcelmill.operators import columns
from parcelmill.plans.accounts.volumes import select_monthly_volume
from parcelmill.plans.contracts.holders import rekey_to_holder
from parcelmill.run import Run
from parcelmill.settings import DEFAULT_SETTINGS, Settings
from parcelmill.sources import backups
from parcelmill.sources.tables import Sources

# Price condition code columns that the billing system may leave null.
OPTIONAL_CODE_COLUMNS = ["pl", "material", "rv_nr", "lcode", "pkz", "kart", "waehrg"]


def trim_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every framework contract column to string and trim surrounding whitespace."""
    return columns.trim_all(Sources(spark, data_dir)["framework_contracts"])


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract master's customer numbers, both raw and zero-padded."""
    contracts = Sources(spark, data_dir)["account_contracts"]
    customer_numbers = contracts.select(
        "abrnr", col("ekpnr").alias("ekpnr_raw"), "ekpnr"
    )
    return columns.normalize_codes(customer_numbers, {"ekpnr": keys.CUSTOMER_WIDTH})


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the framework contract members and rename their columns to the reporting names."""
    column_mapping = {
        "ab_nr": "abrnr",
        "rv_nr": "rahmenvertrag",
        "rv_name": "kundenname",
    }
    return columns.select_and_rename(
        Sources(spark, data_dir)["framework_contracts"], column_mapping
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null price condition codes with empty strings so that they can be compared."""
    return Sources(spark, data_dir)["price_conditions"].fillna(
        "", OPTIONAL_CODE_COLUMNS
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the contract master's customer numbers to long to match the scans; null if invalid."""
    contracts = Sources(spark, data_dir)["account_contracts"]
    return columns.cast_columns(
        contracts, {"ekpnr": "long", "rv_ekp": "long"}, lenient=True
    )


def blank_unlisted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each condition's price list, both raw and blanked if not valid for the product."""
    price_list = text.blank_if_unlisted("pl", settings.product.price_lists).alias("pl")
    conditions = Sources(spark, data_dir)["price_conditions"]
    return conditions.select("abrnr", col("pl").alias("pl_raw"), price_list)


def split_account_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer and procedure, parsed from the account key, to the cost-driver rows."""
    key_parts = {"ekpnr": keys.customer_of("abr"), "verfa": keys.procedure_of("abr")}
    return Sources(spark, data_dir)["cost_drivers"].withColumns(key_parts)


def build_account_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the shipment counts by account and yyyymm month to match the cost system's tables."""
    volumes = select_monthly_volume(Sources(spark, data_dir)["monthly_volume"])
    return volumes.select("abrnr", "jahr_monat", "vol_ber", "num_sendung")


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add yyyymmdd month bounds to the cost-driver rows, for comparison with contract periods."""
    month_start = dates.month_start("monat")
    bounds = {
        "first_day": dates.to_date_key(month_start),
        "last_day": dates.to_date_key(last_day(month_start)),
    }
    return Sources(spark, data_dir)["cost_drivers"].withColumns(bounds)


def rekey_to_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the price conditions to the holder of their account's framework contract."""
    sources = Sources(spark, data_dir)
    return rekey_to_holder(sources["price_conditions"], sources["account_contracts"])


def rewrite_with_backup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the customer groups, then trim their values in place, keeping a backup of the original."""
    run = Run(spark, data_dir, settings)
    run.save("customer_groups", run.sources["customer_groups"])
    return backups.rewrite_with_backup(run.store, "customer_groups", columns.trim_all)
