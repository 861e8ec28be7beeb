"""Data quality checks over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from parcelmill.operators import profiling
from parcelmill.operators.joins import exclusion_counts
from parcelmill.operators.rows import union_with_source
from parcelmill.plans.accounts.volumes import (
    build_procedure_filters,
    select_monthly_volume,
)
from parcelmill.sources.files import read_tables
from parcelmill.sources.tables import PROMO, SCHEMAS, SINCE, SMALL, Sources

# The column used to check the freshness of each dated source.
DATE_COLUMNS = {
    "parcel_scans": "ereignis_datum",
    "announcements": "load_dtm",
    "contract_partners": "gueltig_von",
}


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the monthly run's raw source tables."""
    sources = Sources(spark, data_dir)
    names = [name for name in SCHEMAS if name != "account_revenue"]
    tables = read_tables(spark, {name: sources.path(name) for name in names})
    return union_with_source(
        {name: profiling.table_shape(df) for name, df in tables.items()}
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns, distinct parcel codes and customers in the scans, the largest source."""
    return profiling.table_shape(
        Sources(spark, data_dir)["parcel_scans"],
        parcels=count_distinct("sendungs_code"),
        customers=count_distinct("auftraggeber_ekp"),
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest date in each dated source as a freshness check."""
    sources = Sources(spark, data_dir)
    return union_with_source(
        {
            name: profiling.date_bounds(sources[name], column)
            for name, column in DATE_COLUMNS.items()
        }
    )


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct shipping customers, customer products and accounts, overall and per product."""
    keys = {
        "customers": ["ekpnr"],
        "customer_products": ["ekpnr", "verfa"],
        "accounts": ["ekpnr", "verfa", "teiln"],
    }
    volumes = select_monthly_volume(Sources(spark, data_dir)["monthly_volume"])
    return profiling.count_distinct_keys(volumes, keys, build_procedure_filters())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate master-data keys, which could fan out fact rows in a join."""
    sources = Sources(spark, data_dir)

    def find_duplicates(df: DataFrame, key: str) -> DataFrame:
        return profiling.find_duplicate_keys(df, [key]).withColumnRenamed(
            key, "key_value"
        )

    return union_with_source(
        {
            "account_contracts": find_duplicates(sources["account_contracts"], "abrnr"),
            "customer_groups": find_duplicates(sources["customer_groups"], "ag_ekp"),
            "account_lists": find_duplicates(sources.listed(SINCE), "abrnr"),
        }
    )


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows excluded from each source by the promotional and small-parcel lists."""
    sources = Sources(spark, data_dir)
    costs = sources["process_costs"].select(col("abr").alias("abrnr"))
    volumes = select_monthly_volume(sources["monthly_volume"])
    prices = sources["price_conditions"]
    promo_accounts = sources.listed(PROMO)
    small_parcel_accounts = sources.listed(SMALL)
    all_excluded_accounts = sources.listed(PROMO, SMALL)
    return union_with_source(
        {
            "process_costs": exclusion_counts(costs, promo_accounts, drops_null=True),
            "monthly_volume": exclusion_counts(
                volumes, all_excluded_accounts, drops_null=True
            ),
            "price_conditions": exclusion_counts(
                prices, small_parcel_accounts, drops_null=False
            ),
        }
    )
