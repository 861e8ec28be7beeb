"""Contract and customer master data queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from parcelmill.plans.contracts import holders, volume
from parcelmill.run import Run
from parcelmill.settings import DEFAULT_SETTINGS, Settings
from parcelmill.sources.tables import Sources


def contract_parcel_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parcels shipped per framework contract and month."""
    sources = Sources(spark, data_dir)
    return volume.contract_parcel_volume(
        sources["parcel_scans"], sources["framework_contracts"]
    )


def ultimate_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root of each customer's holder hierarchy and flag cycles."""
    return holders.resolve_ultimate_holders(
        Sources(spark, data_dir)["account_contracts"]
    )


def customer_networks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group customers linked by holders, groups or contracts into networks that negotiate jointly."""
    sources = Sources(spark, data_dir)
    return holders.build_customer_networks(
        sources["account_contracts"],
        sources["customer_groups"],
        sources["framework_contracts"],
        settings.reference_date,
    )
