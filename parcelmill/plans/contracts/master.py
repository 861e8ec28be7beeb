"""Master data that provides the join keys for other outputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelmill.functions.keys import CUSTOMER_RANGE, procedure_of
from parcelmill.operators.filters import filter_key_range, filter_any_not_null


def account_mapping(account_contracts: DataFrame) -> DataFrame:
    """Map each account of an in-scope customer to its price calculation, keeping duplicates."""
    in_scope_contracts = filter_key_range(account_contracts, "ekpnr", *CUSTOMER_RANGE)
    return in_scope_contracts.select(
        "ekpnr", "kalknr", "abrnr", procedure_of("abrnr").alias("verfa")
    )


def get_calculation_accounts(mapping: DataFrame) -> DataFrame:
    """Return the distinct accounts for each customer and price calculation."""
    return (
        mapping.filter(col("kalknr").isNotNull())
        .select("ekpnr", "kalknr", "abrnr")
        .distinct()
    )


def filter_named_groups(customer_groups: DataFrame) -> DataFrame:
    """Keep rows with at least one code and one name for a major account or corporate group."""
    return filter_any_not_null(
        customer_groups, ["mac_code", "konzern_code"], ["mac_name", "konzern_name"]
    )


def customer_group_dim(customer_groups: DataFrame) -> DataFrame:
    """Build the deduplicated dimension of customers with their major account and corporate group."""
    return filter_named_groups(customer_groups).distinct()
