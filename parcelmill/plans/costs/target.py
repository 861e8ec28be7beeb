"""Target costs: the estimated cost of a customer's shipments at the rates of comparable accounts.

Actual costs include account-specific noise and inefficiency, and do not exist for new business.
Prices are therefore based on target cost, and the gap between the two flags accounts for review.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from parcelmill.functions.aggregates import total, total_where, weighted_mean
from parcelmill.functions.keys import customer_of, procedure_of
from parcelmill.functions.numbers import per_unit, safe_divide, round_half_even
from parcelmill.functions.weights import bucket_number
from parcelmill.operators.joins import exclude_aggregated
from parcelmill.products import Product

# Bucket edges for mean litres per unit. Accounts in the same bucket are considered comparable.
SIZE_BUCKET_EDGES = (2, 5, 10, 20, 40, 80)

# Default minimum number of accounts with cost data for a size class to get its own rates.
MIN_PEERS = 5


def account_facts(
    costs: DataFrame, units: DataFrame, shipments: DataFrame, promo_accounts: DataFrame
) -> DataFrame:
    """Return one row per non-promotional account that has costs, units or shipments.

    ``units`` and ``litres`` come from the cost system, falling back to the shipment data when
    the value is missing or not positive.
    """
    joined = costs.join(units, "abrnr", "full").join(shipments, "abrnr", "full")
    valid_accounts = joined.filter(col("abrnr").isNotNull())
    non_promo_accounts = exclude_aggregated(valid_accounts, promo_accounts)
    derived_columns = {
        "ekpnr": customer_of("abrnr"),
        "units": coalesce(
            _positive_or_null("menge"), _positive_or_null("shipments"), lit(0)
        ),
        "litres": _to_cost_decimal(
            coalesce(
                _positive_or_null("raummass"), _positive_or_null("shipment_litres")
            )
        ),
    }
    return non_promo_accounts.withColumns(derived_columns)


def target_cost_estimate(
    accounts: DataFrame,
    bucket_edges: Sequence[float] = SIZE_BUCKET_EDGES,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Estimate the target cost of each customer with units, using pooled rates per size class.

    Accounts of unknown size, or in a class with fewer than ``min_peers`` accounts with cost data,
    fall back to the product-wide rates; ``product_rate_units`` counts the affected units.
    ``costed_target`` is the portion of the target that has actual costs to compare against.
    The estimate is null only if no account has both costs and units. ``accounts`` is scanned
    twice, so it should be materialized.
    """
    size_class = coalesce(bucket_number("litres", bucket_edges), lit(0))
    active_accounts = accounts.filter(col("units") > 0).withColumn(
        "size_class", size_class
    )
    rates = _unit_cost_rates(active_accounts, len(bucket_edges) + 1, min_peers)
    accounts_with_rates = active_accounts.withColumn("rate", rates[col("size_class")])
    fixed_cost = _to_cost_decimal(col("units") * col("rate.fixed"))
    variable_cost = _to_cost_decimal(col("units") * col("rate.variable"))
    customers = accounts_with_rates.groupBy("ekpnr").agg(
        count("*").alias("accounts"),
        F.sum("units").alias("units"),
        weighted_mean("litres", "units").alias("litres_per_unit"),
        F.sum(fixed_cost).alias("target_fixkosten"),
        F.sum(variable_cost).alias("target_varkosten"),
        total_where(col("rate.of_product"), "units").alias("product_rate_units"),
        F.sum(when(col("kosten").isNotNull(), fixed_cost + variable_cost)).alias(
            "costed_target"
        ),
    )
    target_cost = col("target_fixkosten") + col("target_varkosten")
    return customers.withColumns(
        {
            "target_kosten": target_cost,
            "target_cost_per_unit": per_unit(target_cost, "units"),
        }
    )


def customer_cost_data(
    accounts: DataFrame,
    estimate: DataFrame,
    account_contracts: DataFrame,
    product: Product,
) -> DataFrame:
    """Return one row per customer with contract data, quantities, actual cost and target cost.

    ``cost_per_unit`` and ``cost_over_target`` cover only accounts that have both costs and units.
    The excluded amounts are reported as ``uncosted_units`` and ``kosten_without_units``.
    """
    has_costs = col("kosten").isNotNull()
    has_units = col("units") > 0
    actuals = accounts.groupBy("ekpnr").agg(
        count("*").alias("accounts"),
        count("kosten").alias("costed_accounts"),
        total("shipments").alias("shipments"),
        F.sum("units").alias("units"),
        weighted_mean("litres", "units").alias("litres_per_unit"),
        *(
            F.sum(name).alias(name)
            for name in ("rz", "fixkosten", "varkosten", "kosten")
        ),
        total_where(~has_costs, "units").alias("uncosted_units"),
        total_where(~has_units, "kosten").alias("kosten_without_units"),
    )
    contracts = (
        account_contracts.filter(procedure_of("abrnr") == product.procedure)
        .groupBy(customer_of("abrnr").alias("ekpnr"))
        .agg(
            F.min("rv_ekp").alias("rv_ekp"),
            count_distinct("kalknr").alias("calculations"),
        )
    )
    targets = estimate.select(
        "ekpnr",
        "target_kosten",
        "target_cost_per_unit",
        "product_rate_units",
        "costed_target",
    )
    comparable_cost = col("kosten") - col("kosten_without_units")
    costed_units = col("units") - col("uncosted_units")
    return (
        actuals.withColumn("cost_per_unit", per_unit(comparable_cost, costed_units))
        .join(targets, "ekpnr", "left")
        .withColumn("cost_over_target", comparable_cost - col("costed_target"))
        .join(contracts, "ekpnr", "left")
        .fillna({"calculations": 0})
    )


def _unit_cost_rates(accounts: DataFrame, num_classes: int, min_peers: int) -> Column:
    """Return an array of ``fixed`` and ``variable`` unit costs, indexed by size class.

    Index 0 holds the product-wide rates.
    """

    def compute_pooled_rates(is_peer: Column, is_product_rate: bool = False) -> Column:
        units = F.sum(when(is_peer, col("units")))
        return struct(
            safe_divide(F.sum(when(is_peer, col("fixkosten"))), units).alias("fixed"),
            safe_divide(F.sum(when(is_peer, col("varkosten"))), units).alias(
                "variable"
            ),
            lit(is_product_rate).alias("of_product"),
        )

    product_rates = compute_pooled_rates(lit(True), is_product_rate=True)
    class_filters = [
        col("size_class") == class_id for class_id in range(1, num_classes + 1)
    ]
    class_rates = [
        when(count_if(cond) >= min_peers, compute_pooled_rates(cond)).otherwise(
            product_rates
        )
        for cond in class_filters
    ]
    return (
        accounts.dropna(subset=["kosten"])
        .agg(array(product_rates, *class_rates))
        .scalar()
    )


def _to_cost_decimal(value: Column) -> Column:
    """Convert a double to the cost system's four-place decimal, so sums are order-independent."""
    return round_half_even(value, 4).try_cast("decimal(24,4)")


def _positive_or_null(col_name: str) -> Column:
    return when(col(col_name) > 0, col(col_name))
