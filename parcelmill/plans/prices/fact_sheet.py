"""Per-calculation fact sheet used by sales in price negotiations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from parcelmill.functions.numbers import safe_divide
from parcelmill.functions.weights import WeightClasses
from parcelmill.operators.aggregates import merge_partial_sums
from parcelmill.operators.joins import lookup_join
from parcelmill.plans.contracts.master import get_calculation_accounts
from parcelmill.plans.prices.conditions import CALCULATION_KEYS
from parcelmill.products import Product


def build_account_metrics(
    profile: DataFrame,
    cost_report: DataFrame,
    histogram: DataFrame,
    weight_classes: WeightClasses,
) -> DataFrame:
    """Return yearly shipments, cost and weighed parcels per account; null where a source has no data."""
    fixed_cost = col("fixkosten")
    variable_cost = col("varkosten")
    sources = [
        profile.select("abrnr", col("amount_12m").alias("shipments")),
        cost_report.select(
            "abrnr",
            coalesce(fixed_cost + variable_cost, fixed_cost, variable_cost).alias(
                "kosten"
            ),
        ),
        histogram.select(
            "abrnr", weight_classes.parcels().alias("weighed_parcels"), "gewicht_sum"
        ),
    ]
    return merge_partial_sums(sources, ["abrnr"])


def pricing_fact_sheet(
    mapping: DataFrame,
    account_metrics: DataFrame,
    price_list: DataFrame,
    product: Product,
) -> DataFrame:
    """Aggregate account metrics per customer and calculation, and join the price list."""
    accounts = get_calculation_accounts(
        mapping.filter(col("verfa") == product.procedure)
    )
    calculation_metrics = (
        lookup_join(accounts, account_metrics, ["abrnr"], "left")
        .groupBy(*CALCULATION_KEYS)
        .agg(
            count("*").alias("accounts"),
            *(
                F.sum(name).alias(name)
                for name in ("shipments", "kosten", "weighed_parcels")
            ),
            safe_divide(F.sum("gewicht_sum"), F.sum("weighed_parcels")).alias(
                "gewicht_avg"
            ),
        )
    )
    prices = price_list.select(*CALCULATION_KEYS, "pl", "gueltig_ab", "gueltig_bis")
    return calculation_metrics.join(prices, CALCULATION_KEYS, "left")
