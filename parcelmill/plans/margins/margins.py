"""Contribution margins and year-over-year margin variance analysis.

Revenue and cost bookings are unioned and aggregated per account in a single pass, with one column
per period. This avoids joining the two tables and shuffling the raw bookings of large accounts.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull

from parcelmill.functions.aggregates import total, total_where
from parcelmill.functions.keys import customer_of
from parcelmill.functions.numbers import per_unit, safe_divide
from parcelmill.months import add_months, months_before
from parcelmill.operators.joins import exclude_aggregated
from parcelmill.operators.rows import union_all
from parcelmill.products import Product

# Scope label for the total across all of a customer's products.
CUSTOMER_TOTAL_LABEL = "kunde"


def build_ledger(account_revenue: DataFrame, process_costs: DataFrame) -> DataFrame:
    """Union revenue (``umsatz``) and cost (``kosten``) bookings, dropping null accounts."""
    keys = [col("abr").alias("abrnr"), "monat", "produkt_id"]
    total_cost = zeroifnull("fix_kosten") + zeroifnull("var_kosten")
    revenue = account_revenue.select(
        *keys, "absatz", zeroifnull("umsatz").alias("umsatz")
    )
    costs = process_costs.select(*keys, total_cost.alias("kosten"))
    return union_all([revenue, costs]).dropna(subset=["abrnr"])


def contribution_margins(
    bookings: DataFrame,
    promo_accounts: DataFrame,
    product: Product,
    reference_date: date,
    horizons: Sequence[int] = (12, 6),
) -> DataFrame:
    """Compute each customer's margin (``db2``) and cost coverage (``kdg2``) per scope and horizon.

    ``months`` is the length of the trailing horizon, and ``scope`` is either the product or all of
    the customer's products. Promotional accounts are excluded. Revenue from accounts without costs
    and costs from accounts without revenue distort the margin; they are included, and also
    reported separately as ``uncosted_umsatz`` and ``unbilled_kosten``.
    """
    months = months_before(reference_date, max(horizons))
    month = col("monat")
    scope_filters = {
        product.name: _matches_product(product),
        CUSTOMER_TOTAL_LABEL: lit(True),
    }
    scope_horizons = {
        f"{scope}_{horizon}": (scope, horizon)
        for scope in scope_filters
        for horizon in horizons
    }
    account_totals = _aggregate_account_totals(
        bookings.filter(month.between(months[0], months[-1])),
        promo_accounts,
        {
            name: scope_filters[scope] & (month >= months[-horizon])
            for name, (scope, horizon) in scope_horizons.items()
        },
    )
    labelled_structs = [
        col(name).withField("scope", lit(scope)).withField("months", lit(horizon))
        for name, (scope, horizon) in scope_horizons.items()
    ]
    revenue, cost = total("umsatz"), total("kosten")
    return (
        account_totals.select("ekpnr", inline(array(*labelled_structs)))
        .dropna(how="all", subset=["umsatz", "kosten"])
        .groupBy("ekpnr", "scope", "months")
        .agg(
            total("absatz").alias("absatz"),
            revenue.alias("umsatz"),
            cost.alias("kosten"),
            (revenue - cost).alias("db2"),
            per_unit(revenue, cost).alias("kdg2"),
            total_where(col("kosten").isNull(), "umsatz").alias("uncosted_umsatz"),
            total_where(col("umsatz").isNull(), "kosten").alias("unbilled_kosten"),
        )
    )


def margin_bridge(
    bookings: DataFrame,
    promo_accounts: DataFrame,
    product: Product,
    reference_date: date,
) -> DataFrame:
    """Decompose each customer's year-to-date margin change against the same period last year.

    Accounts with units and costs in both periods contribute volume, price and cost effects. The
    change for all other accounts, such as new or churned ones, goes to ``other_effect``. The four
    effects sum to the total change. Promotional accounts are excluded.
    """
    last_month = months_before(reference_date)[-1]
    first_month = last_month // 100 * 100 + 1
    month = col("monat")
    period_filters = {
        "previous": month.between(
            add_months(first_month, -12), add_months(last_month, -12)
        ),
        "current": month.between(first_month, last_month),
    }
    in_scope = _matches_product(product) & (
        period_filters["previous"] | period_filters["current"]
    )
    account_totals = _aggregate_account_totals(
        bookings.filter(in_scope), promo_accounts, period_filters
    )

    prev_units, units = (col(f"{period}.absatz") for period in period_filters)
    prev_revenue, revenue = (
        zeroifnull(f"{period}.umsatz") for period in period_filters
    )
    prev_cost, cost = (col(f"{period}.kosten") for period in period_filters)
    prev_margin = prev_revenue - zeroifnull(prev_cost)
    margin = revenue - zeroifnull(cost)
    is_comparable = (
        (prev_units > 0) & (units > 0) & prev_cost.isNotNull() & cost.isNotNull()
    )
    effects = {
        "volume_effect": (units - prev_units) * safe_divide(prev_margin, prev_units),
        "price_effect": units
        * (safe_divide(revenue, units) - safe_divide(prev_revenue, prev_units)),
        "cost_effect": units
        * (safe_divide(prev_cost, prev_units) - safe_divide(cost, units)),
    }
    return account_totals.groupBy("ekpnr").agg(
        F.sum(prev_margin).alias("margin_previous"),
        F.sum(margin).alias("margin_current"),
        *(
            total_where(is_comparable, effect).alias(name)
            for name, effect in effects.items()
        ),
        total_where(~is_comparable, margin - prev_margin).alias("other_effect"),
    )


def _matches_product(product: Product) -> Column:
    return col("produkt_id").isin(*product.cost_ids)


def _aggregate_account_totals(
    bookings: DataFrame, promo_accounts: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Aggregate bookings per non-promotional account into one struct of totals per condition.

    Revenue or cost is null if there are no matching bookings of that type.
    """

    def build_totals_struct(condition: Column) -> Column:
        sums = [
            F.sum(when(condition, col(name))).alias(name)
            for name in ("umsatz", "kosten")
        ]
        return struct(total_where(condition, "absatz").alias("absatz"), *sums)

    agg_exprs = [
        build_totals_struct(condition).alias(name)
        for name, condition in conditions.items()
    ]
    non_promo_totals = exclude_aggregated(
        bookings.groupBy("abrnr").agg(*agg_exprs), promo_accounts
    )
    return non_promo_totals.withColumn("ekpnr", customer_of("abrnr"))
