"""Shipment trends: seasonality, growth, retention and top customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc,
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from parcelmill.functions.aggregates import total_where
from parcelmill.functions.dates import month_index
from parcelmill.functions.numbers import safe_divide
from parcelmill.months import months_before
from parcelmill.operators.joins import lookup_join
from parcelmill.operators.rows import top_n_per_key
from parcelmill.plans.accounts.volumes import (
    active_months,
    get_recorded_start_months,
    select_monthly_volume,
)
from parcelmill.products import PROCEDURES, Product


def seasonal_distribution(
    monthly_volume: DataFrame, product: Product, reference_date: date
) -> DataFrame:
    """Return twelve rows per customer with its monthly share of annual shipments and the overall share."""
    months = months_before(reference_date)
    volumes = _filter_customer_volume(monthly_volume, months).filter(
        col("verfa") == product.procedure
    )
    monthly_totals = array(
        *(total_where(col("jahr_monat") == m, "num_sendung") for m in months)
    )
    annual_summary = struct(
        monthly_totals.alias("months"), F.sum("num_sendung").alias("total")
    )
    customers = volumes.groupBy("ekpnr").agg(annual_summary.alias("own"))
    month_idx = col("place")
    peak_idx = array_position("own.months", array_max("own.months")) - 1
    return (
        customers.withColumn("all", volumes.agg(annual_summary).scalar())
        .select("*", posexplode("own.months").alias("place", "shipments"))
        .select(
            "ekpnr",
            lit(months)[month_idx].alias("jahr_monat"),
            "shipments",
            safe_divide("shipments", col("own.total")).alias("anteil"),
            safe_divide(col("all.months")[month_idx], col("all.total")).alias(
                "anteil_all"
            ),
            (month_idx == peak_idx).alias("is_peak"),
        )
    )


def compute_volume_year_over_year(
    monthly_volume: DataFrame, reference_date: date
) -> DataFrame:
    """Compare the last twelve months of shipments with the prior twelve, per customer and product."""
    months = months_before(reference_date, 24)
    volumes = _filter_customer_volume(monthly_volume, months).filter(
        col("verfa").isin(PROCEDURES)
    )
    is_current_period = col("jahr_monat") >= months[12]
    annual_totals = volumes.groupBy("ekpnr", "verfa").agg(
        total_where(~is_current_period, "num_sendung").alias("shipments_previous"),
        total_where(is_current_period, "num_sendung").alias("shipments_current"),
    )
    previous = col("shipments_previous")
    current = col("shipments_current")
    status = (
        when(previous == 0, "new")
        .when(current == 0, "lost")
        .when(current > previous, "up")
        .when(current < previous, "down")
        .otherwise("flat")
    )
    return annual_totals.withColumns(
        {"growth": safe_divide(current - previous, previous), "status": status}
    )


def cohort_retention(
    customer_since: DataFrame,
    monthly_volume: DataFrame,
    reference_date: date,
    years_back: int = 2,
) -> DataFrame:
    """Compute monthly retention for cohorts that started since January ``years_back`` years ago."""
    months = months_before(reference_date, 12 * years_back + reference_date.month - 1)
    start_months = get_recorded_start_months(customer_since).withColumnRenamed(
        "recorded", "cohort"
    )
    cohorts = start_months.filter(col("cohort").isin(months))
    month_offsets = sequence(
        lit(0), month_index(lit(months[-1])) - month_index("cohort")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(count("*").alias("cohort_accounts"))
    activity = (
        active_months(monthly_volume, months)
        .join(cohorts, "abrnr")
        .withColumn("months_since", month_index("jahr_monat") - month_index("cohort"))
        .groupBy("cohort", "months_since")
        .agg(count("*").alias("active_accounts"), F.sum("shipments").alias("shipments"))
    )
    return (
        cohort_sizes.withColumn("months_since", explode(month_offsets))
        .join(activity, ["cohort", "months_since"], "left")
        .fillna(0, ["active_accounts", "shipments"])
        .withColumn("retention", safe_divide("active_accounts", "cohort_accounts"))
    )


def aggregate_customer_shipments(
    monthly_volume: DataFrame, reference_date: date
) -> DataFrame:
    """Sum each customer's ``shipments`` over the last twelve months, including corrections."""
    volumes = select_monthly_volume(monthly_volume, months_before(reference_date))
    valid_volumes = volumes.filter(col("ekpnr").isNotNull())
    return valid_volumes.groupBy("ekpnr").agg(F.sum("num_sendung").alias("shipments"))


def top_customers_per_team(
    shipments: DataFrame, customer_groups: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each key-account team's top customers and their share of the team's total shipments."""
    teams = (
        customer_groups.select(col("ag_ekp").alias("ekpnr"), "kam_team")
        .dropna()
        .distinct()
    )
    team_customers = lookup_join(
        teams, shipments.filter(col("shipments") > 0), ["ekpnr"]
    )
    team_totals = team_customers.groupBy("kam_team").agg(
        F.sum("shipments").alias("team_shipments")
    )
    top_customers = top_n_per_key(
        team_customers, ["kam_team"], [desc("shipments"), asc("ekpnr")], top_n
    )
    share = safe_divide("shipments", "team_shipments").alias("team_share")
    ranked = top_customers.join(team_totals, "kam_team")
    return ranked.select("kam_team", "rank_no", "ekpnr", "shipments", share)


def _filter_customer_volume(monthly_volume: DataFrame, months: list[int]) -> DataFrame:
    volumes = select_monthly_volume(monthly_volume, months)
    return volumes.filter(col("ekpnr").isNotNull() & (col("num_sendung") > 0))
