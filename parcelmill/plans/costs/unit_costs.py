"""Cost per unit and per litre, outlier detection, and regression of unit cost on parcel size."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    first,
    greatest,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from parcelmill.functions.aggregates import weighted_mean
from parcelmill.functions.numbers import per_unit, safe_divide
from parcelmill.months import months_before
from parcelmill.operators.joins import lookup_join
from parcelmill.operators.ordering import exact_median
from parcelmill.plans.costs.reports import select_bookings_in_months, cost_driver_report
from parcelmill.products import Product
from parcelmill.sources.scratch import materialize

STAGE_COLUMN = "prozessstufe_id"


def account_unit_costs(costs: DataFrame, units: DataFrame) -> DataFrame:
    """Compute each account's cost per unit, cost per litre and deliveries per unit."""
    cost_per_unit = per_unit("kosten", "menge")
    return costs.join(units, "abrnr", "left").select(
        "abrnr",
        "kosten",
        "rz",
        zeroifnull("menge").alias("menge"),
        "raummass",
        cost_per_unit.alias("cost_per_unit"),
        per_unit("rz", "menge").alias("delivery_ratio"),
        per_unit(cost_per_unit, "raummass").alias("cost_per_litre"),
    )


def unit_cost_outliers(stage_costs: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return accounts whose unit cost at a stage exceeds ``factor`` times the stage median."""
    unit_costs = materialize(
        stage_costs.filter(
            col(STAGE_COLUMN).isNotNull() & (col("prozessmenge") > 0)
        ).select(
            "abrnr",
            STAGE_COLUMN,
            col("prozessmenge").alias("menge"),
            "kosten",
            safe_divide("kosten", "prozessmenge").alias("unit_cost"),
        )
    )
    medians = exact_median(unit_costs, [STAGE_COLUMN], "unit_cost").filter(
        col("median") > 0
    )
    return (
        lookup_join(unit_costs, materialize(medians), [STAGE_COLUMN])
        .filter(col("unit_cost") > factor * col("median"))
        .select(*unit_costs.columns, col("median").alias("stage_median"))
    )


def build_cost_observations(
    process_costs: DataFrame,
    cost_drivers: DataFrame,
    product: Product,
    reference_date: date,
) -> DataFrame:
    """Return ``quantity``, variable ``unit_cost`` and mean ``litres`` per account, month and stage."""
    months = months_before(reference_date)
    bookings = select_bookings_in_months(process_costs, product, months)
    totals = (
        bookings.dropna(subset=["abrnr", STAGE_COLUMN, "pmenge", "var_kosten"])
        .groupBy("abrnr", "monat", STAGE_COLUMN)
        .agg(F.sum("pmenge").alias("quantity"), F.sum("var_kosten").alias("cost"))
        .filter(col("quantity") > 0)
    )
    sizes = cost_driver_report(cost_drivers, product, reference_date).dropna(
        subset=["raummass"]
    )
    return totals.join(sizes, ["abrnr", "monat"]).select(
        STAGE_COLUMN,
        col("quantity").cast("double"),
        safe_divide("cost", "quantity").alias("unit_cost"),
        col("raummass").alias("litres"),
    )


def variable_cost_model(observations: DataFrame) -> DataFrame:
    """Fit each stage's unit cost as ``cost_per_unit + cost_per_litre * litres``.

    Uses least squares weighted by quantity and requires at least three distinct sizes. Single-pass
    moments lose precision when sizes barely differ or the fit is close, so a second pass regresses
    the residuals of the initial fit on the mean-centred size.
    """
    observations = materialize(observations)
    litres = col("litres")
    unit_cost = col("unit_cost")
    initial_fit = observations.groupBy(STAGE_COLUMN).agg(
        _quantity_weighted_mean(litres).alias("centre"),
        _quantity_weighted_mean(unit_cost).alias("level"),
        zeroifnull(_regression_slope(litres, unit_cost)).alias("slope"),
        F.min(litres).alias("smallest"),
        F.max(litres).alias("largest"),
    )
    centred_litres = litres - col("centre")
    residual = unit_cost - col("level") - col("slope") * centred_litres
    slope_correction = _regression_slope(centred_litres, residual)
    slope = first("slope") + slope_correction
    residual_variance = _weighted_covariance(
        residual, residual
    ) - slope_correction * _weighted_covariance(centred_litres, residual)
    model_columns = {
        "cost_per_unit": first("level") - slope * first("centre"),
        "cost_per_litre": slope,
        "rmse": sqrt(greatest(residual_variance, lit(0.0))),
    }
    has_three_distinct_sizes = bool_or(
        (litres > col("smallest")) & (litres < col("largest"))
    )
    return (
        lookup_join(observations, materialize(initial_fit), [STAGE_COLUMN])
        .groupBy(STAGE_COLUMN)
        .agg(
            count("*").alias("observations"),
            *(
                when(has_three_distinct_sizes, value).alias(name)
                for name, value in model_columns.items()
            ),
        )
    )


def _quantity_weighted_mean(value: Column) -> Column:
    return weighted_mean(value, "quantity")


def _weighted_covariance(x: Column, y: Column) -> Column:
    return _quantity_weighted_mean(x * y) - _quantity_weighted_mean(
        x
    ) * _quantity_weighted_mean(y)


def _regression_slope(x: Column, y: Column) -> Column:
    return safe_divide(_weighted_covariance(x, y), _weighted_covariance(x, x))
