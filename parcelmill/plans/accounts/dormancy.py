"""Predict the risk that an account which shipped in the last quarter ships nothing in the next.

Training examples are historical monthly snapshots of each account, labelled by whether the
following quarter had no shipments. The features are discrete and low-cardinality, so Spark
aggregates the examples to counts per feature combination, and a weighted logistic regression is
fitted to those counts in a fixed order. This takes one pass over the accounts and produces the
same model regardless of input partitioning.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    rint,
    struct,
    try_divide,
)

from parcelmill.functions.numbers import row_sum
from parcelmill.months import add_months
from parcelmill.plans.accounts.volume_index import build_monthly_series
from parcelmill.plans.accounts.volumes import (
    select_valid_account_volume,
    active_months,
    collect_shipping_months,
)
from parcelmill.sources.scratch import materialize_with

MONTHS_PER_QUARTER = 3

# Features compare an account's last quarter with the six months before it.
_LOOKBACK_MONTHS = 3 * MONTHS_PER_QUARTER

# Precision of the Gaussian prior (L2 penalty) on each coefficient; only matters with few examples.
_PRIOR_PRECISION = 1.0


@dataclass(frozen=True)
class DormancyModel:
    """A logistic regression model of dormancy: an intercept and one coefficient per feature."""

    intercept: float
    coefficients: dict[str, float]

    def risk(self) -> Column:
        """Return the dormancy probability as an expression over the feature columns."""
        terms = [col(name) * coef for name, coef in self.coefficients.items()]
        return 1 / (1 + exp(-row_sum([lit(self.intercept), *terms])))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        params = {"intercept": self.intercept, **self.coefficients}
        single_row = spark.range(1, numPartitions=1)
        return single_row.select(
            [lit(value).alias(name) for name, value in params.items()]
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "DormancyModel":
        """Load a model serialized by :meth:`to_table`."""
        params = df.first().asDict()
        return cls(params.pop("intercept"), params)


def build_account_snapshots(monthly_volume: DataFrame, last_month: int) -> DataFrame:
    """Build each account's features for every ``jahr_monat`` with shipments in the trailing quarter.

    ``went_dormant`` is null if the following quarter ends after ``last_month``. Data after
    ``last_month`` is not read.
    """
    # Snapshots only need the months around a shipment, so long inactive periods are not stored.
    shipping_months = collect_shipping_months(monthly_volume, last_month) | {last_month}
    nearby_months = {
        add_months(m, offset)
        for m in shipping_months
        for offset in range(1 - _LOOKBACK_MONTHS, 2 * MONTHS_PER_QUARTER)
    }
    months = sorted(month for month in nearby_months if month <= last_month)
    series, market_totals = materialize_with(
        build_monthly_series(
            select_valid_account_volume(monthly_volume, months), ["abrnr"], months
        ),
        array(*(F.sum(col("counts")[i]) for i in range(len(months)))),
    )
    market_totals = [float(shipments or 0) for shipments in market_totals]
    # Skip the first quarter of data, in which every account would appear to be new.
    first_data_idx = next(
        (i for i, shipments in enumerate(market_totals) if shipments), 0
    )
    start_idx = min(
        max(first_data_idx + MONTHS_PER_QUARTER, _LOOKBACK_MONTHS - 1), len(months) - 1
    )

    month_idx, counts = col("now"), col("counts")
    next_quarter_total = row_sum(
        get(counts, month_idx + lead) for lead in range(1, MONTHS_PER_QUARTER + 1)
    )
    snapshots = series.withColumn(
        "now", explode(lit(list(range(start_idx, len(months)))))
    )
    account_counts = [counts[month_idx - lag] for lag in range(_LOOKBACK_MONTHS)]
    market_counts = [
        lit(market_totals)[month_idx - lag] for lag in range(_LOOKBACK_MONTHS)
    ]
    return snapshots.filter(row_sum(account_counts[:MONTHS_PER_QUARTER]) > 0).select(
        "abrnr",
        lit(months)[month_idx].alias("jahr_monat"),
        row_sum(account_counts[:MONTHS_PER_QUARTER]).alias("recent_shipments"),
        (next_quarter_total == 0).alias("went_dormant"),
        struct(*_features(account_counts, market_counts)).alias("features"),
    )


def fit_dormancy_model(snapshots: DataFrame) -> DormancyModel:
    """Fit the model on the snapshots whose outcome is known."""
    feature_names = snapshots.schema["features"].dataType.names
    examples = snapshots.dropna(subset=["went_dormant"])
    example_counts, (num_examples, num_dormant) = materialize_with(
        examples.select("features.*", col("went_dormant").cast("int").alias("label"))
        .groupBy(*feature_names, "label")
        .count(),
        array(F.sum("count"), F.sum(col("count") * col("label"))),
    )
    num_examples = num_examples or 0
    num_dormant = num_dormant or 0
    if num_dormant in (0, num_examples):
        return DormancyModel(
            math.log((num_dormant + 1) / (num_examples - num_dormant + 1)), {}
        )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / num_examples,
        standardization=False,
    )
    # One partition is enough: at most two rows per feature combination, for any number of accounts.
    sorted_counts = example_counts.coalesce(1).sortWithinPartitions(
        example_counts.columns
    )
    model = regression.fit(assembler.transform(sorted_counts))
    return DormancyModel(
        model.intercept, dict(zip(feature_names, map(float, model.coefficients)))
    )


def score_accounts(snapshots: DataFrame, model: DormancyModel, month: int) -> DataFrame:
    """Compute ``risk`` for every account that shipped in the quarter ending with ``month``."""
    current = snapshots.filter(col("jahr_monat") == month).select("*", "features.*")
    return current.select("abrnr", "recent_shipments", model.risk().alias("risk"))


def with_outcomes(
    scores: DataFrame, monthly_volume: DataFrame, month: int
) -> DataFrame:
    """Add the next quarter's observed ``went_dormant`` label to the scores as of ``month``."""
    next_quarter = [
        add_months(month, offset) for offset in range(1, MONTHS_PER_QUARTER + 1)
    ]
    active_accounts = (
        active_months(monthly_volume, next_quarter).select("abrnr").distinct()
    )
    joined = scores.join(
        active_accounts.withColumn("shipped", lit(True)), "abrnr", "left"
    )
    went_dormant = col("shipped").isNull().alias("went_dormant")
    return joined.select("abrnr", "recent_shipments", went_dormant, "risk")


def _features(
    account_counts: list[Column], market_counts: list[Column]
) -> list[Column]:
    """Build features from the account's and the all-account monthly counts, latest month first.

    There are at most 3 * 9 * 7 * 9 * 9 feature combinations.
    """
    active_flags = [(count > 0).cast("int") for count in account_counts]

    def market_share(start: int, end: int) -> Column:
        """Return the account's share of all shipments over its active months in the lag range."""
        market_total = row_sum(
            market_counts[lag] * active_flags[lag] for lag in range(start, end)
        )
        return try_divide(row_sum(account_counts[start:end]), market_total)

    def log2_decline(recent_share: Column) -> Column:
        """Return log2(baseline / recent share), rounded to the nearest 0.5 and clamped to [0, 4]."""
        log_ratio = (
            rint(
                2
                * log2(
                    try_divide(
                        market_share(MONTHS_PER_QUARTER, _LOOKBACK_MONTHS), recent_share
                    )
                )
            )
            / 2
        )
        return least(greatest(log_ratio, lit(0.0)), lit(4.0))

    avg_per_active_month = row_sum(account_counts) / row_sum(active_flags)
    features = {
        "silent_last_month": account_counts[0] == 0,
        "silent_two_months": account_counts[0] + account_counts[1] == 0,
        "active_months": row_sum(active_flags),
        "size": least(floor(log2(avg_per_active_month)), lit(6)),
        "quarter_decline": log2_decline(market_share(0, MONTHS_PER_QUARTER)),
        "month_decline": log2_decline(market_share(0, 1)),
    }
    return [value.cast("double").alias(name) for name, value in features.items()]
