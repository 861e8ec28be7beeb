"""Customer segmentation by k-means clustering on weight class shares."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    count,
    lit,
    sqrt,
)

from parcelmill.functions.numbers import safe_divide, row_sum
from parcelmill.functions.weights import WeightClasses
from parcelmill.plans.weights.sketches import select_customer_scans
from parcelmill.products import Product
from parcelmill.session import run_concurrently
from parcelmill.sources.scratch import materialize, checkpoint_partitions

log = logging.getLogger(__name__)

_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 50
_MIN_PARTITIONS = 4
_CUSTOMERS_PER_PARTITION = 200_000


def build_customer_profiles(
    scans: DataFrame,
    product: Product,
    months: Sequence[int],
    classes: WeightClasses,
    min_scans: int = 20,
) -> DataFrame:
    """Compute and materialize class shares for customers with at least ``min_scans`` scans."""
    product_scans = select_customer_scans(scans, months).filter(
        col("verf") == product.procedure
    )
    histogram = product_scans.groupBy("customer").agg(*classes.histogram("gewicht"))
    profiles = histogram.filter(classes.parcels() >= min_scans).withColumns(
        classes.shares()
    )
    return materialize(
        profiles.select(
            "customer", classes.parcels().alias("scans"), *classes.share_columns
        )
    )


def assign_segments(
    profiles: DataFrame, classes: WeightClasses, max_segments: int = 5
) -> DataFrame:
    """Add each customer's nearest cluster as ``segment``, numbered from lightest to heaviest."""
    centroids = _fit_centroids(profiles, classes.share_columns, max_segments)
    centroids.sort(
        key=lambda centroid: sum(i * share for i, share in enumerate(centroid))
    )
    distances = array(
        *(_euclidean_distance(classes, lit(centroid)) for centroid in centroids)
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("segment", nearest_index.cast("int"))


def compute_segment_means(assignments: DataFrame, classes: WeightClasses) -> DataFrame:
    """Return the number of ``customers`` and the mean class shares for each segment."""
    # Sum as decimals so the mean does not depend on row order.
    mean_exprs = [
        safe_divide(F.sum(col(name).cast("decimal(19,18)")), count("*")).alias(name)
        for name in classes.share_columns
    ]
    return assignments.groupBy("segment").agg(
        count("*").alias("customers"), *mean_exprs
    )


def with_centroid_distance(
    assignments: DataFrame, segment_means: DataFrame, classes: WeightClasses
) -> DataFrame:
    """Add each customer's Euclidean ``distance`` from the mean shares of its segment."""
    # Safe to broadcast: there is only one row per segment.
    centroids = broadcast(
        segment_means.select("segment", array(*classes.share_columns).alias("mean"))
    )
    distance = _euclidean_distance(classes, col("mean")).alias("distance")
    return assignments.join(centroids, "segment").select(*assignments.columns, distance)


def _fit_centroids(
    profiles: DataFrame, feature_columns: Sequence[str], k: int
) -> list[list[float]]:
    """Fit k-means with several seeds and return the centroids of the lowest-cost model."""
    num_customers = profiles.count()
    if not num_customers:
        return [[0.0] * len(feature_columns)]
    # Initial centroids are sampled by row position, so partitioning and order must be deterministic.
    num_partitions = max(_MIN_PARTITIONS, num_customers // _CUSTOMERS_PER_PARTITION)
    partitioned_df = profiles.repartition(
        num_partitions, "customer"
    ).sortWithinPartitions("customer")
    features_df = checkpoint_partitions(
        partitioned_df.select(
            array_to_vector(array(*feature_columns)).alias("features")
        )
    )
    fit_tasks = [
        partial(KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS).fit, features_df)
        for seed in _SEEDS
    ]
    models = run_concurrently(profiles.sparkSession, *fit_tasks)
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_customers, 9)
    )
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "The weight segments had not settled after %d steps", _MAX_ITERATIONS
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _euclidean_distance(classes: WeightClasses, centroid: Column) -> Column:
    diffs = [col(name) - centroid[i] for i, name in enumerate(classes.share_columns)]
    return sqrt(row_sum(diff * diff for diff in diffs))
