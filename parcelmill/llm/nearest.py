"""Exact top-k inner product search, implemented as a Voronoi k-nearest-neighbour join.

An extra coordinate projects all vectors onto a sphere, where a higher score means a shorter
distance. Queries and data are partitioned into cells by nearest pivot. Per-cell summaries give an
upper bound on the distance from each cell's queries to their results. Neighbouring cells are
grouped, each vector is replicated only to groups with a cell whose bound it may satisfy, and each
group is searched in tasks of bounded size (based on Lu, Shen, Chen and Ooi, "Efficient Processing
of k Nearest Neighbor Joins using MapReduce", 2012).

The bounds only prune vectors that cannot be in the result. Their effectiveness depends on the data:
they prune most vectors in clustered data and none in uniform, high-dimensional data.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from parcelmill.llm.tables import deduplicate_by_id, settle, settled
from parcelmill.llm.words import counts_to_bounds

_QUERIES_PER_PIVOT = 128
_FEWEST_PIVOTS, _MOST_PIVOTS = 8, 2048
_MAX_MATRIX_CELLS = 1 << 21
# Distances are at most 2, and their rounding errors stay far below this tolerance.
_TOLERANCE = 1e-6


class _SphereProjection(NamedTuple):
    """Projects vectors so that distance from a query decreases as the inner product increases."""

    dimensions: int
    largest_norm: float

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        scaled = _to_matrix(vectors, self.dimensions) / self.largest_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.dimensions + 1).astype(float)
        points[:, -1] = 0
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is null, non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(embedding, quantize_component)


@settled
def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int | None = None,
    task_queries: int = 2048,
    task_vectors: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. The score is the inner product and
    ranks start at 1. Ties are broken by the smaller id, and a query never matches the row with its
    own id. A query gets fewer than ``k`` results only if there are not enough rows. The remaining
    parameters do not affect the result.

    A vector is excluded if it is null, contains a null or has a squared norm of at least 2^62.
    Shorter vectors are zero-padded. Rows with a null id are dropped, and duplicate ids are resolved
    by keeping the greatest vector. Other columns are ignored.
    """
    queries = settle(_filter_valid_vectors(queries))
    data = settle(_limit_duplicate_vectors(_filter_valid_vectors(data), k + 1))
    if queries.isEmpty() or data.isEmpty():
        schema = "query_id long, rank int, vec_id long, score long"
        return data.sparkSession.createDataFrame([], schema)
    grouped_queries, routed_data = route_to_groups(
        queries, data, k, pivots, task_queries
    )
    candidates = _search_groups(
        grouped_queries, routed_data, k, task_queries, task_vectors
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def route_to_groups(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int | None = None,
    group_queries: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with their ``group``, and the data with the ``groups`` needing each row.

    A group is either a single cell or several cells with at most ``group_queries`` queries in total.
    """
    if pivots is None:
        pivots = min(
            max(queries.count() // _QUERIES_PER_PIVOT, _FEWEST_PIVOTS), _MOST_PIVOTS
        )
    dimensions, max_squared_norm = data.agg(
        F.max(size("vector")), F.max(_squared_norm())
    ).first()
    projection = _SphereProjection(dimensions, math.sqrt(max_squared_norm) or 1.0)
    pivot_sample = data.orderBy(xxhash64("vec_id")).limit(pivots).toArrow()
    centres = np.unique(projection.data_points(pivot_sample["vector"]), axis=0)

    def assign_cells(batch: pa.RecordBatch) -> dict:
        distances = _pairwise_distances(
            projection.data_points(batch["vector"]), centres
        )
        return {"cell": distances.argmin(axis=1), "distance": distances.min(axis=1)}

    # Keep k + 1 vectors per cell, since one of them may be the query's own row.
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    data_with_cells = _add_columns_batched(
        data, assign_cells, "cell long, distance double", len(centres)
    )
    summaries = (
        data_with_cells.select("vector", rank.alias("rank"))
        .filter(col("rank") <= k + 1)
        .toArrow()
    )
    summary_points = projection.data_points(summaries["vector"])

    def compute_bounds(batch: pa.RecordBatch) -> dict:
        points = projection.query_points(batch["vector"])
        distances = _pairwise_distances(points, centres)
        radius = np.full(len(points), np.inf)
        if len(summary_points) > k:
            radius = (
                np.partition(_pairwise_distances(points, summary_points), k, axis=1)[
                    :, k
                ]
                + _TOLERANCE
            )
        return {
            "cell": distances.argmin(axis=1),
            "radius": radius,
            "reach": distances.min(1) + radius,
        }

    queries_with_bounds = settle(
        _add_columns_batched(
            queries,
            compute_bounds,
            "cell long, radius double, reach double",
            len(summary_points),
        )
    )
    radius, pivot_bound = np.full((2, len(centres)), -1.0)
    query_counts = np.zeros(len(centres), np.int64)
    cell_stats = queries_with_bounds.groupBy("cell").agg(
        F.max("radius"), F.max("reach"), count("*")
    )
    for cell, max_radius, max_pivot_bound, n_queries in cell_stats.collect():
        radius[cell], pivot_bound[cell], query_counts[cell] = (
            min(max_radius, 2.0),
            max_pivot_bound,
            n_queries,
        )
    cell_to_group = group_cells(centres, query_counts, group_queries)
    cell_order = np.argsort(cell_to_group, kind="stable")
    group_starts = counts_to_bounds(np.bincount(cell_to_group))[:-1]
    margin = 2 * radius * _pairwise_distances(centres, centres) + _TOLERANCE

    def find_target_groups(batch: pa.RecordBatch) -> dict:
        distances = _pairwise_distances(
            projection.data_points(batch["vector"]), centres
        )
        # Hyperplane pruning: a query in another cell is at least as far away as the hyperplane
        # bisecting the two pivots.
        hyperplane_gap = distances**2 - distances.min(axis=1, keepdims=True) ** 2
        is_needed = (distances <= pivot_bound) & (
            hyperplane_gap <= margin[distances.argmin(axis=1)]
        )
        is_needed = np.logical_or.reduceat(
            is_needed[:, cell_order], group_starts, axis=1
        )
        offsets = counts_to_bounds(is_needed.sum(axis=1)).astype(np.int32)
        return {"groups": pa.ListArray.from_arrays(offsets, np.nonzero(is_needed)[1])}

    routed_data = _add_columns_batched(
        data, find_target_groups, "groups array<long>", len(centres)
    )
    group = lit(cell_to_group)[col("cell").cast("int")]
    return queries_with_bounds.select("vec_id", "vector", group.alias("group")), settle(
        routed_data
    )


def group_cells(centres: np.ndarray, sizes: np.ndarray, max_size: int) -> np.ndarray:
    """Return the zero-based group of each cell. Empty cells need no data and go in group 0.

    The largest unassigned cell is greedily merged with its nearest cells while their ``sizes`` sum
    to at most ``max_size``. Nearby cells need mostly the same vectors, so this reduces replication.
    """
    cell_to_group = np.zeros(len(centres), np.int64)
    distances = _pairwise_distances(centres, centres)
    unassigned, group = np.flatnonzero(sizes), 0
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(
                distances[unassigned[sizes[unassigned].argmax()], unassigned],
                kind="stable",
            )
        ]
        n_cells = max(
            np.searchsorted(np.cumsum(sizes[unassigned]), max_size, "right"), 1
        )
        cell_to_group[unassigned[:n_cells]] = group
        unassigned = unassigned[n_cells:]
        group = group + 1
    return cell_to_group


def _search_groups(
    grouped_queries: DataFrame,
    routed_data: DataFrame,
    k: int,
    task_queries: int,
    task_vectors: int,
) -> DataFrame:
    """Find each query's top vectors per slice of its group's data, bucketing both sides by id."""
    replicated_data = routed_data.withColumn("group", explode("groups"))

    def count_buckets(df: DataFrame, max_rows: int, output_col: str) -> DataFrame:
        return df.groupBy("group").agg(ceil(count("*") / max_rows).alias(output_col))

    block_counts = count_buckets(grouped_queries, task_queries, "block")
    slice_counts = count_buckets(replicated_data, task_vectors, "slice")
    # Safe to broadcast: this table has at most one row per pivot.
    bucket_counts = broadcast(settle(block_counts.join(slice_counts, "group")))

    def assign_to_tasks(
        df: DataFrame, bucket_col: str, replicate_col: str, is_query: bool
    ) -> DataFrame:
        return df.join(bucket_counts, "group").select(
            "group",
            pmod(xxhash64("vec_id"), bucket_col).alias(bucket_col),
            explode(sequence(lit(0), col(replicate_col) - 1)).alias(replicate_col),
            lit(is_query).alias("asks"),
            "vec_id",
            "vector",
        )

    return (
        assign_to_tasks(grouped_queries, "block", "slice", True)
        .unionByName(assign_to_tasks(replicated_data, "slice", "block", False))
        .groupBy("group", "block", "slice")
        .applyInArrow(
            lambda table: _top_k_in_task(table, k),
            "query_id long, vec_id long, score long",
        )
    )


def _top_k_in_task(table: pa.Table, k: int) -> pa.Table:
    table = table.sort_by("vec_id")
    is_query = table["asks"].to_numpy()
    ids = table["vec_id"].to_numpy()
    vectors = _to_matrix(
        table["vector"], pc.max(pc.list_value_length(table["vector"])).as_py()
    )
    # Doubles multiply much faster, and are exact as long as no sum can exceed 2^53.
    if int(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] < 2**53:
        vectors = vectors.astype(float)
    queries = vectors[is_query]
    query_ids = ids[is_query]
    data = vectors[~is_query]
    data_ids = ids[~is_query]
    n_candidates = min(k + 1, len(data))
    matches = [np.empty((3, 0), np.int64)]
    batch_size = max(_MAX_MATRIX_CELLS // max(len(data), 1), 1)
    for start in range(0, len(queries) if n_candidates else 0, batch_size):
        scores = queries[start : start + batch_size] @ data.T
        cutoff = np.partition(scores, -n_candidates, axis=1)[:, [-n_candidates]]
        above_cutoff = scores > cutoff
        at_cutoff = scores == cutoff
        remaining_slots = n_candidates - above_cutoff.sum(axis=1, keepdims=True)
        i, j = np.nonzero(
            above_cutoff
            | (
                at_cutoff
                & (at_cutoff.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
            )
        )
        matches.append(
            np.stack([query_ids[start + i], data_ids[j], scores[i, j].astype(np.int64)])
        )
    query_id, vec_id, score = np.concatenate(matches, axis=1)
    result = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return result.filter(query_id != vec_id)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return deduplicate_by_id(vectors, "vec_id", "vector").filter(
        _squared_norm() < 2.0**62
    )


def _limit_duplicate_vectors(data: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector; the rest always lose the tie-break.

    Spark also applies this limit before the shuffle, so no task receives all copies of a vector.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        data.withColumn("copy", row_number)
        .filter(col("copy") <= max_copies)
        .drop("copy")
    )


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _add_columns_batched(
    df: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], dict],
    new_schema: str,
    matrix_width: int,
) -> DataFrame:
    """Add columns to (vec_id, vector), in batches that keep ``matrix_width``-wide matrices small."""
    batch_size = max(_MAX_MATRIX_CELLS // matrix_width, 1)

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                chunk = batch.slice(start, batch_size)
                yield pa.record_batch(
                    dict(zip(chunk.column_names, chunk.columns))
                    | compute_columns(chunk)
                )

    schema = f"vec_id long, vector array<long>, {new_schema}"
    return df.select("vec_id", "vector").mapInArrow(add_columns, schema)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``dimensions``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (other_points**2).sum(axis=1)
        - 2 * points @ other_points.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
