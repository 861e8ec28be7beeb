"""Test the top-k inner product search against brute-force scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from parcelmill.llm.nearest import (
    group_cells,
    quantize,
    route_to_groups,
    top_inner_products,
)
from tests.helpers import rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors, query_ids, k):
    expected = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, i, -s)
            for rank, (s, i) in enumerate(sorted(scores)[:k], start=1)
        ]
    return expected


def clustered(random):
    centroids = random.normal(size=(12, 8))
    centroids *= 200 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[random.integers(12, size=600)] + random.normal(size=(600, 8)) * 3


VECTOR_GENERATORS = {
    "clustered": clustered,
    "many ties and zeros": lambda random: random.integers(-1, 2, (600, 2)),
    "any length": lambda random: random.normal(size=(600, 3))
    * random.lognormal(3, 2, (600, 1)),
    "a third copies": lambda random: np.r_[
        np.full((200, 4), 9), random.normal(size=(400, 4)) * 9
    ],
    "beyond doubles": lambda random: 2**29 + random.integers(3, size=(600, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_top_k_matches_brute_force(frame, shape):
    vectors = dict(
        enumerate(
            VECTOR_GENERATORS[shape](np.random.default_rng(2)).astype(int).tolist()
        )
    )
    vectors_df = frame(VECTOR_SCHEMA, *vectors.items()).repartition(3)
    top_k_df = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5, 24, 10, 150
    )
    assert rows(top_k_df) == brute_force_knn(vectors, range(0, 600, 7), 5)


def test_clustered_vectors_are_routed_to_few_groups(frame):
    vectors_df = frame(
        VECTOR_SCHEMA,
        *enumerate(clustered(np.random.default_rng(2)).astype(int).tolist()),
    )
    grouped_df, routed_df = route_to_groups(vectors_df, vectors_df, k=5, pivots=48)
    replication_factor = routed_df.agg(avg(F.size("groups"))).first()[0]
    assert replication_factor < grouped_df.select("group").distinct().count() / 4


def test_uniform_vectors_are_replicated_per_group_not_per_cell(frame):
    uniform_vectors = np.random.default_rng(2).integers(-99, 99, (600, 64))
    vectors_df = frame(VECTOR_SCHEMA, *enumerate(uniform_vectors.tolist()))
    grouped_df, routed_df = route_to_groups(
        vectors_df, vectors_df, k=5, pivots=48, group_queries=200
    )
    assert all(
        size <= 200 for (size,) in rows(grouped_df.groupBy("group").count(), "count")
    )
    assert routed_df.agg(F.max(F.size("groups"))).first()[0] <= 5


def test_groups_nearby_cells_and_isolates_oversized_cell():
    centroids = np.array([[0.0], [9.0], [0.1], [9.1], [5.0], [7.0]])
    assert group_cells(centroids, np.array([6, 5, 4, 5, 30, 0]), 10).tolist() == [
        1,
        2,
        1,
        2,
        0,
        0,
    ]


def test_handles_edge_case_rows(frame):
    valid_rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_embeddings = [None, [None], [float("nan")], [float("-inf")], [1e30], [1e9]]
    embeddings_df = frame(
        "vec_id long, embedding array<float>, score string",
        *[*valid_rows, *enumerate(invalid_embeddings, start=5), (None, [1.0])],
    )
    vectors_df = embeddings_df.withColumn("vector", quantize(col("embedding")))
    vectors = {1: [256, -1], 2: [128], 3: [], 4: [256] * 3}
    assert rows(top_inner_products(vectors_df, vectors_df, 5)) == brute_force_knn(
        vectors, vectors, 5
    )
    single_candidate_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id = 2"), 1
    )
    assert rows(single_candidate_df, "query_id", "score") == [
        (1, 32768),
        (3, 0),
        (4, 32768),
    ]
    assert rows(top_inner_products(vectors_df.limit(0), vectors_df, 5)) == []
    assert rows(top_inner_products(vectors_df, vectors_df.limit(0), 5)) == []
