"""Iterative graph algorithms: root resolution and connected components.

For both operators, the number of iterations grows logarithmically, not linearly, with the length
of the longest path. Each iteration is materialized to shared storage, which truncates the lineage
and limits recomputation after an executor failure to that iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    struct,
    when,
)

from parcelmill.operators.joins import lookup_join
from parcelmill.sources.scratch import materialize, materialize_with


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent``, which is null or an existing node.

    ``top`` is the root and ``hops`` the distance to it. If the path enters a cycle, ``top`` is the
    minimum node on the cycle and ``hops`` is null.
    """
    parent_or_self = coalesce("parent", "node")
    paths = nodes.select(
        "node",
        parent_or_self.alias("top"),
        parent_or_self.alias("least"),
        col("parent").isNotNull().cast("long").alias("hops"),
        col("parent").isNull().alias("done"),
    )
    while True:
        paths, num_unresolved = materialize_with(paths, count_if(~col("done")))
        if not num_unresolved:
            return paths.select("node", "top", "hops")
        paths = _pointer_jump(paths)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``edge_list`` has two node columns. Large-star and small-star steps alternate until every
    component is a star centred on its minimum node. Neither step increases the number of edges
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    node_cols = edge_list.columns
    oriented = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(oriented.filter(col("high") != col("low")).distinct())
    # Once a small-star step changes no edges, the graph is a forest and only needs flattening.
    for steps in ([_large_star, _small_star], [_large_star]):
        changed = True
        while changed:
            for step in steps:
                next_edges = (
                    step(edges)
                    .groupBy("high", "low")
                    .agg(bool_or("moved").alias("moved"))
                )
                edges, changed = materialize_with(next_edges, count_if("moved"))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its ``top``."""
    next_paths = paths.select(
        col("node").alias("top"), struct("top", "least", "hops", "done").alias("next")
    )
    # A path can only revisit a node on a cycle, and by then has traversed the whole cycle. So if
    # both halves have the same minimum node, that node is the minimum of the cycle.
    has_cycle = ~col("next.done") & (col("least") == col("next.least"))
    extended = lookup_join(paths.filter(~col("done")), next_paths, ["top"]).select(
        "node",
        when(has_cycle, col("least")).otherwise(col("next.top")).alias("top"),
        least("least", "next.least").alias("least"),
        when(~has_cycle, col("hops") + col("next.hops")).alias("hops"),
        (has_cycle | col("next.done")).alias("done"),
    )
    return paths.filter("done").unionByName(extended)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    is_moved = col("low") != col("least")
    return lookup_join(edges, _min_neighbours(edges), ["high"]).select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        is_moved.alias("moved"),
    )
