"""Find exact Jaccard links within groups of candidate sets without materializing the pairs.

Each group is split into blocks of bounded size, and each task compares two blocks using their
posting lists. It outputs two values per set: its link count and the smallest id connected to it.

A large cluster of near-duplicates would still fill many blocks that all need pairwise comparison.
Its members are therefore first compared with one central set. Those similar enough to it form a
core, whose links are implied without further comparison, so the work on a core is linear.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from parcelmill.llm.tables import settle
from parcelmill.operators.joins import lookup_join

_LINK_SCHEMA = "doc_id long, root long, n_links long"
_SHINGLES_PER_BLOCK = 500_000
_MAX_MATRIX_CELLS = 1 << 22


def find_links_in_groups(
    sets: DataFrame,
    memberships: DataFrame,
    percent: int,
    block_sets: int,
    count_links: bool,
) -> DataFrame:
    """Return (doc_id, root, n_links) rows for the linked sets in (doc_id, size, copies, shingles).

    ``memberships`` lists the ``leaders`` that identify each set's groups. Two sets are compared
    only in their shared group with the smallest leader. If ``count_links`` is true, a set's
    ``n_links`` values therefore sum to the total ``copies`` of its matches. Otherwise ``n_links``
    is meaningless and cores are larger.
    """
    sets_with_groups = sets.select("doc_id", "size", "copies", "shingles").join(
        memberships, "doc_id"
    )
    # Jaccard distance is a metric, so by the triangle inequality all sets within half the allowed
    # distance of one set are linked to each other.
    core_threshold = (100 + percent) / 2 if count_links else percent
    members = settle(
        _assign_cores(settle(sets_with_groups), core_threshold, block_sets)
    )
    block_links = (
        _pairs_of_blocks(members, block_sets)
        .groupBy("leader", "low", "high")
        .applyInArrow(lambda table: _link_blocks(table, percent), _LINK_SCHEMA)
    )
    core_stats = members.groupBy("core").agg(
        F.sum("copies").alias("total"), count("*").alias("n")
    )
    core_members = lookup_join(members, core_stats.filter("n > 1"), ["core"])
    return block_links.union(
        core_members.select("doc_id", "core", col("total") - col("copies"))
    )


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(n_nodes)``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _assign_cores(members: DataFrame, percent: float, block_sets: int) -> DataFrame:
    """Add ``core``: the central set's id if at least ``percent`` similar, else the member's own."""
    with_primary_group = members.withColumn("home", array_min("leaders"))
    centrality = struct(size("shingles") - col("size"), "copies", "doc_id")
    centre = max_by(struct("doc_id", "size", "shingles"), centrality)
    large_groups = (
        with_primary_group.groupBy("home")
        .agg(
            centre.alias("centre"),
            _num_blocks(count("*"), F.sum("size"), block_sets).alias("n"),
        )
        .filter("n > 1")
    )
    overlap = size(array_intersect("shingles", "centre.shingles")).cast("long")
    is_similar = 100 * overlap >= percent * (col("size") + col("centre.size") - overlap)
    core_id = when(col("centre").isNotNull() & is_similar, col("centre.doc_id"))
    with_centre = lookup_join(with_primary_group, large_groups, ["home"], "left")
    return with_centre.select(
        *members.columns, coalesce(core_id, "doc_id").alias("core")
    )


def _pairs_of_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each member once per block in its groups that its ``block`` is compared with.

    The last blocks of a group are reserved for its largest core and not compared with each other.
    """
    exploded = members.withColumn("leader", explode("leaders"))
    largest_core = F.max(struct("sets", "shingles", "core"))
    remaining_totals = [
        F.sum(name) - largest_core[name] for name in ("sets", "shingles")
    ]
    large_groups = settle(
        exploded.groupBy("leader", "core")
        .agg(count("*").alias("sets"), F.sum("size").alias("shingles"))
        .groupBy("leader")
        .agg(
            _num_blocks(F.sum("sets"), F.sum("shingles"), block_sets).alias("n"),
            largest_core["core"].alias("largest"),
            _num_blocks(
                largest_core["sets"], largest_core["shingles"], block_sets
            ).alias("inner"),
            _num_blocks(*remaining_totals, block_sets).alias("outer"),
        )
        .filter("n > 1")
    )
    n_core_blocks = col("inner")
    n_other_blocks = col("outer")
    id_hash = xxhash64("doc_id")
    in_largest_core = col("core") == col("largest")
    block = when(
        in_largest_core, n_other_blocks + pmod(id_hash, n_core_blocks)
    ).otherwise(pmod(id_hash, n_other_blocks))
    n_replicas = when(in_largest_core, n_other_blocks).otherwise(
        n_other_blocks + n_core_blocks
    )
    return (
        lookup_join(exploded, large_groups, ["leader"], "left")
        .fillna({"inner": 0, "outer": 1})
        .withColumn("block", block)
        .withColumn(
            "other", explode(when(n_replicas > 0, sequence(lit(0), n_replicas - 1)))
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*exploded.columns, "block", "low", "high")
    )


def _num_blocks(n_sets: Column, shingles: Column, block_sets: int) -> Column:
    return least(
        ceil(greatest(n_sets / block_sets, shingles / _SHINGLES_PER_BLOCK)), n_sets
    )


def _link_blocks(table: pa.Table, percent: int) -> pa.Table:
    table = table.sort_by("doc_id")
    ids, sizes, copies, block = (
        table[c].to_numpy() for c in ("doc_id", "size", "copies", "block")
    )
    leader, low, high = (table[name][0].as_py() for name in ("leader", "low", "high"))
    left_mask = block == low
    right_mask = block == high

    overlaps = _count_overlaps(
        *_flatten_postings(table["shingles"]), left_mask, right_mask
    )
    is_linked = 100 * overlaps >= percent * (
        sizes[left_mask, None] + sizes[right_mask] - overlaps
    )
    cores = table["core"].to_numpy()
    is_linked &= cores[left_mask, None] != cores[right_mask]
    leaders, row_indices = _flatten_postings(table["leaders"])
    if (is_smaller_leader := leaders < leader).any():
        is_linked &= (
            _count_overlaps(
                leaders[is_smaller_leader],
                row_indices[is_smaller_leader],
                left_mask,
                right_mask,
            )
            == 0
        )
    i, j = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    i = np.flatnonzero(left_mask)[i]
    j = np.flatnonzero(right_mask)[j]

    link_counts = np.bincount(i, copies[j], len(ids)) + np.bincount(
        j, copies[i], len(ids)
    )
    roots = ids[find_component_roots(i, j, len(ids))]
    has_links = link_counts > 0
    return pa.table(
        {
            "doc_id": ids[has_links],
            "root": roots[has_links],
            "n_links": link_counts[has_links].astype(int),
        }
    )


def _flatten_postings(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into its elements and the row index of each."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def _count_overlaps(
    elements: np.ndarray,
    holders: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    ``holders`` gives the row index of each element. Posting lists are processed in batches, each
    as one product of incidence matrices. Lists containing a single set are skipped, so a set's
    overlap with itself is meaningless.
    """
    order = np.argsort(elements)
    same_as_previous = np.concatenate([[False], np.diff(elements[order]) == 0, [False]])
    is_shared = same_as_previous[:-1] | same_as_previous[1:]
    holders = holders[order][is_shared]
    list_ids = np.cumsum(~same_as_previous[:-1][is_shared]) - 1
    counts = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    n_lists = list_ids.max(initial=-1) + 1
    batch_size = max(_MAX_MATRIX_CELLS // len(left_mask), 1)
    for start in range(0, n_lists, batch_size):
        batch = slice(*np.searchsorted(list_ids, [start, start + batch_size]))
        incidence = np.zeros(
            (len(left_mask), min(batch_size, n_lists - start)), np.float32
        )
        incidence[holders[batch], list_ids[batch] - start] = 1
        counts += (incidence[left_mask] @ incidence[right_mask].T).astype(np.int64)
    return counts
