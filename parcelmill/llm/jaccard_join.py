"""Exact Jaccard similarity self-join on word shingles, with separate small and large set handling.

With shingles sorted by ascending frequency, two similar sets have their first common shingle
within a short prefix of each, and their first two within that prefix plus one element. Small sets
enumerate all 2-subsets of the extended prefix, which are highly selective join keys. Large sets
have too many subsets, so they use an inverted index of single shingles instead. The size boundary
between the two strategies is chosen to minimize the estimated cost (based on Deng, Tao and Li,
"Overlap Set Similarity Joins with Theoretical Guarantees", 2018).

Two lossless steps run first: identical sets are deduplicated, and sets with too many unique
shingles to match any other set are pruned.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from parcelmill.llm.neighbourhoods import find_component_roots, find_links_in_groups
from parcelmill.llm.shingles import build_shingle_sets
from parcelmill.llm.tables import (
    filter_by_id,
    select_id_and_text,
    deduplicate_by_id,
    settle,
    settled,
)
from parcelmill.operators.graphs import connected_components
from parcelmill.operators.joins import lookup_join

# Each subset is a shuffled row, which costs about as much as reading this many posting list
# entries within a task.
_SUBSET_COST_FACTOR = 200
_SIZE_BUCKETS_PER_DOUBLING = 4
_EDGES_PER_TASK = 1_000_000


@settled
def jaccard_components(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
    block_sets: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if their shingle sets (see :func:`build_shingle_sets`) have a Jaccard
    similarity of at least ``percent`` per cent. ``component_id`` is the smallest id in the
    document's connected component. Sets with at least ``boundary`` shingles are treated as large;
    by default the boundary is chosen by estimated cost. Neither ``boundary`` nor ``block_sets``,
    which limits task size, affects the result. If ``count_links`` is false, ``n_links`` is omitted,
    which makes large clusters of near-duplicates cheaper to process.

    Texts are not truncated. A text that is null or has no words has no shingles and no links. Rows
    with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError(
            f"The similarity must be above 0 and at most 100 per cent, not {percent}"
        )
    texts = select_id_and_text(deduplicate_by_id(docs))
    duplicate_groups = _group_identical_sets(texts, words)
    sets = _rank_shared_shingles(
        texts,
        _prune_candidates(texts, duplicate_groups, words, percent),
        words,
        percent,
    )
    if boundary is None:
        boundary = choose_size_boundary(sets)
    memberships = _assign_candidate_groups(sets, percent, boundary)
    links = settle(
        find_links_in_groups(sets, memberships, percent, block_sets, count_links)
    )
    components = (
        links.groupBy(col("doc_id").alias("node"))
        .agg(F.sum("n_links").alias("n_links"))
        .join(connected_components(_contract_edges(links)), "node", "left")
        .withColumnRenamed("node", "original")
    )
    n_duplicates = when(col("size") > 0, col("copies") - 1).otherwise(0)
    fallback_id = when(col("size") > 0, col("original")).otherwise(col("doc_id"))
    result = lookup_join(duplicate_groups, components, ["original"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", fallback_id).alias("component_id"),
        (n_duplicates + zeroifnull("n_links")).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the full row with the smallest id in each component from :func:`jaccard_components`."""
    docs = deduplicate_by_id(docs)
    components = jaccard_components(docs, words, percent, count_links=False)
    return filter_by_id(docs, components.filter("component_id < doc_id"), keep=False)


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the cheapest set size at which to switch from subsets to posting list scans.

    ``sets`` has each set's ``size``, its ``prefix`` length and the number of ``list_entries`` a
    scan would read. Costs are aggregated by size bucket, of which there are about a hundred.
    """
    size_bucket = floor(log2("size") * _SIZE_BUCKETS_PER_DOUBLING)
    n_subsets = col("prefix") * (col("prefix") + 1) / 2
    costs = sets.groupBy(size_bucket.alias("size_class")).agg(
        F.max("size").alias("largest"),
        F.sum(col("list_entries") - _SUBSET_COST_FACTOR * n_subsets).alias("saving"),
    )
    rows = sorted(costs.collect())
    n_small_buckets = int(np.argmax(np.cumsum([0, *(row.saving for row in rows)])))
    return rows[n_small_buckets - 1].largest + 1 if n_small_buckets else 0


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a set must share with another set to match it."""
    return expr(f"(size * {percent:d} + 99) div 100")


@settled
def _group_identical_sets(texts: DataFrame, words: int) -> DataFrame:
    """Return each document's set ``size`` and its group of identical shingle sets.

    ``original`` is the smallest id in the group and ``copies`` is the number of documents in it.
    """
    digests = settle(build_shingle_sets(texts, words, listed_share=0).drop("shingles"))
    duplicate_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    return lookup_join(digests, duplicate_groups, ["digest"]).drop("digest")


def _prune_candidates(
    texts: DataFrame, duplicate_groups: DataFrame, words: int, percent: int
) -> DataFrame:
    """Return the distinct sets, excluding those that provably share too few shingles to match.

    Pruning needs only a lower bound on the number of shingles unique to a set. Counting them in a
    hash range somewhat wider than the fraction allowed to differ is enough for most sets; the
    rest simply proceed to the join.
    """
    distinct_texts = filter_by_id(
        texts, duplicate_groups.filter("original < doc_id"), keep=False
    )
    sampled_sets = build_shingle_sets(
        distinct_texts, words, min(1.5 * (100 - percent) / 100, 1)
    )
    unique_counts = (
        sampled_sets.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    sets = duplicate_groups.filter("original = doc_id AND size > 0").join(
        unique_counts, "doc_id", "left"
    )
    can_match = col("size") - zeroifnull("private") >= _min_overlap(percent)
    return settle(sets.filter(can_match).select("doc_id", "size", "copies"))


@settled
def _rank_shared_shingles(
    texts: DataFrame, chosen: DataFrame, words: int, percent: int
) -> DataFrame:
    """Return the ``shingles`` each set in ``chosen`` shares with another, by ascending frequency.

    Shingles unique to a set would sort first and match nothing, so they only shorten its prefix.
    """
    sets = settle(
        build_shingle_sets(filter_by_id(texts, chosen, keep=True), words).drop("digest")
    )
    postings = sets.select("doc_id", explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    ranked = (
        lookup_join(postings, settle(shared_shingles), ["shingle"])
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("ranked"))
        .join(chosen, "doc_id")
        .withColumn("prefix", size("ranked") - _min_overlap(percent) + 1)
        .filter("prefix > 0")
    )
    posting_lengths = F.slice("ranked.holders", 1, col("prefix"))
    return ranked.withColumns(
        {
            "shingles": col("ranked.shingle"),
            "list_entries": aggregate(
                posting_lengths, lit(0.0), lambda acc, x: acc + x
            ),
        }
    ).drop("ranked")


def _assign_candidate_groups(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Return each set's ``leaders``: the smallest document id for each join key it shares.

    A join key is a 2-subset or a single shingle, and all sets with the same key are candidate
    matches. Keys with the same leader are verified as one group, so a set is shuffled once per
    leader rather than once per key.
    """
    is_small = col("size") < boundary
    # A set that needs only one common shingle can match without sharing any 2-subset.
    probes_index = ~is_small | (_min_overlap(percent) < 2)
    is_indexed = probes_index | (100 * col("size") >= percent * boundary)
    extended_prefix = col("head")
    subset_hashes = transform(
        extended_prefix,
        lambda a, i: transform(
            F.slice(extended_prefix, 1, i), lambda b: xxhash64(a, b)
        ),
    )
    join_keys = concat(
        when(is_small, flatten(subset_hashes)).otherwise(array()),
        when(is_indexed, F.slice(extended_prefix, 1, col("prefix"))).otherwise(array()),
    )
    postings = sets.withColumn(
        "head", F.slice("shingles", 1, col("prefix") + 1)
    ).select(
        "doc_id",
        probes_index.alias("scans"),
        when(is_small, size(extended_prefix) * (size(extended_prefix) - 1) / 2)
        .otherwise(0)
        .alias("subsets"),
        posexplode(join_keys).alias("place", "key"),
    )
    # A single-shingle posting list is needed only if some set probes it.
    is_needed = bool_or(col("scans") | (col("place") < col("subsets"))) & (
        count("*") > 1
    )
    leaders = postings.groupBy("key").agg(
        F.min("doc_id").alias("leader"), is_needed.alias("wanted")
    )
    with_leaders = lookup_join(
        postings, settle(leaders.filter("wanted").drop("wanted")), ["key"]
    )
    return with_leaders.groupBy("doc_id").agg(collect_set("leader").alias("leaders"))


def _contract_edges(links: DataFrame) -> DataFrame:
    """Contract edges within each task, preserving connected components and making most stars."""

    def build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [ids.to_numpy() for ids in pa.Table.from_batches(batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = find_component_roots(*node_indices.reshape(2, -1), len(nodes))
        return pa.record_batch({"doc_id": nodes, "root": nodes[roots]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_PER_TASK:
                yield build_star_edges(buffer)
                buffer = []
        if buffer:
            yield build_star_edges(buffer)

    n_partitions = max(math.ceil(links.count() / _EDGES_PER_TASK), 1)
    edges = links.select("doc_id", "root").coalesce(n_partitions)
    return edges.mapInArrow(contract_partition, "doc_id long, root long")
