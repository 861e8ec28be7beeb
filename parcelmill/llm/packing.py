"""Pack document pieces into training sequences and certify optimal packings.

Pieces are hash-partitioned into partitions of bounded size, and each partition is packed with
best-fit decreasing. Dual-feasible functions (Fekete and Schepers, "New classes of fast lower bounds
for bin packing problems", 2001) give a lower bound on the number of sequences a partition needs.
A partition that meets the bound is certified optimal and is final. The other partitions keep their
full sequences, and their remaining sequences are reshuffled and repacked in an exchange round.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from parcelmill.llm.tables import settle, settled

_PIECE_KEY = ["doc_id", "piece"]
_PLACEMENT_SCHEMA = (
    "doc_id long, piece int, length long, sequence_id long, offset long, "
    "full boolean, certified boolean"
)
_NUM_STEP_FUNCTIONS = 20


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_pieces: int = 50_000, exchanges: int = 3
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``certified`` to rows of (doc_id, piece, length).

    Offsets are contiguous from 0 and no sequence exceeds ``capacity``. ``certified`` is true if
    the partition in which the piece was last packed provably uses the minimum number of sequences.
    Each task packs about ``partition_pieces`` pieces. Repacking stops when a round saves no
    sequence, or after ``exchanges`` rounds; every piece is placed either way. ``pieces`` is read
    twice.

    Ties in length are broken by id. Rows with the same doc_id and piece share one placement, sized
    for the longest. A row with a null in any of the three input columns, or with a length outside
    1 to ``capacity``, gets nulls. Other columns are preserved, except that existing columns with
    one of the three output names are replaced.
    """
    sizes = (
        pieces.filter(col("length").between(1, capacity))
        .select(col("doc_id").cast("long"), col("piece").cast("int"), "length")
        .dropna()
        .groupBy(_PIECE_KEY)
        .agg(F.max("length").cast("long").alias("length"))
    )
    placements = _compute_placements(sizes, capacity, partition_pieces, exchanges)
    return pieces.drop("sequence_id", "offset", "certified").join(
        placements, _PIECE_KEY, "left"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with their doc ids."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    placed = packed.dropna(subset="sequence_id").dropDuplicates(
        ["sequence_id", "offset"]
    )
    return (
        placed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the fullest bin that fits it; return bins and offsets."""
    bins_by_free_space = [[] for _ in range(capacity + 1)]
    free_mask = 0  # Bit r is set while some bin has exactly r units of free space.
    n_bins, bins, offsets = 0, [], []
    for length in lengths.tolist():
        if fit_mask := free_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_mask |= 1 << (free_space - length)
        bins.append(bin_id)
        offsets.append(capacity - free_space)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack these lengths.

    A dual-feasible function transforms lengths so that any set that fits in a bin still fits. This
    evaluates the identity and step functions with up to 20 steps. Each is applied after rounding
    lengths below a threshold down to zero and lengths above ``capacity - threshold`` up to a full
    bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_rounded_up = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    functions = [sizes]
    for n_steps in range(1, _NUM_STEP_FUNCTIONS + 1):
        step, remainder = np.divmod(sizes * (n_steps + 1), capacity)
        functions.append(np.where(remainder == 0, sizes * n_steps, step * capacity))
    bound = 0
    for values in functions:
        cumsum = np.cumsum(counts * values)
        totals = (
            cumsum[capacity - thresholds]
            - cumsum[thresholds - 1]
            + n_rounded_up * values[-1]
        )
        bound = max(bound, -(-int(totals.max()) // int(values[-1])))
    return bound


@settled
def _compute_placements(
    sizes: DataFrame, capacity: int, partition_pieces: int, exchanges: int
) -> DataFrame:
    pending = settle(sizes)
    partition_keys = _PIECE_KEY
    n_pieces, n_sequences = pending.count(), None
    final_dfs, partition_offset = [], 0
    is_final = col("certified") | col("full")
    is_first_piece = col("offset") == 0
    for _ in range(1 + exchanges):
        n_partitions = max(1, -(-n_pieces // partition_pieces))
        partition_id = partition_offset + pmod(
            xxhash64(*partition_keys), lit(n_partitions)
        )
        placed = settle(
            pending.withColumn("partition", partition_id)
            .groupBy("partition")
            .applyInArrow(
                lambda table: _pack_partition(table, capacity), _PLACEMENT_SCHEMA
            )
        )
        final_dfs.append(placed.filter(is_final))
        pending = placed.filter(~is_final)
        partition_keys = ["sequence_id"]
        partition_offset += n_partitions
        n_sequences_before = n_sequences
        n_sequences_after, n_pieces, n_sequences = placed.agg(
            count_if(is_first_piece),
            count_if(~is_final),
            count_if(is_first_piece & ~is_final),
        ).first()
        if not n_pieces or n_sequences_after == n_sequences_before or n_partitions == 1:
            break
    return reduce(DataFrame.union, final_dfs, pending).drop("length", "full")


def _pack_partition(table: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition, keeping the previous round's sequences unless repacking needs fewer."""
    table = table.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    lengths = table["length"].to_numpy()
    bins, offsets = pack_best_fit(lengths, capacity)
    if "sequence_id" in table.column_names:
        _, previous_bins = np.unique(
            table["sequence_id"].to_numpy(), return_inverse=True
        )
        if previous_bins.max() <= bins.max():
            bins = previous_bins
            offsets = table["offset"].to_numpy()
    bin_loads = np.bincount(bins, lengths)
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "piece": table["piece"],
            "length": lengths,
            "sequence_id": (table["partition"][0].as_py() << 32) + bins,
            "offset": offsets,
            "full": bin_loads[bins] == capacity,
            "certified": np.full(
                len(bins), len(bin_loads) == bin_count_lower_bound(lengths, capacity)
            ),
        }
    )
