"""Per-document sets of word shingles, represented as 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelmill.llm.words import (
    RollingHasher,
    Words,
    counts_to_bounds,
    iter_id_text_chunks,
    mix64,
    concat_ranges,
    prefix_sums,
)

_SHINGLE_SET_SCHEMA = "doc_id long, size long, digest binary, shingles array<long>"


def build_shingle_sets(
    texts: DataFrame, shingle_size: int, listed_share: float = 1.0
) -> DataFrame:
    """Return the ``size``, 128-bit ``digest`` and ``shingles`` of each (doc_id, text) shingle set.

    A shingle is ``shingle_size`` consecutive words with ASCII letters lowercased. A shorter text
    forms a single shingle, and a text without words has none. ``shingles`` contains only the hashes
    in the lowest ``listed_share`` fraction of the hash space, but ``size`` and ``digest`` always
    cover the full set.
    """
    hash_threshold = np.uint64(listed_share * (1 << 32))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, chunk in iter_id_text_chunks(batches):
            hashes, bounds = _distinct_shingles(
                Words(pc.ascii_lower(chunk)), shingle_size
            )
            checksums = [
                np.diff(prefix_sums(values)[bounds])
                for values in (hashes, mix64(hashes))
            ]
            is_sampled = hashes >> np.uint64(32) < hash_threshold
            offsets = prefix_sums(is_sampled)[bounds].astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "size": np.diff(bounds),
                    "digest": [pair.tobytes() for pair in np.column_stack(checksums)],
                    "shingles": pa.ListArray.from_arrays(
                        offsets, hashes[is_sampled].view(np.int64)
                    ),
                }
            )

    return texts.mapInArrow(shingle_batches, _SHINGLE_SET_SCHEMA)


def _distinct_shingles(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, shingle_size)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    hashes = RollingHasher(words.hashes())(starts, starts + np.repeat(widths, counts))
    bounds = counts_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[bounds[:-1][counts > 0]] = True
    return hashes[is_first], prefix_sums(is_first)[bounds]
