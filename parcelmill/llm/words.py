"""Words and hashes of many texts at once, as flat arrays for use inside tasks."""

from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 1 << 21
_MAX_CACHED_WORDS = 400_000
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts of about two megabytes, which bound a task's working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES, prepend=-1))
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(texts)])
    )


def iter_id_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The ids and texts of two-column batches, in :func:`portions`."""
    for batch in batches:
        ids, texts = batch.columns
        for rows in iter_chunks(texts):
            yield ids[rows].to_numpy(), texts[rows]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and the bounds of each value among them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of bytes between neighbouring bounds, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """The number of the group that each element lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` with ``count`` numbers for each start, all in a row."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of numbers from 0 to 2^31, in order."""
    pairs = np.sort(major.astype(np.int64) << 32 | minor)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, ... values. Unsigned sums wrap around."""
    totals = np.zeros(
        len(values) + 1, np.int64 if values.dtype == bool else values.dtype
    )
    np.cumsum(values, out=totals[1:])
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, with the constants of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: Collection[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class RollingHasher:
    """Hashes any runs of a sequence of 64-bit values, in constant time for each run."""

    def __init__(self, values: np.ndarray):
        self._sums = prefix_sums(
            values * np.full(len(values), _HASH_BASE, np.uint64).cumprod()
        )
        self._shifts = np.full(len(values), _HASH_BASE_INVERSE, np.uint64).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


class Words:
    """The words of some texts: what stands between ASCII white space. Null texts have none.

    Text ``i`` has the words ``bounds[i]`` up to ``bounds[i + 1]``. Word ``j`` is
    ``vocabulary[codes[j]]`` and covers ``data[starts[j]:ends[j]]``, where text ``i`` begins at
    ``text_starts[i]``.
    """

    def __init__(self, texts: pa.Array):
        ended = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.text_starts = flatten_bytes(ended)
        blank = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        words_and_gaps = split_bytes(self.data, np.append(edges, len(self.data)))
        encoded = words_and_gaps.take(np.arange(0, len(edges), 2)).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_words(self.vocabulary)[self.codes]

    def sentence_bounds(self) -> np.ndarray:
        """Bounds among the words. A sentence ends with its line or with ``.``, ``!`` or ``?``."""
        closed = np.isin(self.data[self.ends - 1], list(b"\"')]"))
        stops = np.isin(self.data[self.ends - 1 - closed], list(b".!?"))
        begins = np.concatenate([[True], stops])
        begins[np.searchsorted(self.starts, np.flatnonzero(self.data == 10))] = True
        return np.flatnonzero(begins)


class WordCache:
    """Remembers what one function gave for a bounded number of words."""

    def __init__(self):
        self._known = {}

    def apply(
        self, function: Callable[[list[bytes]], Iterable], words: list[bytes]
    ) -> list:
        """The function's value for each word; it is called with the new ones only."""
        known = self._known
        if len(known) > _MAX_CACHED_WORDS:
            known.clear()
        if new := [word for word in words if word not in known]:
            known.update(zip(new, function(new)))
        return [known[word] for word in words]
