"""A subsequence kernel between words, and its Nyström approximation.

Two words are similar if they share three-character subsequences. A subsequence may skip characters
at a reduced weight (Lodhi et al., "Text Classification using String Kernels", 2002), so the kernel
is robust to inserted letters. Gaps are bounded, which makes the cost linear in word length.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, product

import numpy as np

from parcelmill.llm.words import (
    counts_to_bounds,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
)

GAP_WEIGHT = 0.7

_MAX_GAP = 2
_BATCH_CHARS = 1 << 12
_SIEVE_SIZE = 1 << 17
# Sort keys pack a word's index within its batch into the bits above the subsequence hash.
_HASH_BITS = 44


class Landmarks:
    """The reference words against which the kernel is evaluated."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_ids, features, weights = _extract_subsequences(self.words)
        order = np.argsort(features, kind="stable")
        self._features, counts = np.unique(features, return_counts=True)
        self._bounds = counts_to_bounds(counts)
        self._holders = word_ids[order]
        self._weights = weights[order]
        self._maybe_known = np.zeros(_SIEVE_SIZE, bool)
        self._maybe_known[self._features & (_SIEVE_SIZE - 1)] = True

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of rows.

        The kernel is the cubed cosine similarity of the subsequence vectors: 1 for identical words
        and near 0 for words that share only a syllable.
        """
        cumulative_chars = np.cumsum(
            np.fromiter(map(len, words), np.int64, len(words)) + 2
        )
        batch_starts = np.flatnonzero(
            np.diff(cumulative_chars // _BATCH_CHARS, prepend=-1)
        ).tolist()
        for start, end in pairwise([*batch_starts, len(words)]):
            word_ids, features, weights = _extract_subsequences(words[start:end])
            candidates = np.flatnonzero(self._maybe_known[features & (_SIEVE_SIZE - 1)])
            feature_idx = np.searchsorted(self._features[:-1], features[candidates])
            is_match = self._features[feature_idx] == features[candidates]
            matches = candidates[is_match]
            feature_idx = feature_idx[is_match]
            counts = self._bounds[feature_idx + 1] - self._bounds[feature_idx]
            postings = concat_ranges(self._bounds[feature_idx], counts)
            flat_idx = (
                np.repeat(word_ids[matches] * len(self.words), counts)
                + self._holders[postings]
            )
            products = np.repeat(weights[matches], counts) * self._weights[postings]
            cosines = np.bincount(flat_idx, products, (end - start) * len(self.words))
            cosines = cosines.astype(np.float32).reshape(end - start, -1)
            yield cosines * cosines * cosines

    def project(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Multiply the words' landmark similarities by a weight vector or matrix."""
        weights = weights.astype(np.float32)
        empty = np.zeros((0, *weights.shape[1:]), np.float32)
        return np.concatenate(
            [empty, *(batch @ weights for batch in self.similarities(words))]
        )

    def nystroem_basis(self) -> np.ndarray:
        """Return weights for :meth:`project` such that inner products approximate the kernel."""
        gram = np.concatenate(list(self.similarities(self.words))).astype(float)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        is_stable = eigenvalues > 1e-4
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])


def _extract_subsequences(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (word index, subsequence hash, weight) arrays, with weights L2-normalized per word.

    Each word is padded with spaces to mark its start and end.
    """
    padded = "".join(f" {word} " for word in words)
    chars = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    char_word_ids = bounds_to_group_ids(
        counts_to_bounds(np.array([len(word) + 2 for word in words], np.int64))
    )
    keys = []
    for first_gap, second_gap in product(range(_MAX_GAP + 1), repeat=2):
        mid_offset = 1 + first_gap
        last_offset = 2 + first_gap + second_gap
        pos = np.flatnonzero(
            char_word_ids[last_offset:] == char_word_ids[:-last_offset]
        )
        trigrams = (
            chars[pos] << np.uint64(42)
            | chars[pos + mid_offset] << np.uint64(21)
            | chars[pos + last_offset]
        )
        features = (mix64(trigrams) >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        keys.append(
            (char_word_ids[pos] << _HASH_BITS | features) << 3 | first_gap + second_gap
        )
    keys = np.sort(np.concatenate(keys))
    group_starts = np.flatnonzero(np.diff(keys >> 3, prepend=-1))
    weights = np.add.reduceat((GAP_WEIGHT ** np.arange(8))[keys & 7], group_starts)
    distinct_keys = keys[group_starts] >> 3
    word_ids = distinct_keys >> _HASH_BITS
    features = distinct_keys & ((1 << _HASH_BITS) - 1)
    return (
        word_ids,
        features,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
