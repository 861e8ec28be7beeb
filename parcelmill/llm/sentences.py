"""Sentence splitting and word normalization that reverses common obfuscations."""

import re
import string
import unicodedata
from collections.abc import Collection

import numpy as np
import pyarrow as pa

from parcelmill.llm.words import (
    Words,
    counts_to_bounds,
    distinct_pairs,
    bounds_to_group_ids,
    concat_ranges,
)

_MAX_SENTENCE_WORDS = 32
_MIN_SPELLED_LETTERS = 4
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")
_REPEATED_CHAR_PATTERN = re.compile(r"(\w)\1\1+")
_PUNCTUATION = string.punctuation.encode()
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@", b"oieasta")


class Sentences:
    """A batch of texts split into sentences, each stored as its distinct word ``codes``.

    Long sentences are split into chunks. Two adjacent words that match a pair in ``split_pairs``
    are read as a single word.
    """

    def __init__(
        self, texts: pa.Array, split_pairs: Collection[tuple[bytes, bytes]] = ()
    ):
        words = Words(texts)
        self.vocabulary = [*words.vocabulary]
        codes = words.codes.copy()
        for start, merged_word in (
            _find_split_words(words, split_pairs) | _find_spelled_out_words(words)
        ).items():
            codes[start] = len(self.vocabulary)
            self.vocabulary.append(merged_word)
        raw_bounds = words.sentence_bounds()
        chunk_counts = -(-np.diff(raw_bounds) // _MAX_SENTENCE_WORDS)
        starts = np.repeat(
            raw_bounds[:-1], chunk_counts
        ) + _MAX_SENTENCE_WORDS * concat_ranges(0 * chunk_counts, chunk_counts)
        sentence_ids, self.codes = distinct_pairs(
            bounds_to_group_ids(np.append(starts, len(codes))), codes
        )
        self.bounds = counts_to_bounds(np.bincount(sentence_ids))
        self.text_bounds = np.searchsorted(starts, words.bounds)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary word, over each sentence."""
        return np.add.reduceat(word_values[self.codes], self.bounds[:-1])

    def highest(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return the maximum sentence value for each text, or 0 if it has no sentences."""
        non_empty = np.diff(self.text_bounds) > 0
        max_values = np.zeros(len(non_empty))
        max_values[non_empty] = np.maximum.reduceat(
            sentence_values, self.text_bounds[:-1][non_empty]
        )
        return max_values


def _find_spelled_out_words(words: Words) -> dict[int, bytes]:
    """Return words spelled out like "f o o l", keyed by the word index of their first letter."""
    edges = np.flatnonzero(
        np.diff(words.ends - words.starts == 1, prepend=False, append=False)
    )
    runs = edges.reshape(-1, 2)
    long_runs = runs[runs[:, 1] - runs[:, 0] >= _MIN_SPELLED_LETTERS].tolist()
    return {
        start: words.data[words.starts[start:end]].tobytes() for start, end in long_runs
    }


def _find_split_words(
    words: Words, split_pairs: Collection[tuple[bytes, bytes]]
) -> dict[int, bytes]:
    """Return words split like "fo ol", keyed by the word index of their first part."""
    if not split_pairs:
        return {}
    prefixes, suffixes = map(set, zip(*split_pairs))
    parts = [word.strip(_PUNCTUATION).lower() for word in words.vocabulary]
    is_prefix, is_suffix = (
        np.array([p in affixes for p in parts], bool)
        for affixes in (prefixes, suffixes)
    )
    positions = np.flatnonzero(is_prefix[words.codes[:-1]] & is_suffix[words.codes[1:]])
    prefix_ends = words.ends[positions]
    is_single_space = (words.data[prefix_ends] == ord(" ")) & (
        words.starts[positions + 1] == prefix_ends + 1
    )
    positions = positions[
        is_single_space & ~np.isin(words.data[prefix_ends - 1], list(_PUNCTUATION))
    ]
    candidates = zip(
        positions.tolist(),
        words.codes[positions].tolist(),
        words.codes[positions + 1].tolist(),
    )
    return {
        start: parts[a] + parts[b]
        for start, a, b in candidates
        if (parts[a], parts[b]) in split_pairs
    }


def normalize_words(raw_words: list[bytes]) -> tuple[list[str], np.ndarray]:
    """Return the distinct normalized words and each input word's index into that list.

    Normalized words contain only lowercase letters. A letter repeated three or more times in a row
    is collapsed to one.
    """
    joined = (
        b" ".join(raw_words)
        .translate(_LEETSPEAK_TABLE)
        .decode("utf-8", "replace")
        .lower()
    )
    word_to_id = {}
    normalized = (
        (
            word
            if word.isalpha()
            else _NON_LETTER_PATTERN.sub("", unicodedata.normalize("NFKC", word))
        )
        for word in _REPEATED_CHAR_PATTERN.sub(r"\1", joined).split(" ")
    )
    codes = [word_to_id.setdefault(word, len(word_to_id)) for word in normalized]
    return list(word_to_id), np.array(codes[: len(raw_words)], np.int64)
