"""Sentence-level deduplication using sliding spans of sentences.

Each span of consecutive sentences is hashed, the hashes are joined across the corpus, and every
sentence inside a duplicate of an earlier span is removed. Spans are ordered by ``doc_id``, then by
position in the text. The first occurrence of a span is found with a ``min``, which is partially
aggregated before the shuffle, so a passage can appear in any number of documents.

Text without sentence boundaries, such as a transcript, is split into phrases that are treated as
sentences. A duplicate passage can also start or end mid-sentence, so a 44-word span is hashed from
the start of every phrase, ignoring sentence boundaries. Any duplicate longer than 50 words contains
such a span.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    sort_array,
    when,
    zeroifnull,
)

from parcelmill.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    pack_rows,
    settle,
    settled,
    unpack_rows,
)
from parcelmill.llm.words import (
    RollingHasher,
    Words,
    distinct_pairs,
    iter_id_text_chunks,
    bounds_to_group_ids,
    concat_ranges,
)
from parcelmill.operators.joins import lookup_join

_SPAN_SCHEMA = "doc_id long, hash long, start int, words int, again boolean"
_MAX_SENTENCE_WORDS = 50
_MAX_PHRASE_WORDS = 8
_MIN_PASSAGE_WORDS = 51


class SpanRule(NamedTuple):
    """Minimum span size: ``sentences`` sentences and ``words`` words, or ``words_alone`` words.

    The shortest qualifying span is taken forwards and backwards from every sentence. The word
    minimum prevents short sequences like "Yes. No. Thanks." from counting as duplicates, unless
    they make up the entire text of both documents.
    """

    sentences: int = 3
    words: int = 25
    words_alone: int = 35


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove spans that duplicate an earlier span, within or across documents.

    Spans are compared word by word, ignoring whitespace. Sentences longer than 50 words are split
    into phrases of up to 8 words. Unless ``rule.words_alone`` exceeds 44, every duplicate passage
    longer than 50 words is detected, and at most 7 of its words remain at either end.

    Replaces ``text`` and adds ``removed_sentences`` (fully or partially removed) and
    ``removed_chars``, overwriting existing columns with those names. Other columns are preserved.
    The remaining text is unchanged, and a fully duplicated text becomes empty.

    Texts are never truncated, and null or empty texts pass through unchanged. Rows with a null id
    are dropped. If several rows share an id, the one with the maximum ``text`` value is kept.
    """
    docs = deduplicate_by_id(docs)
    repeats = repeated_words(select_id_and_text(docs), rule)
    joined_df = pack_rows(docs).join(repeats.hint("shuffle_hash"), "doc_id", "left")
    affected_text = when(col("repeats").isNotNull(), col("text"))
    deduped = arrow_udf(_remove_duplicate_spans, "text string, sentences int")(
        affected_text, "repeats"
    )
    return unpack_rows(
        joined_df.withColumn("cut", deduped),
        text=coalesce("cut.text", "text"),
        removed_sentences=zeroifnull("cut.sentences"),
        removed_chars=zeroifnull(F.length("text") - F.length("cut.text")),
    )


@settled
def repeated_words(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the duplicate word ranges of each (doc_id, text) row that has any.

    ``repeats`` is a sorted array of alternating start (inclusive) and end (exclusive) word indices.
    """
    spans_df = settle(
        texts.mapInArrow(lambda batches: _generate_spans(batches, rule), _SPAN_SCHEMA)
    )
    first_docs_df = (
        spans_df.groupBy("hash")
        .agg(F.min("doc_id").alias("first_doc"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    duplicates_df = lookup_join(spans_df, settle(first_docs_df), ["hash"]).filter(
        "again OR doc_id > first_doc"
    )
    duplicates_df = duplicates_df.select(
        "doc_id", "start", (col("start") + col("words")).alias("end")
    )
    # Merge overlapping spans: collect only the start of each range and the end of the previous one.
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_range_start = col("reached").isNull() | (col("start") > col("reached"))
    edges = flatten(collect_list(when(is_range_start, array("reached", "start"))))
    repeats = sort_array(array_append(array_compact(edges), F.max("end")))
    return (
        duplicates_df.withColumn("reached", prev_max_end)
        .groupBy("doc_id")
        .agg(repeats.alias("repeats"))
    )


def _find_phrase_starts(
    hashes: np.ndarray, bounds: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the word indices where phrases start, in segments of at least ``min_words`` words.

    A phrase starts at the word with the minimum hash in each window of ``_MAX_PHRASE_WORDS`` words
    (Schleimer et al., "Winnowing", 2003), so a passage is split the same way wherever it appears.
    """
    lengths = np.diff(bounds)
    is_long = lengths >= min_words
    if not is_long.any():
        return bounds[:0]
    window_starts = concat_ranges(
        bounds[:-1][is_long], lengths[is_long] - _MAX_PHRASE_WORDS + 1
    )
    starts = window_starts + sliding_window_view(hashes, _MAX_PHRASE_WORDS)[
        window_starts
    ].argmin(axis=1)
    return starts[np.diff(starts, prepend=-1) != 0]


def _find_sentence_bounds(words: Words) -> np.ndarray:
    """Return sentence boundaries as word indices, splitting overlong sentences into phrases."""
    bounds = words.sentence_bounds()
    is_boundary = np.zeros(bounds[-1] + 1, bool)
    is_boundary[bounds] = is_boundary[
        _find_phrase_starts(words.hashes(), bounds, _MAX_SENTENCE_WORDS + 1)
    ] = True
    return np.flatnonzero(is_boundary)


def _generate_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in iter_id_text_chunks(batches):
        words = Words(texts)
        spans = [
            _find_sentence_spans(words, rule),
            _find_phrase_spans(words, rule),
            _find_whole_text_spans(words),
        ]
        start, end = distinct_pairs(*np.concatenate(spans, axis=1))
        doc_idx = bounds_to_group_ids(words.bounds)[start]
        within_doc = end <= words.bounds[doc_idx + 1]
        doc_idx = doc_idx[within_doc]
        start = start[within_doc]
        end = end[within_doc]
        hashes = RollingHasher(words.hashes())(start, end)
        order = np.argsort(hashes, kind="stable")
        seen_in_doc = np.zeros(len(order), bool)
        seen_in_doc[order[1:]] = (np.diff(hashes[order]) == 0) & (
            np.diff(doc_idx[order]) == 0
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_idx],
                "hash": hashes.view(np.int64),
                "start": (start - words.bounds[doc_idx]).astype(np.int32),
                "words": (end - start).astype(np.int32),
                "again": seen_in_doc,
            }
        )


def _find_sentence_spans(words: Words, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
    """Return the [start, end) word indices of each span of whole sentences."""
    sentence_bounds = _find_sentence_bounds(words)
    start, end = _find_shortest_spans(sentence_bounds, rule)
    return sentence_bounds[start], sentence_bounds[end]


def _find_phrase_spans(words: Words, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-length spans that ignore sentence boundaries.

    Every passage longer than 50 words contains one: a phrase starts at the same word within the
    first ``_MAX_PHRASE_WORDS`` words of every copy, and the span from there is short enough to end
    inside the passage.
    """
    length = max(_MIN_PASSAGE_WORDS - _MAX_PHRASE_WORDS + 1, rule.words_alone)
    starts = _find_phrase_starts(words.hashes(), words.bounds, length)
    return starts, starts + length


def _find_whole_text_spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return one span per text that has words, so full duplicates of any length are removed."""
    non_empty = np.flatnonzero(np.diff(words.bounds))
    return words.bounds[non_empty], words.bounds[non_empty + 1]


def _find_shortest_spans(
    bounds: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the [start, end) sentence indices of the shortest qualifying spans, in text order."""

    def find_span_ends(bounds: np.ndarray) -> np.ndarray:
        end_by_words = np.searchsorted(bounds, bounds + rule.words)
        end_by_both = np.maximum(np.arange(len(bounds)) + rule.sentences, end_by_words)
        return np.minimum(
            end_by_both, np.searchsorted(bounds, bounds + rule.words_alone)
        )

    last = len(bounds) - 1
    indices = np.arange(last + 1)
    start = np.concatenate([indices, last - find_span_ends(bounds[-1] - bounds[::-1])])
    end = np.concatenate([find_span_ends(bounds), last - indices])
    in_range = (start >= 0) & (end <= last)
    return distinct_pairs(start[in_range], end[in_range])


def _remove_duplicate_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    results = [
        (
            _remove_word_ranges(texts[row : row + 1], ranges.values.to_numpy())
            if ranges.is_valid
            else (None, 0)
        )
        for row, ranges in enumerate(repeats)
    ]
    return pa.array(results, pa.struct({"text": pa.string(), "sentences": pa.int32()}))


def _remove_word_ranges(text: pa.Array, ranges: np.ndarray) -> tuple[bytes, int]:
    """Remove word ranges from one text and return the result with the number of affected sentences.

    Of the whitespace before and after a removed range, the side with more newlines is kept.
    """
    words = Words(text)
    data = words.data[:-1].tobytes()
    starts = np.append(words.starts, len(data))
    ends = np.append(0, words.ends)
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[concat_ranges(ranges[::2], ranges[1::2] - ranges[::2])] = False
    is_affected = np.logical_or.reduceat(~keep_mask, _find_sentence_bounds(words)[:-1])
    edges = np.flatnonzero(np.diff(keep_mask, prepend=False, append=False)).tolist()

    def get_whitespace_before(word_idx: int) -> bytes:
        return data[ends[word_idx] : starts[word_idx]]

    parts = [get_whitespace_before(0)]
    for start, end in zip(edges[::2], edges[1::2]):
        if len(parts) > 1:
            parts[-1] = max(
                parts[-1],
                get_whitespace_before(start),
                key=lambda gap: gap.count(b"\n"),
            )
        parts += [data[starts[start] : ends[end]], get_whitespace_before(end)]
    remaining_text = (
        b"".join([*parts[:-1], get_whitespace_before(len(keep_mask))]) if edges else b""
    )
    return remaining_text, int(is_affected.sum())
