"""Detect benchmark contamination, including copies with changed numbers, names or units.

Items and documents are normalized to templates (see :mod:`parcelmill.llm.templates`), and their
n-gram windows are joined on hash. Nearby matches are merged into a passage. A passage is flagged
if its slot values are consistent: each name or number in the item maps to one in the document.
A passage that is inconsistent with the first item matching its windows is rechecked against the
other matching items. Plain-word windows are matched too, because changing the capitalization
changes which words are treated as names.

A fixed-size Bloom filter discards nearly all windows map-side, so the shuffle size scales with
the amount of contamination rather than with the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    exists,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    max_by,
    mode,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from parcelmill.llm.tables import (
    filter_by_id,
    select_id_and_text,
    deduplicate_by_id,
    settle,
    settled,
)
from parcelmill.llm.templates import Tokens, tokenize_texts
from parcelmill.llm.words import (
    RollingHasher,
    WordCache,
    counts_to_bounds,
    iter_id_text_chunks,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
)
from parcelmill.operators.joins import lookup_join

MIN_ITEM_TOKENS = 5

# A window spans ``width`` tokens from token offset ``place``, covering words [``start``, ``end``).
_WINDOW_SCHEMA = (
    "id long, tokens long, templated boolean, hash long, place long, width int, start long, "
    "end long, slots array<long>"
)
_WINDOW_KEY = ["templated", "hash", "width"]
_BLOOM_FILTER_BYTES = 1 << 23


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Aggregate :func:`leaked_passages` to one row per document; see it for the matching rules.

    Returns ``doc_id``, ``contaminated``, ``n_passages`` and, for the longest passage, its
    ``matched_words``, its ``item`` and ``reparameterised`` (whether any slot values changed).
    """
    passages = leaked_passages(docs, benchmark, **options)
    sort_key = struct("matched_words", -col("changed_slots"), -col("start"))
    longest = max_by(struct("matched_words", "item_id", "changed_slots"), sort_key)
    doc_stats = passages.groupBy("doc_id").agg(
        count("*").alias("n"), longest.alias("longest")
    )
    doc_ids = select_id_and_text(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(doc_stats, "doc_id", "left").select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        zeroifnull("n").alias("n_passages"),
        zeroifnull("longest.matched_words").alias("matched_words"),
        col("longest.item_id").alias("item"),
        (zeroifnull("longest.changed_slots") > 0).alias("reparameterised"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Deduplicate documents by id and drop those with :func:`leaked_passages`. Keeps all columns."""
    docs = deduplicate_by_id(docs)
    return filter_by_id(docs, leaked_passages(docs, benchmark, **options), keep=False)


@settled
def leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    least_words: int = 13,
    least_consistency: float = 0.75,
) -> DataFrame:
    """Find passages in documents (doc_id, text) that match benchmark items (item_id, text).

    A passage covers word offsets [``start``, ``end``). Matching windows of ``window`` words must
    cover at least ``least_words`` words, or the item's length if that is shorter; a multi-word slot
    counts as one word. ``consistency`` is 1 if the item's slot values map one-to-one to the
    document's, and ``changed_slots`` counts the replaced values. A window shared by several items
    is attributed to the shortest item, with ties broken by lowest id, so a common preamble does not
    cause join fan-out. Only passages that then fail the consistency check are compared with the
    other items, and they are flagged if they are consistent with any of them.

    Texts are not truncated. Null and empty texts never match, nor do items with a null id or fewer
    than ``MIN_ITEM_TOKENS`` words. Documents with a null id are dropped, and the rest are
    deduplicated by id, keeping the max text. Other columns are ignored.
    """
    items = select_id_and_text(
        benchmark.select(col("item_id").alias("doc_id"), "text").dropna()
    )
    item_windows = settle(
        items.mapInArrow(
            lambda batches: _generate_item_windows(batches, window), _WINDOW_SCHEMA
        )
    )
    shortest_item = F.min(struct("tokens", "id", "place", "slots")).alias("item")
    window_index = settle(item_windows.groupBy(_WINDOW_KEY).agg(shortest_item))
    widths = [row.width for row in window_index.select("width").distinct().collect()]
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(window_index)
    )
    candidates = settle(
        select_id_and_text(deduplicate_by_id(docs)).mapInArrow(
            lambda batches: _generate_candidate_windows(
                batches, widths, bloom_broadcast.value
            ),
            _WINDOW_SCHEMA,
        )
    )
    is_long_enough = col("matched_words") >= least("item_words", lit(least_words))
    is_consistent = col("consistency") >= least_consistency
    passages = settle(
        _build_passages(
            lookup_join(candidates, window_index, _WINDOW_KEY), window
        ).filter(is_long_enough)
    )
    inconsistent_passages = passages.filter(~is_consistent)
    if not inconsistent_passages.isEmpty():
        signatures = items.mapInArrow(_compute_item_signatures, "id long, shape long")
        representative_ids = signatures.groupBy("shape").agg(F.min("id").alias("id"))
        template_windows = item_windows.filter("templated").join(
            representative_ids, "id", "left_semi"
        )
        per_item_index = settle(
            template_windows.groupBy(*_WINDOW_KEY, col("id").alias("rival")).agg(
                shortest_item
            )
        )
        matches = lookup_join(
            settle(_filter_windows_in_passages(candidates, inconsistent_passages)),
            per_item_index,
            _WINDOW_KEY,
        )
        passages = passages.unionByName(
            _build_passages(matches, window, "rival").filter(is_long_enough)
        )
    # Deduplicate: a verbatim copy matches as template and as plain words, and several items may match.
    window_spec = Window.partitionBy("doc_id").orderBy(
        "start", desc("end"), "templated", desc("consistency"), "item_words", "item_id"
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    consistent_passages = passages.filter(is_consistent)
    outermost_passages = consistent_passages.withColumn(
        "new", col("end") > zeroifnull(prev_max_end)
    ).filter("new")
    return outermost_passages.drop("new", "templated", "item_words")


def _filter_windows_in_passages(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the template windows contained in a passage of the same document."""
    spans = passages.groupBy(col("doc_id").alias("id")).agg(
        collect_list(struct("start", "end")).alias("extents")
    )
    start, end = col("start"), col("end")
    in_passage = exists(
        "extents", lambda span: (span["start"] <= start) & (end <= span["end"])
    )
    return (
        windows.filter("templated").join(spans, "id").filter(in_passage).drop("extents")
    )


def _build_passages(
    matches: DataFrame, max_gap: int, *partition_cols: str
) -> DataFrame:
    """Merge matched windows into passages and score their slot consistency against the item.

    Matches are merged separately for each combination of ``partition_cols`` values.
    """
    window_spec = Window.partitionBy("id", "templated", *partition_cols).orderBy(
        "place", "width"
    )
    end = col("place") + col("width")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_item = lag("item").over(window_spec)
    # Variants of the same question may appear back to back, each with its own slot values.
    item_restarts = (prev_item["id"] == col("item.id")) & (
        prev_item["place"] >= col("item.place")
    )
    gap = col("place") - prev_max_end
    annotated_matches = matches.withColumns(
        {
            "opens": (gap > max_gap) | (item_restarts & (gap >= 0)),
            "added": greatest(end - greatest("place", prev_max_end), lit(0)),
            "fills": zip_with(
                "item.slots",
                "slots",
                lambda item_slot, doc_slot: struct(
                    col("item.id"), item_slot.alias("was"), doc_slot.alias("now")
                ),
            ),
        }
    )
    passages = (
        annotated_matches.withColumn("passage", count_if("opens").over(window_spec))
        .groupBy(col("id").alias("doc_id"), "templated", *partition_cols, "passage")
        .agg(
            mode("item.id", deterministic=True).alias("item_id"),
            F.min("item.tokens").alias("item_words"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("added").alias("matched_words"),
            array_distinct(flatten(collect_set("fills"))).alias("fills"),
        )
    )

    def count_distinct(field: str) -> Column:
        hashes = transform("fills", lambda pair: xxhash64(pair["id"], pair[field]))
        return size(array_distinct(hashes))

    consistency = try_divide(
        least(count_distinct("was"), count_distinct("now")), size("fills")
    )
    return passages.withColumns(
        {
            "consistency": coalesce(consistency, lit(1.0)),
            "changed_slots": size(
                F.filter("fills", lambda pair: pair["was"] != pair["now"])
            ),
        }
    ).drop(*partition_cols, "passage", "fills")


def _build_bloom_filter(window_index: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets two bits of one byte per hash. Collects at most one row per byte."""
    mask = expr("shiftleft(1, int(hash >>> 61)) | shiftleft(1, int((hash >>> 58) & 7))")
    byte_index = col("hash").bitwiseAND(_BLOOM_FILTER_BYTES - 1).cast("int")
    byte_masks = (
        window_index.groupBy(byte_index.alias("place"))
        .agg(bit_or(mask).alias("mask"))
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_BYTES, np.uint8)
    bloom_filter[byte_masks["place"].to_numpy()] = byte_masks["mask"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    masks = bloom_filter[hashes.view(np.int64) & (_BLOOM_FILTER_BYTES - 1)]
    nonzero_idx = np.flatnonzero(masks)
    top_bits = (hashes[nonzero_idx] >> np.uint64(58)).astype(np.uint8)
    return nonzero_idx[
        (masks[nonzero_idx] >> (top_bits >> 3))
        & (masks[nonzero_idx] >> (top_bits & 7))
        & 1
        == 1
    ]


def _generate_item_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield all windows of the benchmark items. An item shorter than ``window`` is one window."""
    word_cache = WordCache()
    for ids, texts in iter_id_text_chunks(batches):
        for tokens in tokenize_texts(texts, word_cache):
            hasher = RollingHasher(tokens.forms)
            lengths = np.diff(tokens.bounds)
            for width in range(min(MIN_ITEM_TOKENS, window), window + 1):
                counts = np.where(
                    np.minimum(lengths, window) == width, lengths - width + 1, 0
                )
                starts = concat_ranges(tokens.bounds[:-1], counts)
                yield _build_window_batch(
                    ids, tokens, hasher(starts, starts + width), starts, width
                )


def _compute_item_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a hash per item, shared by items with the same template and slot repetition pattern."""
    word_cache = WordCache()
    for ids, texts in iter_id_text_chunks(batches):
        tokens, _ = tokenize_texts(texts, word_cache)
        text_idx = bounds_to_group_ids(tokens.bounds)
        nonempty_idx = np.flatnonzero(np.diff(tokens.bounds))
        value_keys = mix64(tokens.values) + text_idx.astype(np.uint64)
        _, first_idx, inverse_idx = np.unique(
            value_keys, return_index=True, return_inverse=True
        )
        first_offsets = (first_idx[inverse_idx] - tokens.bounds[text_idx]).astype(
            np.uint64
        )
        hasher = RollingHasher(mix64(tokens.forms + first_offsets))
        signatures = hasher(
            tokens.bounds[nonempty_idx], tokens.bounds[nonempty_idx + 1]
        )
        yield pa.record_batch(
            {"id": ids[nonempty_idx], "shape": signatures.view(np.int64)}
        )


def _generate_candidate_windows(
    batches: Iterator[pa.RecordBatch], widths: list[int], bloom_filter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows that pass the Bloom filter."""
    word_cache = WordCache()
    for ids, texts in iter_id_text_chunks(batches):
        for tokens in tokenize_texts(texts, word_cache):
            hasher = RollingHasher(tokens.forms)
            lengths = np.diff(tokens.bounds)
            for width in widths:
                starts = concat_ranges(
                    tokens.bounds[:-1], np.maximum(lengths - width + 1, 0)
                )
                hashes = hasher(starts, starts + width)
                hit_idx = _probe_bloom_filter(hashes, bloom_filter)
                yield _build_window_batch(
                    ids, tokens, hashes[hit_idx], starts[hit_idx], width
                )


def _build_window_batch(
    ids: np.ndarray, tokens: Tokens, hashes: np.ndarray, starts: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build a record batch of windows and their slot values.

    Windows that are at least two-thirds slots are dropped because they would match any list.
    """
    text_idx = np.searchsorted(tokens.bounds, starts, "right") - 1
    token_idx = starts[:, None] + np.arange(width)
    first_word = tokens.word_bounds[tokens.bounds[text_idx]]
    is_slot = tokens.forms[token_idx] != tokens.values[token_idx]
    n_slots = is_slot.sum(axis=1)
    slots = tokens.values[token_idx[is_slot]].view(np.int64)
    return pa.record_batch(
        {
            "id": ids[text_idx],
            "tokens": np.diff(tokens.bounds)[text_idx],
            "templated": np.full(len(starts), tokens.templated),
            "hash": hashes.view(np.int64),
            "place": starts - tokens.bounds[text_idx],
            "width": np.full(len(starts), width, np.int32),
            "start": tokens.word_bounds[starts] - first_word,
            "end": tokens.word_bounds[starts + width] - first_word,
            "slots": pa.ListArray.from_arrays(
                counts_to_bounds(n_slots).astype(np.int32), slots
            ),
        }
    ).filter(3 * n_slots < 2 * width)
