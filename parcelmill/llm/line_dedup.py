"""Remove blocks of lines that duplicate content from an earlier document.

1. Count the occurrences of each line hash.
2. Hash each span of consecutive repeated lines that is long enough to form a block, and pair the
   document with the earliest one containing that span (its partner). This is a min aggregation, so
   a million copies are handled the same way as two, and copies are not paired with each other.
3. Align the line hashes of each pair with patience diff and delete the common blocks from the
   later document, including blocks that were moved or repeated.

A short line that is merely frequent, such as a greeting, does not form a block and is kept.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    least,
    length,
    lit,
    posexplode,
    replace,
    row_number,
    sequence,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from parcelmill.llm import patience
from parcelmill.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    pack_rows,
    settle,
    settled,
    unpack_rows,
)
from parcelmill.operators.joins import lookup_join

_BLOCK_SCHEMA = "doc_id long, partner_id long, first_line int, last_line int"


def remove_copied_lines(docs: DataFrame, least_chars: int = 120) -> DataFrame:
    """Remove the blocks found by :func:`copied_blocks` from each document.

    ``text`` is replaced, and ``removed_lines`` and ``removed_chars`` are added, overwriting any
    columns with those names. Other columns are preserved. A full duplicate becomes empty.

    Texts are not truncated. Null and empty texts are unchanged. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the greatest text.
    """
    docs = deduplicate_by_id(docs)
    line_numbers = array_distinct(
        flatten(collect_list(sequence("first_line", "last_line")))
    )
    blocks = copied_blocks(select_id_and_text(docs), least_chars)
    copied_lines = blocks.groupBy("doc_id").agg(line_numbers.alias("copied"))
    joined = pack_rows(docs).join(copied_lines.hint("shuffle_hash"), "doc_id", "left")
    with_lines = joined.withColumn(
        "lines", when(col("copied").isNotNull(), split("text", "\n"))
    )
    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "copied")
    cleaned_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return unpack_rows(
        with_lines.withColumn("rest", coalesce(cleaned_text, "text")),
        text=col("rest"),
        removed_lines=zeroifnull(array_size("copied")),
        removed_chars=zeroifnull(length("text") - length("rest")),
    )


@settled
def copied_blocks(texts: DataFrame, least_chars: int) -> DataFrame:
    """Find the ranges ``first_line`` to ``last_line`` each document shares with ``partner_id``.

    ``texts`` must have unique ids; the partner is the document with the smaller id. Line numbers
    are zero-based. Lines are trimmed before comparison, and blank lines are skipped. A block has
    at least ``least_chars`` characters or spans the whole document.
    """
    line_hashes = settle(_hash_lines(texts, least_chars))
    pairs = settle(
        _find_candidate_pairs(settle(_hash_repeated_runs(line_hashes, least_chars)))
    )
    partner_hashes = line_hashes.select(col("doc_id").alias("partner_id"), "hash")
    doc_hashes = line_hashes.join(pairs, "doc_id", "left_semi")
    return (
        doc_hashes.unionByName(
            lookup_join(pairs, partner_hashes, ["partner_id"]), allowMissingColumns=True
        )
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", asc_nulls_first("partner_id"))
        .mapInArrow(_align_documents, _BLOCK_SCHEMA)
    )


def _hash_lines(texts: DataFrame, least_chars: int) -> DataFrame:
    """Return ``number``, ``hash`` and ``chars`` arrays for each document's non-blank lines."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
        )

    trimmed = transform(
        split(replace("text", lit("\r")), "\n"), lambda line: trim(line)
    )
    lines = F.filter(
        transform(trimmed, build_line_struct), lambda line: line["chars"] > 0
    )
    total_chars = aggregate("lines.chars", lit(0), lambda acc, x: acc + x)
    return texts.select("doc_id", lines.alias("lines")).select(
        "doc_id",
        "lines.number",
        "lines.hash",
        "lines.chars",
        least(total_chars, lit(least_chars)).alias("block_chars"),
    )


def _hash_repeated_runs(line_hashes: DataFrame, least_chars: int) -> DataFrame:
    """Return the ``hash``, start (``place``) and ``size`` of each candidate span of repeated lines.

    From each line, the shortest span with at least ``least_chars`` characters is taken forwards and
    backwards; together these cover any longer block. A document shorter than that can appear
    anywhere within another, so every occurrence of its first line also starts a span of its size.
    For those spans, ``is_block`` is true only if the span is the whole document.
    """
    lines = line_hashes.select(
        "doc_id",
        when(col("block_chars") < least_chars, F.size("hash")).alias("short_size"),
        posexplode(arrays_zip("hash", "chars")).alias("place", "line"),
    ).select("doc_id", "short_size", "place", "line.*")
    repeated_hashes = lines.groupBy("hash").count().filter("count > 1").select("hash")
    short_doc_starts = (
        lines.filter("place = 0 AND short_size IS NOT NULL")
        .groupBy("hash")
        .agg(collect_set("short_size").alias("short_sizes"))
    )
    repeated_lines = lookup_join(
        lines, settle(repeated_hashes.join(short_doc_starts, "hash", "left")), ["hash"]
    )
    position = col("place")
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    runs = repeated_lines.withColumns(
        {
            "run": position - row_number().over(doc_window),
            "end": F.sum("chars").over(doc_window),
        }
    ).withColumn("offset", col("end") - col("chars"))
    run_window = Window.partitionBy("doc_id", "run")
    forward_window = run_window.orderBy("offset").rangeBetween(0, least_chars - 1)
    backward_window = run_window.orderBy("end").rangeBetween(1 - least_chars, 0)
    windowed = runs.withColumns(
        {
            "ahead": collect_list("hash").over(forward_window),
            "opens": F.sum("chars").over(forward_window) >= least_chars,
            "behind": collect_list("hash").over(backward_window),
            "closes": F.sum("chars").over(backward_window) >= least_chars,
        }
    )

    def build_span(start: Column, hashes: Column, is_block: Column) -> Column:
        return struct(
            start.alias("place"),
            F.size(hashes).alias("size"),
            xxhash64(hashes).alias("hash"),
            is_block.alias("is_block"),
        )

    def build_short_span(size: Column) -> Column:
        hashes = F.slice("ahead", 1, size)
        return build_span(
            position, hashes, F.size(hashes).eqNullSafe(col("short_size"))
        )

    forward_span = build_span(position, col("ahead"), lit(True))
    backward_span = build_span(
        position - F.size("behind") + 1, col("behind"), lit(True)
    )
    long_spans = array(
        when(col("opens"), forward_span), when(col("closes"), backward_span)
    )
    short_spans = transform("short_sizes", build_short_span)
    all_spans = array_distinct(
        array_compact(concat(long_spans, coalesce(short_spans, array())))
    )
    return windowed.select("doc_id", inline(all_spans))


def _find_candidate_pairs(spans: DataFrame) -> DataFrame:
    """Pair each document with the earliest document containing each of its ``spans``."""
    first_occurrences = (
        spans.groupBy("hash")
        .agg(F.min("doc_id").alias("partner_id"), F.max("doc_id").alias("last_id"))
        .filter("partner_id < last_id")
        .drop("last_id")
    )
    duplicates = lookup_join(
        spans.filter("is_block"), settle(first_occurrences), ["hash"]
    ).filter("partner_id < doc_id")
    span_ranges = collect_list(array("place", "size"))
    return duplicates.groupBy("doc_id", "partner_id").agg(
        span_ranges.alias("stretches")
    )


def _align_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each document with its partners, whose rows must directly follow its own row."""
    schema = pa.schema(
        {
            "doc_id": "int64",
            "partner_id": "int64",
            "first_line": "int32",
            "last_line": "int32",
        }
    )
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    buffer = []
    for _, group in groupby(rows, lambda row: row["doc_id"]):
        buffer += _find_common_blocks(next(group), group)
        if len(buffer) >= 10_000:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer = []
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _find_common_blocks(doc: dict, partners: Iterator[dict]) -> Iterator[dict]:
    def is_long_enough(block: range) -> bool:
        return sum(doc["chars"][block.start : block.stop]) >= doc["block_chars"]

    positions_by_hash = defaultdict(list)
    for pos, line_hash in enumerate(doc["hash"]):
        positions_by_hash[line_hash].append(pos)
    for partner in partners:
        # Skip lines absent from the partner: they cannot match, so long documents cost no extra.
        positions = sorted(
            pos
            for line_hash in {*partner["hash"]}
            for pos in positions_by_hash.get(line_hash, ())
        )
        matches = patience.align(
            [doc["hash"][pos] for pos in positions], partner["hash"]
        )
        blocks = list(
            filter(
                is_long_enough,
                patience.find_matching_blocks([(positions[i], j) for i, j in matches]),
            )
        )
        if unmatched := sorted({*positions}.difference(*blocks)):
            blocks += filter(
                is_long_enough,
                patience.find_moved_blocks(doc["hash"], unmatched, partner["hash"]),
            )
        # Patience diff has no anchor in a span without unique lines, so add uncovered spans too.
        covered = set().union(*blocks)
        spans = (range(pos, pos + size) for pos, size in partner["stretches"])
        blocks += (span for span in spans if not covered.issuperset(span))
        for block in blocks:
            yield {
                "doc_id": doc["doc_id"],
                "partner_id": partner["partner_id"],
                "first_line": doc["number"][block[0]],
                "last_line": doc["number"][block[-1]],
            }
