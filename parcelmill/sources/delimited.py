"""Parse semicolon-delimited files that Spark's CSV reader cannot handle directly.

These files start with a preamble, vary in column order, and need invalid records to be reported
by line number. They are read as a DataFrame of numbered lines (``file_name``, ``line_no``,
``line_text``), and each record is parsed using its own file's header. Large files are split
across tasks like any other text input, even if they contain multiline quoted fields.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    format_string,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullifzero,
    posexplode,
    raise_error,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from parcelmill.operators.columns import with_columns_evaluated_once
from parcelmill.operators.joins import lookup_join
from parcelmill.sources.scratch import materialize

TEXT_FILE_SUFFIXES = (".csv", ".txt")

# Null markers written by upstream export tools.
MISSING_VALUES = ("", "NA", "N/A", "NULL", "NaN")

# Matches a quoted or unquoted field and its delimiter. Possessive quantifiers prevent
# backtracking, so fields can be any length.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^;]*+);'
_OPEN_QUOTE_PATTERN = r'(?:\A|;)"(?:[^"]++|"")*+\z'
_VALID_QUOTING_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|[^;"\n]*+)(?:;|\r?\z))*+\z'

# Number of lines per chunk when distributing a file across tasks.
_STRETCH_LINES = 20_000


def read_text_splits(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read text files recursively, tagging each line with its source file and input split."""
    raw_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    # Spark reports the file name URI-encoded. Escape "+" so it is not decoded as a space.
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return raw_df.select(
        col("_metadata.file_path").alias("file_path"),
        url_decode(escaped_name).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
        col("value").endswith("\r").alias("has_return"),
    )


def add_line_numbers(splits_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to the output of :func:`read_text_splits` without shuffling the text.

    A task reads the lines of a split in order, so a line's number is its position in the split
    plus the line count of the file's preceding splits.
    """
    lines_df = materialize(splits_df.withColumn("place", monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("file_path").orderBy("block")
    offsets_df = (
        lines_df.groupBy("file_path", "block")
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .withColumn("shift", F.sum("lines").over(cumulative_window) - col("last_place"))
    )
    line_no = (col("place") + col("shift")).alias("line_no")
    joined_df = lookup_join(lines_df, offsets_df, ["file_path", "block"])
    return joined_df.select(
        "file_path", "file_name", line_no, "line_text", "has_return"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or all files under a directory, as numbered lines."""
    return add_line_numbers(read_text_splits(spark.read, path))


def merge_multiline_records(lines_df: DataFrame, skip_rows: int) -> DataFrame:
    """Merge the lines from :func:`read_lines` that a quoted field spans into a single row.

    In files where some line ends inside a quoted field, a record continues while the cumulative
    quote count is odd. Like the line number, this count is a running total over chunks of the
    file. Reading fails if a merged record has invalid quoting.
    """
    text = col("line_text")
    is_past_preamble = col("line_no") > skip_rows
    quote_parity = when(is_past_preamble, regexp_count(text, lit('"')) % 2).otherwise(0)
    chunked_df = lines_df.withColumns(
        {"stretch": _line_chunk_id(), "odd": quote_parity}
    )
    file_window = Window.partitionBy("file_path")
    chunk_offsets_df = materialize(
        chunked_df.groupBy("file_path", "stretch")
        .agg(
            F.sum("odd").alias("odd"),
            bool_or(is_past_preamble & text.rlike(_OPEN_QUOTE_PATTERN)).alias("open"),
        )
        .withColumn(
            "before", F.sum("odd").over(file_window.orderBy("stretch")) - col("odd")
        )
        .withColumn("open", bool_or("open").over(file_window))
        .filter("open")
        .select("file_path", "stretch", "before")
    )
    chunk_window = Window.partitionBy("file_path", "stretch").orderBy("line_no")
    multiline_df = chunked_df.join(
        chunk_offsets_df, ["file_path", "stretch"]
    ).withColumn("seen", col("before") + F.sum("odd").over(chunk_window))
    is_multiline = (col("odd") == 1) | (col("seen") % 2 == 1)
    record_id = when(is_multiline, ceil(col("seen") / 2)).otherwise(-col("line_no"))
    raw_line = when(col("has_return"), concat(text, lit("\r"))).otherwise(text)
    sorted_lines = sort_array(collect_list(struct("line_no", raw_line.alias("text"))))
    merged_df = multiline_df.groupBy("file_path", "file_name", record_id).agg(
        F.min("line_no").alias("line_no"),
        regexp_replace(array_join(sorted_lines["text"], "\n"), r"\r\z", "").alias(
            "line_text"
        ),
    )
    validated_df = fail_on_invalid_records(
        merged_df,
        text.contains("\n") & ~text.rlike(_VALID_QUOTING_PATTERN),
        "has a stray quote",
    )
    single_line_df = chunked_df.join(
        chunk_offsets_df, ["file_path", "stretch"], "left_anti"
    )
    columns = ["file_path", "file_name", "line_no", "line_text"]
    return materialize(
        single_line_df.select(columns).union(validated_df.select(columns))
    )


def fail_on_invalid_records(
    df: DataFrame, is_invalid: Column, reason: str
) -> DataFrame:
    """Add a lazy check that fails with the file and line of a record matching ``is_invalid``."""
    message = format_string(
        f"The record in %s at line %d {reason}", "file_name", "line_no"
    )
    return df.filter(when(is_invalid, raise_error(message)).isNull())


def format_delimited_line(fields: Sequence[Column]) -> Column:
    """Serialize fields as a delimited record, with nulls left empty and minimal quoting."""

    def format_field(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[;"\r\n]'), quoted).otherwise(coalesce(text, lit("")))

    line = concat_ws(";", *(format_field(field.cast("string")) for field in fields))
    return when(line == "", '""').otherwise(line)


def collect_header_names(lines_df: DataFrame, skip_rows: int) -> list[str]:
    """Return the distinct column names across all file headers, ordered by leftmost position."""
    headers_df = lines_df.filter(col("line_no") == skip_rows + 1)
    names_df = headers_df.select(posexplode(_fields()).alias("place", "name"))
    leftmost_df = names_df.groupBy(lower("name")).agg(F.min(struct("place", "name")))
    return [name for _, name in sorted(row[1] for row in leftmost_df.collect())]


def split_records(lines_df: DataFrame, skip_rows: int) -> DataFrame:
    """Split lines into a ``values`` array, null for empty lines and a file's first ``skip_rows``."""
    is_record = (col("line_no") > skip_rows) & (col("line_text") != "")
    values = when(is_record, transform(_fields(), null_if_missing))
    return with_columns_evaluated_once(lines_df, {"values": values})


def parse_records(
    lines_df: DataFrame, columns: Mapping[str, str], skip_rows: int
) -> DataFrame:
    """Parse each non-empty line after a file's header, which follows ``skip_rows`` lines.

    ``columns`` maps header names to the string columns appended to the input. A header may use
    either name, matched case-insensitively. Fields that are missing from the record or the header
    are null. ``too_many_fields`` flags malformed records with more fields than their header.
    """
    return parse_lines(lines_df, columns, skip_rows).dropna(subset=["too_many_fields"])


def parse_lines(
    lines_df: DataFrame, columns: Mapping[str, str], skip_rows: int
) -> DataFrame:
    """Parse like :func:`parse_records`, but keep non-record lines with a null ``too_many_fields``.

    The header is replicated to each chunk of its file, so a large file is spread across tasks.
    """
    file_key = "file_path" if "file_path" in lines_df.columns else "file_name"
    chunked_df = lines_df.withColumn("stretch", _line_chunk_id())
    header_line = F.max(when(col("line_no") == skip_rows + 1, col("line_text")))
    field_indices = [
        coalesce(_header_index(name), _header_index(column))
        for name, column in columns.items()
    ]
    layouts_df = (
        chunked_df.groupBy(file_key)
        .agg(header_line.alias("line_text"), collect_set("stretch").alias("stretches"))
        .withColumn("header", transform(_fields(), lower))
        .withColumns({"width": array_size("header"), "places": array(*field_indices)})
        .select(file_key, explode("stretches").alias("stretch"), "width", "places")
    )
    fields = [
        get("values", col("places")[index]).alias(column)
        for index, column in enumerate(columns.values())
    ]
    has_extra_fields = array_size("values") > coalesce("width", lit(1))
    records_df = split_records(
        chunked_df.join(layouts_df, [file_key, "stretch"], "left"), skip_rows + 1
    )
    return records_df.select(
        *lines_df.columns, has_extra_fields.alias("too_many_fields"), *fields
    )


def null_if_missing(value: Column) -> Column:
    """Replace any of the ``MISSING_VALUES`` markers with null."""
    return when(~value.isin(*MISSING_VALUES), value)


def _line_chunk_id() -> Column:
    return floor(col("line_no") / _STRETCH_LINES)


def _header_index(name: str) -> Column:
    return nullifzero(array_position("header", name.lower())).cast("int") - 1


def _fields() -> Column:
    line = col("line_text")
    raw_fields = regexp_extract_all(concat(line, lit(";")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ";")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
