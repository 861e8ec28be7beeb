"""Read and write tables by path, inferring the format from the file extension."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from parcelmill.functions import as_column
from parcelmill.session import run_concurrently
from parcelmill.sources import delimited
from parcelmill.sources.filesystem import FileSystem


def read_table(
    spark: SparkSession, path: str, skip_rows: int = 0, header: bool = True
) -> DataFrame:
    """Read a ``.parquet`` table, or a ``.csv`` or ``.txt`` table via :func:`read_text_table`."""
    path = _normalize_table_path(path)
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"There is no table at {path}")
    if path.lower().endswith(".parquet"):
        return spark.read.parquet(path)
    return read_text_table(spark, path, skip_rows, header)


def read_tables(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read multiple tables concurrently and return them keyed by name."""
    tables = run_concurrently(
        spark, *(partial(read_table, spark, path) for path in paths.values())
    )
    return dict(zip(paths, tables))


def read_text_table(
    spark: SparkSession, path: str, skip_rows: int = 0, header: bool = True
) -> DataFrame:
    """Read semicolon-delimited files as strings, preserving leading zeros and decimal commas.

    The first ``skip_rows`` lines of each file are skipped. Files are unioned by header name;
    without a header, columns are named by position. Quoted fields may contain line breaks.
    Reading fails if a record has more fields than its header.
    """
    lines_df = delimited.merge_multiline_records(
        delimited.read_lines(spark, path), skip_rows
    )
    return (
        _parse_by_header(lines_df, skip_rows)
        if header
        else _parse_by_position(lines_df, skip_rows)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write a table in a format that other tools can read, replacing any table at the path.

    The output is a directory of Parquet files, or of semicolon-delimited files with a header each.
    """
    path = _normalize_table_path(path)
    spark = df.sparkSession
    with FileSystem(spark, path).replacing(path) as staging_path:
        if path.lower().endswith(".parquet"):
            df.write.parquet(staging_path)
        else:
            _format_lines_with_header(df).write.option("maxRecordsPerFile", 0).text(
                staging_path, lineSep="\n"
            )
    spark.catalog.refreshByPath(path)


def _normalize_table_path(path: str) -> str:
    path = str(path).rstrip("/")
    if not path.lower().endswith((".parquet", *delimited.TEXT_FILE_SUFFIXES)):
        raise ValueError(
            f"Cannot tell the format of {path}; expected .parquet, .csv or .txt"
        )
    return path if "/" in path else f"./{path}"


def _format_lines_with_header(df: DataFrame) -> DataFrame:
    """Format rows as lines, with a header per partition because each task writes one file."""
    header = delimited.format_delimited_line([lit(name) for name in df.columns])
    if df.isEmpty():
        return df.sparkSession.range(1, numPartitions=1).select(header)
    is_first_in_partition = monotonically_increasing_id() % (1 << 33) == 0
    record = delimited.format_delimited_line([as_column(name) for name in df.columns])
    return df.select(
        concat_ws("\n", when(is_first_in_partition, header), record).alias("line")
    )


def _parse_by_header(lines_df: DataFrame, skip_rows: int) -> DataFrame:
    header_names = delimited.collect_header_names(lines_df, skip_rows)
    column_mapping = {name: f"field_{index}" for index, name in enumerate(header_names)}
    records_df = delimited.parse_records(lines_df, column_mapping, skip_rows)
    validated_df = delimited.fail_on_invalid_records(
        records_df, col("too_many_fields"), "has too many fields"
    )
    return validated_df.select(*column_mapping.values()).toDF(*header_names)


def _parse_by_position(lines_df: DataFrame, skip_rows: int) -> DataFrame:
    records_df = delimited.split_records(lines_df, skip_rows).dropna(subset=["values"])
    num_columns = records_df.agg(F.max(size("values"))).first()[0] or 0
    return records_df.select(
        [get("values", index).alias(f"_c{index}") for index in range(num_columns)]
    )
