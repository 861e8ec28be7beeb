"""Column transformations that preserve every row and need no shuffle."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat_ws, inline, lit, struct
from pyspark.sql.types import DecimalType

from parcelmill.functions import as_column
from parcelmill.functions.text import normalize_code, strip


def select_and_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``mapping``, in order, and rename them."""
    return df.select([as_column(old).alias(new) for old, new in mapping.items()])


def select_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Select the columns whose name contains a match for the regular expression."""
    return df.select(
        [as_column(name) for name in df.columns if re.search(pattern, name)]
    )


def cast_columns(
    df: DataFrame, dtypes: Mapping[str, str], lenient: bool = False
) -> DataFrame:
    """Cast the given columns, skipping missing ones. If ``lenient``, invalid values become null."""
    casts = {
        name: (
            as_column(name).try_cast(dtype) if lenient else as_column(name).cast(dtype)
        )
        for name, dtype in dtypes.items()
        if name in df.columns
    }
    return df.withColumns(casts)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Spark inlines a column's expression into every filter that references it. It does not do this
    for generator output, so the columns are wrapped in a generator that emits one row per input row.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [as_column(name) for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(struct_col)))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the final step before output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return cast_columns(df, dict.fromkeys(decimal_cols, "double"))


def trim_all(df: DataFrame) -> DataFrame:
    """Cast every column to string and trim leading and trailing whitespace."""
    return df.select(
        [strip(as_column(name).cast("string")).alias(name) for name in df.columns]
    )


def normalize_codes(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Zero-pad code columns to their widths. Empty and all-zero codes become a single blank."""
    return df.withColumns(
        {name: normalize_code(name, width) for name, width in widths.items()}
    )


def add_identifier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``identifier`` by concatenating the columns with hyphens. Nulls become empty strings."""
    parts = [coalesce(as_column(name).cast("string"), lit("")) for name in columns]
    return df.withColumn("identifier", concat_ws("-", *parts))
