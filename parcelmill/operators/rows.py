"""Deduplication, top-N, sampling and unions. Rows are reduced map-side before any shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, struct, xxhash64

from parcelmill.functions import as_column


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by the ``order`` columns descending, nulls last.

    The remaining columns break ties in the same way, so the result does not depend on input order.
    Null is treated as a regular key value.
    """
    sort_cols = [*order, *(name for name in df.columns if name not in (*keys, *order))]
    latest = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, numbered in ``rank_no``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= count)


def best_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. Use this when ``order`` mixes sort directions."""
    return top_n_per_key(df, keys, order, 1).drop("rank_no")


def top_n_rows(df: DataFrame, order: Sequence[Column], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows by ``order``, numbered in ``row_no``, without a full sort."""
    top_rows = df.orderBy(*order).limit(count)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )


def sample_rows(df: DataFrame, count: int = 5, seed: int = 42) -> DataFrame:
    """Return a deterministic sample that depends on the seed and the data, not on partitioning.

    The rows with the lowest seeded hash are selected, so duplicate rows are sampled together.
    """
    columns = [as_column(name) for name in df.columns]
    row_hash = xxhash64(lit(seed), *columns, *(column.isNull() for column in columns))
    return (
        df.withColumn("_lot", row_hash)
        .orderBy("_lot", *columns)
        .limit(count)
        .drop("_lot")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Like :func:`union_all`, but prepend a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def values_to_df(spark: SparkSession, column: str, values: Sequence) -> DataFrame:
    """Build a single-column DataFrame from a few literals, so empty groups can get a row."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
