"""Lookup joins and anti joins that tolerate skewed join keys."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from parcelmill.functions.aggregates import approx_top_values, total, total_where

PACKED_KEY = "_key"

_NUM_SALT_BUCKETS = 64

# Bounds on the number of counters in a frequent-items sketch. The maximum is Spark's limit.
_FEWEST_COUNTERS, _MOST_COUNTERS = 2048, 1_000_000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and the result is the same as
    for a plain join. A lookup table within Spark's broadcast threshold needs no shuffle. For a
    larger one, fact rows with a hot key are salted by partition id so they stay distributed across
    tasks, and only the lookup rows for hot keys are replicated for each salt value.

    Detecting hot keys takes an extra scan of the fact table's key columns, so materialize
    expensive inputs first. Adaptive query execution alone is not enough: it does not optimize a
    skewed join when the lookup table is the direct output of an aggregation.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    on = list(on)
    if _fits_broadcast(lookup):
        return facts.join(lookup, on, how)
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common_types = facts.select(on).union(lookup.select(on)).dtypes
    key_hash = xxhash64(*(col(name).cast(dtype) for name, dtype in common_types))
    hot_keys = _find_hot_keys(facts, key_hash, num_partitions)
    if not hot_keys:
        return facts.join(lookup, on, how)
    # A retried task reads the same partition, so the salt is deterministic across retries.
    num_salts = when(key_hash.isin(hot_keys), num_partitions).otherwise(1)
    salted = facts.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def exclude_accounts(
    df: DataFrame, exclusions: DataFrame, key: str = "abrnr"
) -> DataFrame:
    """Drop rows whose key appears in ``exclusions``. Rows with a null key are kept."""
    return lookup_join(df, exclusions.select(key).distinct(), [key], "left_anti")


def exclude_aggregated(
    totals: DataFrame, exclusions: DataFrame, key: str = "abrnr"
) -> DataFrame:
    """Like :func:`exclude_accounts`, but for aggregated rows, which need no skew handling."""
    return totals.join(exclusions.select(key).distinct(), key, "left_anti")


def exclude_not_in(
    totals: DataFrame, exclusions: DataFrame, key: str = "abrnr"
) -> DataFrame:
    """Filter aggregated rows like SQL's ``NOT IN``.

    Rows with a null key are also dropped, unless ``exclusions`` has no non-null keys. This uses a
    plain anti join because Spark broadcasts a ``NOT IN`` subquery regardless of its size.
    """
    no_exclusions = ~exclusions.select(key).dropna().exists()
    return exclude_aggregated(
        totals.filter(col(key).isNotNull() | no_exclusions), exclusions, key
    )


def exclusion_counts(
    df: DataFrame, exclusions: DataFrame, drops_null: bool, key: str = "abrnr"
) -> DataFrame:
    """Return one row with the counts of input, excluded, dropped null-key and output rows.

    ``drops_null`` is true for :func:`exclude_not_in` and false for :func:`exclude_accounts`.
    """
    excluded_keys = exclusions.select(key).dropna()
    flagged_keys = excluded_keys.distinct().withColumn("listed", lit(True))
    counts = df.groupBy(key).count().join(flagged_keys, key, "left")
    is_dropped_null = (
        col(key).isNull() & excluded_keys.exists() if drops_null else lit(False)
    )
    totals = counts.withColumn("unkeyed", is_dropped_null).agg(
        total("count").alias("rows_in"),
        total_where(col("listed"), "count").alias("removed_listed"),
        total_where(col("unkeyed"), "count").alias("removed_null"),
    )
    num_removed = col("removed_listed") + col("removed_null")
    return totals.withColumn("rows_out", col("rows_in") - num_removed)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join two DataFrames that each have one row per key, treating null keys as equal."""
    return unpack_key(pack_key(left, on).join(pack_key(right, on), PACKED_KEY, how))


def pack_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the key columns with a ``PACKED_KEY`` struct for use as a null-safe join key.

    Unlike an ``eqNullSafe`` join, a join on a struct can share its shuffle with a ``groupBy`` on
    the same struct.
    """
    return df.withColumn(PACKED_KEY, struct(*keys)).drop(*keys)


def unpack_key(df: DataFrame) -> DataFrame:
    """Reverse :func:`pack_key`, placing the key columns first."""
    return df.select(f"{PACKED_KEY}.*", "*").drop(PACKED_KEY)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _find_hot_keys(df: DataFrame, key: Column, tasks: int) -> list:
    """Return the keys whose row count exceeds half the average number of rows per task.

    There are at most ``2 * tasks`` such keys, and the sketch is sized accordingly.
    """
    num_counters = min(max(24 * tasks, _FEWEST_COUNTERS), _MOST_COUNTERS)
    sketch = approx_top_values(
        "value", top=min(4 * tasks, num_counters), tracked=num_counters
    )
    # Merge sketches per bucket, since a single merge task would be slow for a very large table.
    bucket = spark_partition_id() % _NUM_SALT_BUCKETS
    bucket_stats = (
        df.select(key.alias("value"), bucket.alias("portion"))
        .groupBy("portion")
        .agg(F.count("*").alias("size"), sketch.alias("frequent"))
        .select(
            "size", F.filter("frequent", lambda x: x["count"] * 8 * tasks > col("size"))
        )
    )
    total_rows, counts = 0, Counter()
    for bucket_size, frequent_items in bucket_stats.collect():
        total_rows += bucket_size
        counts.update(dict(frequent_items))
    return [item for item, count in counts.items() if 2 * count * tasks > total_rows]
