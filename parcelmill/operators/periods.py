"""Operators for validity periods, defined by inclusive ``start`` and ``end`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, datediff, explode, floor, when

from parcelmill.operators.joins import lookup_join


def label_islands(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each key's start dates to islands of overlapping or adjacent periods.

    Returns one row per key and ``start``, with the maximum ``end`` for that start date and the
    island's start date as ``stretch_start``. On the first row of each island after the first,
    ``gap_days`` is the length of the preceding gap. Periods are aggregated first, so the window
    processes one row per date regardless of how many periods a key has.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap = col("gap_days")
    island_start = when(gap.isNull() | (gap > 0), col("start"))
    return (
        periods.groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("gap_days", datediff("start", prev_max_end) - 1)
        .withColumn("stretch_start", F.max(island_start).over(window))
        .withColumn("gap_days", when(gap > 0, gap))
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent date periods for each key."""
    islands = label_islands(periods, keys).groupBy(
        *keys, col("stretch_start").alias("start")
    )
    return islands.agg(F.max("end").alias("end"))


def join_active_periods(
    periods: DataFrame, days: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each period to every distinct ``day`` with the same key that falls within it.

    All dates are yyyymmdd integers. Joining on the key alone would produce the cross product of a
    key's periods and days. Instead, days are collected into one array per year (at most 366
    elements) and only the matches are exploded into rows.
    """
    days_by_year = days.groupBy(*keys, floor(col("day") / 10_000).alias("_year")).agg(
        collect_set("day").alias("_days")
    )
    active_days = F.filter("_days", lambda day: day.between(col("start"), col("end")))
    return lookup_join(periods, days_by_year, keys).select(
        *periods.columns, explode(active_days).alias("day")
    )
