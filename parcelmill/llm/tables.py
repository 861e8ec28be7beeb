"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, struct, to_json

from parcelmill.sources.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, clean up its shuffle files, and read it back."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result with :func:`settle`, then drop its scratch tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(df.sparkSession):
            return outer_context.run(settle, step(df, *args, **kwargs))

    return wrapper


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the maximum ``value`` for each key.

    If there are no duplicates, only the key column is shuffled.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    packed_df = non_null_df.select(key, value, struct("*").alias("row"))
    max_row = max_by("row", struct(value, to_json("row")))
    return packed_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the columns that Python tasks expect: a long ``doc_id`` and a non-null ``text``.

    Also lowers the session's Arrow batch size unless one is already configured. Spark's default is
    far larger than the chunks that tasks process, and each batch is held in both the JVM and the
    Python worker.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"))


def filter_by_id(docs: DataFrame, lookup_df: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the documents whose ``doc_id`` appears in the materialized ``lookup_df``.

    Up to a million ids are broadcast to avoid shuffling the texts.
    """
    ids_df = lookup_df.select("doc_id")
    right_df = broadcast(ids_df) if ids_df.count() <= _BROADCAST_IDS else ids_df
    return docs.join(
        right_df,
        docs["doc_id"] == right_df["doc_id"],
        "left_semi" if keep else "left_anti",
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the other columns in ``row`` to avoid name collisions."""
    row = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))


def unpack_rows(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Reverse :func:`pack_rows`, setting ``text`` and any additional columns from ``columns``."""
    row = col("row")
    for name in columns:
        row = row.withField(name, col(name))
    values_df = packed_df.select(
        "row", *(value.alias(name) for name, value in columns.items())
    )
    return values_df.select(row.alias("row")).select("row.*")
