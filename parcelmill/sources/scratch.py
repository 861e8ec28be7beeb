"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import RLock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from parcelmill.sources.filesystem import FileSystem
from parcelmill.sources.parquet import write_and_aggregate

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = RLock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """A new, unused path below the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_scratch_root(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized inside the block on exit."""
    root = _get_scratch_root(spark)
    with FileSystem(spark, root).temporary_folder(root) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage, avoids recomputation and gives Spark accurate size statistics.
    """
    path = _new_table_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """:func:`materialize` a DataFrame and compute an aggregate over it during the write."""
    path = _new_table_folder(df.sparkSession)
    value = write_and_aggregate(df, path, aggregate)
    return df.sparkSession.read.schema(df.schema).parquet(path), value


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that its partitioning and row order are stable across reads."""
    sc = df.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_get_shared_folder(df.sparkSession))
    return df.checkpoint()


def _new_table_folder(spark: SparkSession) -> str:
    return f"{_scope_folder.get() or _get_scratch_root(spark)}/{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    return f"{_get_shared_folder(spark)}/parcelmill"


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    with _setup_lock:
        return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary directory for local mode that lasts until the process exits."""
    return tempfile.TemporaryDirectory(prefix="parcelmill-", ignore_cleanup_errors=True)
