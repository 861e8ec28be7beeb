"""Targets for publishing final results to downstream systems."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelmill.sources.store import TableStore

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_name"


class Target(ABC):
    """Append-only tables with atomic, idempotent batch writes.

    Each row is tagged with ``batch_name``, which distinguishes products, months and correction
    runs. The column is omitted when writing to an existing table that was created without it.
    """

    def append(
        self,
        table: str,
        df: DataFrame,
        batch: str,
        columns: Sequence[str] | None = None,
    ) -> int:
        """Append ``df``, optionally only ``columns``, and return the number of rows written.

        The write is skipped if ``df`` is empty or the table already has a batch with this name.
        """
        if self.holds(table, batch):
            log.warning(
                "Batch %s is already in %s and is not published again", batch, table
            )
            return 0
        if df.isEmpty():
            log.warning("Batch %s for %s is empty and is not published", batch, table)
            return 0
        output_df = df.select(*columns) if columns else df
        target_columns = self.columns(table)
        if not target_columns or BATCH_COLUMN in target_columns:
            output_df = output_df.withColumn(BATCH_COLUMN, lit(batch))
        row_count = self._append(table, output_df, batch)
        log.info("Appended %d rows to %s", row_count, table)
        return row_count

    def read_batch(self, table: str, batch: str) -> DataFrame:
        """Read the rows of one batch, without the batch name column."""
        return self.read(table).filter(col(BATCH_COLUMN) == batch).drop(BATCH_COLUMN)

    @abstractmethod
    def columns(self, table: str) -> list[str]:
        """Return the table's column names, or an empty list if it does not exist."""

    @abstractmethod
    def holds(self, table: str, batch: str) -> bool:
        """Return whether the batch has already been appended to the table."""

    @abstractmethod
    def count(self, table: str) -> int:
        """Return the table's row count, or 0 if nothing has been published to it."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""

    @abstractmethod
    def _append(self, table: str, df: DataFrame, batch: str) -> int:
        """Atomically append the rows and record the batch, then return the row count."""


class FolderTarget(Target):
    """Target tables stored as Parquet in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder)

    def columns(self, table: str) -> list[str]:
        return self._store.version(table).schema.names

    def holds(self, table: str, batch: str) -> bool:
        return batch in self._store.version(table).parts

    def count(self, table: str) -> int:
        return self._store.version(table).rows

    def read(self, table: str) -> DataFrame:
        return self._store.read(table)

    def _append(self, table: str, df: DataFrame, batch: str) -> int:
        return self._store.append(table, df, part=batch)
