"""Stored tables with a unique key and upsert support."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from parcelmill.sources.scratch import materialize_with
from parcelmill.sources.store import TableStore

_NUM_HASH_BUCKETS = 16
_MAX_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per distinct value of ``keys``, including nulls.

    ``combine`` aggregates all rows of a key into one and must preserve the schema, like a grouped
    ``max`` or ``sum``. Without it, a batch must have one row per key, which overwrites the stored
    row.

    An upsert rewrites only the partitions affected by its batch. ``sliced_by`` is the partition
    expression: a non-null number that never changes for a given key. It defaults to a hash of the
    keys. Tables that grow over time should be partitioned by time.
    """

    store: TableStore
    name: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    sliced_by: Column | None = None

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically upsert rows into the table. The input is evaluated exactly once.

        Streaming queries pass their increasing ``batch_id``, so a batch replayed after a restart
        is ignored.
        """
        last_batch_id = self.store.note(self.name).get("batch", -1)
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.name} is at batch {last_batch_id} and cannot go back to {batch_id}"
            )
        partition_expr = self._slice()
        metadata = {"batch": batch_id}
        # Spark commits streaming state as a batch is read, so even a replayed batch must be read.
        updates_df, (num_updates, partitions) = materialize_with(
            self.combine(df) if self.combine else df,
            struct(count("*"), collect_set(partition_expr)),
        )
        if not self.store.exists(self.name):
            self.store.create(self.name, updates_df.schema)
        if num_updates and batch_id > last_batch_id:
            merged_df = self._merged(
                self.store.read(self.name, set(map(str, partitions))),
                updates_df,
                num_updates,
            )
            self.store.replace_slices(
                self.name, merged_df, partition_expr, partitions, metadata
            )

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.store.read(self.name)

    def _slice(self) -> Column:
        if self.sliced_by is not None:
            return self.sliced_by
        return pmod(xxhash64(*self.keys), lit(_NUM_HASH_BUCKETS))

    def _merged(
        self, existing_df: DataFrame, updates_df: DataFrame, num_updates: int
    ) -> DataFrame:
        """Merge updates into the existing rows.

        Unless the batch is too large, its keys are broadcast to avoid shuffling unmatched rows.
        """
        join_key = struct(*self.keys)
        update_keys_df = updates_df.select(join_key.alias("_arrived"))
        update_keys_df = (
            broadcast(update_keys_df)
            if num_updates <= _MAX_BROADCAST_KEYS
            else update_keys_df
        )
        if self.combine:
            matched_df = existing_df.join(
                update_keys_df, join_key == col("_arrived"), "left_semi"
            )
            updates_df = self.combine(matched_df.unionByName(updates_df))
        return existing_df.join(
            update_keys_df, join_key == col("_arrived"), "left_anti"
        ).unionByName(updates_df)
