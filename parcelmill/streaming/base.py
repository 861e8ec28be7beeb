"""Shared source, checkpoint and sink handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from parcelmill.run import Run
from parcelmill.session import ROCKSDB_STATE_STORE_CONFIG, with_defaults
from parcelmill.sources.scratch import scratch_scope
from parcelmill.sources.tables import SCHEMAS


class StreamJob(ABC):
    """Base class for jobs that merge streaming ``inputs`` into a run's stored tables.

    The checkpoint is stored alongside the tables because neither is usable without the other.
    """

    name: str
    inputs: Sequence[str]

    def __init__(self, run: Run):
        self.store = run.store

    def file_streams(
        self, inbox: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Return a file stream for each ``<inbox>/<input>``. Files must arrive atomically."""
        return [
            self.read_files(self.reader(files_per_batch), name, f"{inbox}/{name}")
            for name in self.inputs
        ]

    def reader(self, files_per_batch: int | None = None) -> DataStreamReader:
        """Return a stream reader that recursively reads all files in a folder."""
        # By default, Spark ignores files more than a week older than the newest one.
        options = {"maxFileAge": "36500d", "recursiveFileLookup": True}
        if files_per_batch:
            options["maxFilesPerTrigger"] = files_per_batch
        return self.store.spark.readStream.options(**options)

    def read_files(self, reader: DataStreamReader, name: str, folder: str) -> DataFrame:
        """Read an input's Parquet files using the declared schema of source table ``name``."""
        return reader.schema(SCHEMAS[name]).parquet(folder)

    def start(self, *streams: DataFrame, every: str = "0 seconds") -> StreamingQuery:
        """Start the streaming query with trigger interval ``every``. It runs until stopped.

        State is stored in RocksDB unless the session or an existing checkpoint specifies another
        state store provider.
        """
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/_checkpoints/{self.name}")
            .foreachBatch(self._merge_and_tidy)
            .trigger(processingTime=every)
        )
        # A streaming query copies the session config when it starts.
        with with_defaults(streams[0].sparkSession, ROCKSDB_STATE_STORE_CONFIG):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last stop and return the result."""
        query = self.start(*streams)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def arrival(self) -> Column:
        """Return the micro-batch timestamp, which Spark reuses when it replays a batch."""
        return current_timestamp()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``merge``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of prepared rows into the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _merge_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.store.spark):
            self.merge(batch_df, batch_id)
