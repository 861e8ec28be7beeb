"""Write Parquet and compute an aggregate over the rows in a single pass."""

from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

_PATIENCE_SECONDS = 10


def write_and_aggregate(
    df: DataFrame, path: str, aggregate: Column, partition_by: str | None = None
) -> Any:
    """Write a DataFrame to a new directory and return an aggregate computed over its rows.

    Spark delivers observed metrics as listener events, which it drops under load. To avoid
    blocking indefinitely, this falls back to aggregating the written files after a timeout.
    """
    observation = Observation()
    result_queue = SimpleQueue()
    df.observe(observation, aggregate.alias("value")).write.parquet(
        path, partitionBy=partition_by
    )
    Thread(
        target=lambda: result_queue.put(observation.get["value"]), daemon=True
    ).start()
    try:
        return result_queue.get(timeout=_PATIENCE_SECONDS)
    except Empty:
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(path)
            .agg(aggregate)
            .first()[0]
        )
