"""Track the latest price conditions from a stream of price files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from parcelmill.operators.rows import latest_per_key
from parcelmill.plans.prices import extract
from parcelmill.run import Run
from parcelmill.sources.delimited import add_line_numbers, read_text_splits
from parcelmill.sources.keyed import KeyedTable
from parcelmill.sources.scratch import materialize
from parcelmill.streaming.base import StreamJob

_CONDITION_KEYS = ["abrnr", "pl", "material"]


class LatestConditions(StreamJob):
    """Maintain the latest record for each account, price list and material.

    Files are ordered by name rather than arrival time, so a late or redelivered file cannot
    overwrite newer records. Rejected lines are deduplicated and stored in ``quarantine``.
    """

    name = "newest_conditions"
    inputs = ("price_files",)

    def __init__(self, run: Run):
        super().__init__(run)
        deduplicate_lines = partial(latest_per_key, keys=extract.LINE_KEYS, order=[])
        keep_latest = partial(
            latest_per_key, keys=_CONDITION_KEYS, order=extract.LINE_KEYS
        )
        self.quarantine = KeyedTable(
            run.store, "rejected_deliveries", extract.LINE_KEYS, deduplicate_lines
        )
        self._conditions = KeyedTable(
            run.store, self.name, _CONDITION_KEYS, keep_latest
        )

    def read_files(self, reader: DataStreamReader, name: str, folder: str) -> DataFrame:
        return read_text_splits(reader, folder)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(extract.validate_records(add_line_numbers(batch_df)))
        columns = [
            *_CONDITION_KEYS,
            *extract.LINE_KEYS,
            "betrag",
            *extract.DATE_COLUMNS,
        ]
        self.quarantine.upsert(extract.select_rejected_records(validated_df), batch_id)
        self._conditions.upsert(
            extract.select_accepted_records(validated_df).select(columns), batch_id
        )

    def result(self) -> DataFrame:
        return self._conditions.read()
