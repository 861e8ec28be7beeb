"""Track the latest announcement per parcel from the announcement stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from parcelmill.run import Run
from parcelmill.sources.keyed import KeyedTable
from parcelmill.sources.scratch import materialize
from parcelmill.streaming.base import StreamJob


class LatestAnnouncement(StreamJob):
    """Maintain each parcel's latest announcement (timestamp and customer) and earliest timestamp.

    The table has one row for every parcel ever seen. It is partitioned by ``first_seen`` date, so
    a batch rewrites only today's partition and those it has updates for. Announcements with a null
    shipment code or timestamp are written to ``quarantine``, duplicates included.
    """

    name = "latest_announcement"
    quarantine = "unusable_announcements"
    inputs = ("announcements",)

    def __init__(self, run: Run):
        super().__init__(run)
        first_seen_day = unix_date("first_seen")
        self._latest = KeyedTable(
            run.store, self.name, ["shipment_code"], sliced_by=first_seen_day
        )

    def prepare(self, announcements: DataFrame) -> DataFrame:
        # Group an invalid announcement only with its duplicates in the same micro-batch.
        is_invalid = col("shipment_code").isNull() | col("load_dtm").isNull()
        invalid_key = when(is_invalid, struct("arrival", "load_dtm", "ekp_no")).alias(
            "unusable"
        )
        return (
            announcements.withColumn("arrival", self.arrival())
            .groupBy("shipment_code", invalid_key)
            .agg(
                F.max(struct("load_dtm", "ekp_no")).alias("latest"),
                F.min("load_dtm").alias("first_dtm"),
                F.min(to_date("arrival")).alias("first_seen"),
                count("*").alias("copies"),
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_valid = col("unusable").isNull()
        invalid_df = batch_df.filter(~is_valid).withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        rejected_df = invalid_df.select("shipment_code", "latest.*")
        if not (self.store.exists(self.quarantine) and rejected_df.isEmpty()):
            self.store.append(self.quarantine, rejected_df, part=str(batch_id))
        updates_df = batch_df.filter(is_valid).select(
            "shipment_code", "latest.*", "first_dtm", "first_seen"
        )
        self._latest.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self._latest.read().drop("first_seen")
