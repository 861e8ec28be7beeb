"""Tests for the streaming jobs with late data, duplicates and mid-batch failures."""

import os
import re
import time
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from parcelmill.plans.weights.attribution import (
    attribute_parcels,
    select_in_scope_parcels,
    get_weight_months,
)
from parcelmill.sources.store import TableStore
from parcelmill.sources.tables import Sources
from parcelmill.streaming.announcements import LatestAnnouncement
from parcelmill.streaming.prices import LatestConditions
from parcelmill.streaming.volumes import AccountHorizons
from parcelmill.streaming.weights import DailyWeightClasses, ParcelAttribution
from tests.helpers import LARGE_DATA_CONFIG, configured, executed_plans, rows

MAY, MARCH_5 = date(2024, 5, 1), date(2024, 3, 5)
LABEL, ANNOUNCER = 5000000001, 6000000002
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def deliver(frame, inbox):
    """Return a function that writes rows as one Parquet file to a table's input directory."""

    def write(table, *new_rows):
        frame(table, *new_rows).coalesce(1).write.mode("append").parquet(
            str(inbox / table)
        )

    return write


@pytest.fixture
def catch_up(inbox):
    """Return a function that runs a job from its checkpoint and collects its stored rows.

    The job processes all available input before the rows are read.
    """

    def run(job, *columns):
        result_df = job.catch_up(*job.file_streams(inbox))
        return rows(job.store.read(job.name), *(columns or result_df.columns))

    return run


@pytest.fixture
def stop_after_write(catch_up, monkeypatch):
    """Return a function that fails a job after its n-th table write or completed merge.

    The failure is injected before Spark commits the micro-batch.
    """

    def run(fail_after, job):
        write_results = []

        def inject_failure(write):
            def wrapper(*args, **kwargs):
                write_results.append(write(*args, **kwargs))
                if len(write_results) == fail_after:
                    raise InterruptedError

            return wrapper

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableStore, "append", inject_failure(TableStore.append))
            patch.setattr(
                TableStore, "replace_slices", inject_failure(TableStore.replace_slices)
            )
            patch.setattr(job, "merge", inject_failure(job.merge))
            catch_up(job)

    return run


@pytest.fixture
def plain_session(spark):
    """Yield the session with no state store provider set, like a caller-supplied session."""
    original_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY)
    spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    yield spark
    spark.conf.set(STATE_STORE_PROVIDER_KEY, original_provider)


@pytest.fixture
def progress_of(inbox):
    """Return a function that runs a job on all available input and returns its progress reports."""

    def run(job):
        query = job.start(*job.file_streams(inbox))
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query.recentProgress

    return run


def uses_rocksdb_state_store(progress):
    return "rocksdbSstFileSize" in progress.stateOperators[0].customMetrics


def scan(code, day=MARCH_5, weight=1, loaded=MAY):
    return code, day, weight, LABEL, "01", None, loaded


@pytest.mark.parametrize("writes", [1, 2])
def test_redelivered_scan_is_deduplicated(
    run_over, deliver, catch_up, stop_after_write, writes
):
    deliver("parcel_scans", scan("a"), scan(None))
    catch_up(DailyWeightClasses(run_over()))
    deliver(
        "parcel_scans",
        scan("a", loaded=date(2024, 9, 1)),
        scan(None),
        scan("a", weight=2),
    )
    stop_after_write(writes, DailyWeightClasses(run_over()))
    assert catch_up(DailyWeightClasses(run_over())) == [
        (MARCH_5, "01", 4, 2, 1, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize("writes", [1, 2])
def test_late_rows_in_either_stream_update_totals(
    run_over, deliver, catch_up, stop_after_write, writes
):
    job = ParcelAttribution(run_over())
    deliver("parcel_scans", scan("a"))
    deliver("announcements", ("b", datetime(2024, 3, 1), 7))
    assert catch_up(job) == [(202403, str(LABEL), 1, 1, 0)]

    deliver("announcements", ("a", datetime(2024, 2, 1), ANNOUNCER))
    stop_after_write(writes, job)
    assert catch_up(job) == [(202403, str(ANNOUNCER), 1, 1, 1)]

    newer_scan = scan("a", date(2024, 3, 6), 3)
    older_scan = scan("a", date(2024, 3, 1), 9)
    deliver("parcel_scans", newer_scan, older_scan, scan("b"))
    assert catch_up(job) == [(202403, str(ANNOUNCER), 1, 3, 1)]


@pytest.mark.parametrize("job_type", [DailyWeightClasses, ParcelAttribution])
def test_micro_batch_does_not_read_or_shuffle_historical_parcels(
    spark, run_over, deliver, catch_up, inbox, job_type
):
    job = job_type(run_over())
    deliver("parcel_scans", *[scan(f"old {n}") for n in range(500)])
    deliver("announcements")
    with configured(spark, LARGE_DATA_CONFIG):
        catch_up(job)
        deliver("parcel_scans", scan("old 7", date(2024, 3, 6), weight=3))
        with executed_plans(spark) as plans:
            query = job.start(*job.file_streams(inbox))
            query.processAllAvailable()
            query.stop()
    # The input is the late scan plus, at most, the receipt record written for it.
    assert sum(progress.numInputRows for progress in query.recentProgress) <= 2
    scanned_tables = re.findall(
        rf"Location: .*{job.store.root}/([a-z]\w+)/", "".join(plans)
    )
    assert set(scanned_tables) == {job.name}
    total_weight = job.result().agg(F.sum("gewicht_sum")).first()[0]
    assert total_weight == (502 if job_type is ParcelAttribution else 503)


@pytest.mark.parametrize(
    "job_type", [LatestAnnouncement, DailyWeightClasses, ParcelAttribution]
)
def test_state_store_defaults_to_rocksdb(
    plain_session, run_over, deliver, progress_of, job_type
):
    deliver("parcel_scans", scan("a"))
    deliver("announcements", ("a", datetime(2024, 3, 1), ANNOUNCER))
    assert uses_rocksdb_state_store(progress_of(job_type(run_over()))[0])
    assert plain_session.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_configured_state_store_is_used_and_retained_on_restart(
    plain_session, run_over, deliver, progress_of
):
    job = LatestAnnouncement(run_over())
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    plain_session.conf.set(STATE_STORE_PROVIDER_KEY, HDFS_STATE_STORE_PROVIDER)
    deliver("announcements", ("a", late, 1))
    assert not uses_rocksdb_state_store(progress_of(job)[0])
    plain_session.conf.unset(STATE_STORE_PROVIDER_KEY)
    deliver("announcements", ("a", early, 2))
    assert not uses_rocksdb_state_store(progress_of(job)[0])
    assert rows(job.result()) == [("a", late, 1, early)]


def test_parcel_with_one_scan_and_announcement_is_not_reread(
    run_over, deliver, progress_of
):
    job = ParcelAttribution(run_over())
    codes = [f"code {n}" for n in range(20)]
    deliver("parcel_scans", *map(scan, codes))
    deliver("announcements")
    assert sum(progress.numInputRows for progress in progress_of(job)) == 20
    deliver(
        "announcements", *[(code, datetime(2024, 3, 1), ANNOUNCER) for code in codes]
    )
    assert sum(progress.numInputRows for progress in progress_of(job)) == 20
    assert rows(job.result()) == [(202403, str(ANNOUNCER), 20, 20, 20)]


@pytest.mark.parametrize("hours", [(1, 2, 3), (3, 1, 2)])
def test_parcels_count_once_for_any_row_order_or_arrival_time(
    run_over, deliver, catch_up, hours
):
    job = ParcelAttribution(run_over())
    announcers = {1: ANNOUNCER, 2: None}
    # All sequences of three batches, each with no row (0), an older row (1) or a newer row (2).
    sequences = list(product(range(3), repeat=3))
    parcels = {str(pair): pair for pair in product(sequences, sequences)}
    for i, hour in enumerate(hours):
        job.arrival = partial(lit, datetime(2024, 5, 1, hour))
        scanned, announced = (
            [
                (code, pair[stream][i])
                for code, pair in parcels.items()
                if pair[stream][i]
            ]
            for stream in (0, 1)
        )
        deliver(
            "parcel_scans", *[scan(c, date(2024, 3, day), day) for c, day in scanned]
        )
        deliver(
            "announcements",
            *[(c, datetime(2024, 3, d), announcers[d]) for c, d in announced],
        )
        latest = [
            (max(scans[: i + 1]), max(days[: i + 1]))
            for scans, days in parcels.values()
        ]
        label_weights = [
            weight for weight, day in latest if weight and not announcers.get(day)
        ]
        reattributed = [
            weight for weight, day in latest if weight and announcers.get(day)
        ]
        assert catch_up(job) == [
            (202403, str(LABEL), len(label_weights), sum(label_weights), 0),
            (
                202403,
                str(ANNOUNCER),
                len(reattributed),
                sum(reattributed),
                len(reattributed),
            ),
        ]


def test_micro_batch_rewrites_only_affected_daily_partitions(
    run_over, deliver, catch_up
):
    job = LatestAnnouncement(run_over())
    folder_snapshots = []
    for day, codes in enumerate(["a", "b", "bc"], start=1):
        job.arrival = partial(lit, datetime(2024, 1, day, 12))
        deliver(
            "announcements", *[(code, datetime(2024, 1, day), day) for code in codes]
        )
        stored_rows = catch_up(job, "shipment_code", "ekp_no")
        folder_snapshots.append(set(job.store.folders(job.name)))
    assert stored_rows == [("a", 1), ("b", 3), ("c", 3)]
    assert folder_snapshots[1] & folder_snapshots[2] == folder_snapshots[0]


def test_streaming_result_matches_monthly_batch_job(
    spark, run_over, awkward_tables, inbox
):
    sources = Sources(spark, awkward_tables)
    job = ParcelAttribution(run_over())
    for table in job.inputs:
        sources[table].repartition(10).write.parquet(str(inbox / table))
    streamed_df = job.catch_up(*job.file_streams(inbox, files_per_batch=1))

    months = get_weight_months(MAY)
    scans_df = sources["parcel_scans"].dropna(subset=["sendungs_code"])
    parcels_df = select_in_scope_parcels(
        attribute_parcels(scans_df, sources["announcements"], months)
    )
    agg_exprs = [count("*"), F.sum("gewicht"), count("announced_ekp")]
    expected_df = parcels_df.groupBy("monat", "ekpnr").agg(*agg_exprs)
    assert rows(streamed_df.filter(col("monat").isin(months))) == rows(expected_df)


def test_older_announcement_updates_only_first_seen(
    run_over, deliver, catch_up, stop_after_write
):
    job = LatestAnnouncement(run_over())
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    invalid_row = (None, late, 1)
    deliver("announcements", ("a", late, None), invalid_row)
    catch_up(job)
    deliver("announcements", ("a", early, ANNOUNCER), ("a", None, 2), invalid_row)
    stop_after_write(1, job)
    assert catch_up(job) == [("a", late, None, early)]
    assert rows(job.store.read(job.quarantine)) == [
        invalid_row,
        invalid_row,
        ("a", None, 2),
    ]


def test_running_job_ingests_new_files(run_over, deliver, inbox):
    job = LatestAnnouncement(run_over())
    event_time = datetime(2024, 1, 1)
    deliver("announcements", ("a", event_time, 1))
    query = job.start(*job.file_streams(inbox), every="100 milliseconds")
    try:
        query.processAllAvailable()
        deliver("announcements", ("b", event_time, 2))
        deadline = time.monotonic() + 60
        while job.result().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result(), "shipment_code") == [("a",), ("b",)]


def test_counts_duplicate_rows_but_not_batch_replays(
    run_over, deliver, catch_up, stop_after_write
):
    job = AccountHorizons(run_over(account_lists=[("listed0101", None, "small")]))
    april_row = ("a", "01", "01", 2024, 4, 2, 10)
    deliver("monthly_volume", april_row, ("listed", *april_row[1:]))
    catch_up(job)
    deliver("monthly_volume", april_row)
    stop_after_write(1, job)
    deliver("monthly_volume", ("a", "01", "01", 2023, 11, None, -5))
    assert catch_up(job) == [("a0101", 20, 20, 15, 15, 15, 40, 202404)]


def test_latest_price_survives_late_or_duplicate_files(
    run_over, inbox, catch_up, stop_after_write
):
    def write_price_file(path, *amounts):
        # Synthetic file whose last record is deliberately malformed.
        records = [f"1;1;1;{amount}" for amount in (*amounts, "broken")]
        file = inbox / "price_files" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(["", "", "Auftr.geb.;Verf.;Teiln.;Betrag", *records]))
        return file

    job = LatestConditions(run_over())
    write_price_file("2.csv", "2,00", "2,50")
    catch_up(job)
    write_price_file("again/2.csv", "2,00", "2,50")
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(write_price_file("1.csv", "1,00", "1,10", "1,20"), (old_mtime, old_mtime))
    stop_after_write(1, job)
    assert catch_up(job, "file_name", "line_no", "betrag") == [
        ("2.csv", 5, Decimal("2.50"))
    ]
    assert rows(job.quarantine.read(), "file_name", "line_no") == [
        ("1.csv", 7),
        ("2.csv", 6),
    ]
