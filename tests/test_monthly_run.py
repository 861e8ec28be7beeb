"""Tests for the monthly run: input validation, resuming and table rekeying."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from parcelmill import GOODS_MAIL, PARCEL, Run, Settings
from parcelmill.functions.weights import WeightClasses
from parcelmill.plans.monthly import rekeying, stages
from parcelmill.sources.jdbc import DatabaseTarget, embedded_database
from parcelmill.sources.tables import Sources
from tests.helpers import failing, rows


@pytest.fixture
def settings(tmp_path):
    return Settings(run_name="may", output_dir=str(tmp_path / "out"))


def read_column_in_file_order(run, table, column):
    """Return a column's values ordered by Parquet file name, then by position in the file."""
    (folder,) = run.store.folders(table)
    files = sorted(Path(folder).glob("*.parquet"))
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


@pytest.mark.parametrize(
    ("choice", "complaint"),
    [
        ({"product": "brief"}, "Unknown product"),
        ({"reference_date": date(2024, 5, 15)}, "first of a month"),
        ({"run_name": "../other"}, "Run name"),
    ],
)
def test_rejects_invalid_settings(choice, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings(**choice)


def test_product_name_is_case_insensitive():
    assert Settings(product="Warenpost").product == GOODS_MAIL


def test_missing_source_table_or_column_fails_before_writing(
    spark, tiny, settings, tmp_path
):
    with pytest.raises(FileNotFoundError, match="is missing"):
        stages.run_refresh(Run(spark, str(tmp_path), settings))
    overrides = {"monthly_volume": Sources(spark, tiny)["monthly_volume"].drop("jahr")}
    with pytest.raises(ValueError, match="jahr"):
        stages.run_refresh(Run(spark, Sources(spark, tiny, overrides), settings))
    assert not Path(settings.output_dir).exists()


def test_failed_run_resumes_and_publishes_each_result_once(spark, tiny, settings):
    failing_sources = {"parcel_scans": failing(Sources(spark, tiny)["parcel_scans"])}
    with embedded_database(spark) as database:
        settings = replace(settings, resume=True, target=DatabaseTarget(database))
        with pytest.raises(Exception, match="stopped"):
            stages.run_refresh(
                Run(spark, Sources(spark, tiny, failing_sources), settings)
            )

        second_run = Run(spark, tiny, settings)
        stages.run_refresh(second_run)
        assert second_run.reused >= set(stages.COST_RESULTS)
        assert "parcel_weight_histogram" not in second_run.reused
        versions = [second_run.store.version(name) for name in stages.REFRESH_RESULTS]

        rerun = Run(spark, tiny, settings)
        stages.run_refresh(rerun)
        assert [
            rerun.store.version(name) for name in stages.REFRESH_RESULTS
        ] == versions
        for name in ("cost_report", "parcel_weight_histogram", "weight_distribution"):
            published = rows(rerun.target.read(name))
            assert (
                published
                == [(*row, rerun.batch) for row in rows(rerun.store.read(name))]
                != []
            )


@pytest.mark.parametrize(
    ("change", "reused"),
    [
        ({}, True),
        ({"resume": False}, False),
        ({"run_name": "other"}, False),
        ({"product": GOODS_MAIL}, False),
        ({"reference_date": date(2024, 6, 1)}, False),
        ({"weight_classes": WeightClasses((3, 30))}, False),
        ({"product": replace(PARCEL, price_lists=("L1",))}, False),
    ],
)
def test_result_is_reused_only_when_resuming_same_settings(
    spark, tiny, settings, change, reused
):
    Run(spark, tiny, settings).save("result", spark.range(1))
    next_run = Run(spark, tiny, replace(settings, **{"resume": True, **change}))
    assert next_run.save("result", spark.range(2)).count() == (1 if reused else 2)


def test_resuming_interrupted_rerun_rebuilds_stale_tables(spark, tiny, settings):
    completed_run = Run(spark, tiny, settings)
    for name in ("first", "second"):
        completed_run.save(name, spark.range(1))
    Run(spark, tiny, settings).save("first", spark.range(2))
    resumed = Run(spark, tiny, replace(settings, resume=True))
    assert [
        resumed.save(name, spark.range(2)).count() for name in ("first", "second")
    ] == [2, 2]
    assert resumed.reused == {"first"}


def test_tables_are_isolated_by_run_name(spark, tiny, settings):
    first_run = Run(spark, tiny, settings)
    first_run.save("result", spark.range(1))
    Run(spark, tiny, replace(settings, run_name="other")).save("result", spark.range(2))
    assert first_run.store.read("result").count() == 1


def test_restore_reverts_rekeying(spark, tiny, settings):
    run = Run(spark, tiny, settings)

    def read_tables(suffix=""):
        return [rows(run.store.read(name + suffix)) for name in rekeying.ACCOUNT_TABLES]

    rekeying.store_account_tables(run)
    originals = read_tables()
    rekeying.rekey_tables(run)
    rekeyed = read_tables()
    rekeying.rekey_tables(run)
    assert read_tables() == rekeyed != originals
    rekeying.restore_tables(run)
    assert (read_tables(), read_tables("_rv")) == (originals, rekeyed)


@pytest.mark.parametrize("rekeyed", [False, True])
def test_rejects_tables_from_different_reference_date(spark, tiny, settings, rekeyed):
    may_run = Run(spark, tiny, settings)
    may_run.save("price_conditions", may_run.sources["price_conditions"])
    if rekeyed:
        rekeying.rekey_tables(may_run, ["price_conditions"])
    july_run = Run(spark, tiny, replace(settings, reference_date=date(2023, 7, 1)))
    for step in (rekeying.store_account_tables, rekeying.rekey_tables):
        with pytest.raises(ValueError, match="2024-05-01"):
            step(july_run)
    assert not july_run.store.exists("cost_report")


def test_read_only_run_does_not_need_scratch_folder(spark, tiny, monkeypatch):
    monkeypatch.setattr("parcelmill.run.scratch_folder", pytest.fail)
    assert Run(spark, tiny).sources["parcel_scans"].count()
