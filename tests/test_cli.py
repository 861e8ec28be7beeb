"""Test the command-line interface."""

import json

import pytest

from parcelmill import Run, Settings
from parcelmill.cli import main
from parcelmill.queries import discover_queries
from parcelmill.sources.store import TableStore
from parcelmill.sources.tables import Sources
from parcelmill.streaming.announcements import LatestAnnouncement
from tests.helpers import rows

REFERENCE_DATE_ARGS = ["--reference-date", "2024-05-01"]


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_run_uses_product_and_product_codes_arguments(spark, tiny, tmp_path):
    codes_path = tmp_path / "codes.json"
    export_path = str(tmp_path / "export")
    codes_path.write_text(json.dumps({"price_lists": ["PB"]}))
    main(
        [
            *["run", "current_price_list", "--data", tiny, "--output", str(tmp_path)],
            *["--product", "Warenpost", "--product-codes", str(codes_path)],
            *["--run-name", "trial", "--export", export_path],
        ]
    )
    stored_df = TableStore(spark, f"{tmp_path}/warenpost/trial").read(
        "current_price_list"
    )
    assert rows(spark.read.parquet(export_path)) == rows(stored_df)
    assert {row.pl for row in stored_df.collect()} == {"", "PB"}


@pytest.mark.parametrize(
    ("operation", "table"),
    [("merge_partners", "merged_partners"), ("extract_scans", "scan_slices")],
)
def test_apply_is_idempotent(spark, tiny, tmp_path, operation, table):
    snapshots = []
    for _ in range(2):
        main(
            [
                "apply",
                operation,
                "--data",
                tiny,
                "--output",
                str(tmp_path),
                *REFERENCE_DATE_ARGS,
            ]
        )
        snapshots.append(rows(TableStore(spark, f"{tmp_path}/paket/adhoc").read(table)))
    assert snapshots[0] == snapshots[1] != []


def test_restore_does_not_trigger_rekeying(spark, tiny, tmp_path):
    common_args = ["--data", tiny, "--output", str(tmp_path), *REFERENCE_DATE_ARGS]
    with pytest.raises(FileNotFoundError, match="no backup"):
        main(["apply", "restore", *common_args])
    main(["run", "rekey_tables", *common_args])
    main(["apply", "restore", *common_args])
    store = TableStore(spark, f"{tmp_path}/paket/adhoc")
    assert store.read("cost_report_rv").columns == [
        *store.read("cost_report").columns,
        "ag_ekp",
    ]


def test_stream_processes_available_data_and_terminates(spark, tiny, tmp_path):
    announcements = Sources(spark, tiny)["announcements"]
    announcements.write.parquet(str(tmp_path / "inbox" / "announcements"))
    path_args = [
        "--data",
        tiny,
        "--inbox",
        str(tmp_path / "inbox"),
        "--output",
        str(tmp_path),
    ]
    main(["stream", "latest_announcement", *path_args])
    latest_df = LatestAnnouncement(
        Run(spark, tiny, Settings(output_dir=str(tmp_path)))
    ).result()
    valid_df = announcements.dropna(subset=["shipment_code", "load_dtm"])
    assert rows(latest_df, "shipment_code") == rows(
        valid_df.select("shipment_code").distinct()
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_query"], "Unknown query"),
        (["cost_report", "--product", "brief"], "Unknown product"),
        (["cost_report", "--reference-date", "2024-05-02"], "first of a month"),
        (["cost_report", "--resume"], "--output"),
        (["load_tables", "--source-url", "jdbc:none"], "reads files only"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, tiny, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", tiny])
    assert complaint in capsys.readouterr().err
