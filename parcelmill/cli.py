"""The command line: list the queries, run one, update a run's tables or start a streaming job."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from parcelmill.functions.weights import WeightClasses
from parcelmill.operations import OPERATIONS
from parcelmill.products import get_product
from parcelmill.queries import discover_queries
from parcelmill.run import Run
from parcelmill.session import build_session
from parcelmill.settings import DEFAULT_SETTINGS, Settings
from parcelmill.sources.jdbc import Database, DatabaseTarget
from parcelmill.sources.scratch import scratch_scope
from parcelmill.streaming.announcements import LatestAnnouncement
from parcelmill.streaming.prices import LatestConditions
from parcelmill.streaming.volumes import AccountHorizons
from parcelmill.streaming.weights import DailyWeightClasses, ParcelAttribution

STREAMING_JOBS = {
    job.name: job
    for job in (
        AccountHorizons,
        DailyWeightClasses,
        LatestAnnouncement,
        LatestConditions,
        ParcelAttribution,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:31} {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        settings = _build_settings(options)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelmill").setLevel(logging.INFO)
    spark = build_session(options.master)
    options.action(spark, options, _configure_connections(spark, options, settings))


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add = common_parser.add_argument
    add("--data", required=True, help="folder of the source tables")
    add(
        "--reference-date",
        type=date.fromisoformat,
        help="the first of this month if left out",
    )
    add(
        "--run-name",
        default=DEFAULT_SETTINGS.run_name,
        help="name that results are stored under",
    )
    add("--product", default=DEFAULT_SETTINGS.product.name, help="paket or warenpost")
    add(
        "--product-codes", type=Path, help="JSON file with the product's own code lists"
    )
    add(
        "--weight-edges",
        type=float,
        nargs="+",
        default=DEFAULT_SETTINGS.weight_classes.edges,
    )
    add(
        "--source-url",
        help="JDBC URL of the warehouse; all sources are files if left out",
    )
    add(
        "--source-properties",
        type=Path,
        help="JSON file with the JDBC user, password and so on",
    )
    add("--master", help="Spark master, unless spark-submit sets it")

    batch_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    add = batch_parser.add_argument
    add(
        "--export",
        help="write the result to this new Parquet folder instead of showing it",
    )
    add("--resume", action="store_true", help="keep what an earlier start has finished")
    add(
        "--target-url",
        help="JDBC URL to publish to; a folder below --output if left out",
    )
    add(
        "--target-properties",
        type=Path,
        help="JSON file with the JDBC user, password and so on",
    )
    add(
        "--catalog-schema",
        default=DEFAULT_SETTINGS.catalog_schema,
        help="schema for catalog tables",
    )

    parser = argparse.ArgumentParser(prog="parcelmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all queries")

    run_parser = subparsers.add_parser(
        "run", parents=[batch_parser], help="run one query"
    )
    run_parser.set_defaults(action=_run_query)
    run_parser.add_argument(
        "query", type=_validate_query_name, help="a name from 'parcelmill list'"
    )
    run_parser.add_argument(
        "--output", help="folder for stored results; a scratch folder if left out"
    )

    apply_parser = subparsers.add_parser(
        "apply", parents=[batch_parser], help="update the tables of a run"
    )
    apply_parser.set_defaults(action=_run_operation)
    operations_help = " ".join(
        f"{name}: {inspect.getdoc(op)}" for name, op in OPERATIONS.items()
    )
    apply_parser.add_argument("operation", choices=OPERATIONS, help=operations_help)
    apply_parser.add_argument(
        "--output", required=True, help="folder of the stored results"
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[common_parser], help="keep one result current"
    )
    stream_parser.set_defaults(
        action=_run_stream,
        resume=False,
        target_url=None,
        catalog_schema=DEFAULT_SETTINGS.catalog_schema,
    )
    add = stream_parser.add_argument
    add("job", choices=STREAMING_JOBS)
    add(
        "--inbox",
        required=True,
        help="folder with a subfolder of arriving files for each input",
    )
    add("--output", required=True, help="folder for the job's tables and checkpoint")
    add(
        "--every",
        help="look for files this often, such as '5 minutes'; else catch up and end",
    )
    add("--files-per-batch", type=int, help="the most files that one batch takes in")
    return parser


def _validate_query_name(name: str) -> str:
    if name not in discover_queries():
        raise argparse.ArgumentTypeError(
            f"Unknown query {name!r}; see 'parcelmill list'"
        )
    return name


def _build_settings(options: argparse.Namespace) -> Settings:
    if options.resume and not options.output:
        raise ValueError("--resume needs the --output folder of the earlier start")
    if (
        options.source_url
        and options.command == "run"
        and not _accepts_settings(options.query)
    ):
        raise ValueError(f"{options.query} reads files only and takes no --source-url")
    code_overrides = {
        field: tuple(value) if isinstance(value, list) else value
        for field, value in _load_json(options.product_codes).items()
    }
    return Settings(
        product=replace(get_product(options.product), **code_overrides),
        reference_date=options.reference_date or date.today().replace(day=1),
        run_name=options.run_name,
        output_dir=options.output,
        resume=options.resume,
        weight_classes=WeightClasses(tuple(options.weight_edges)),
        catalog_schema=options.catalog_schema,
    )


def _accepts_settings(query_name: str) -> bool:
    return "settings" in inspect.signature(discover_queries()[query_name]).parameters


def _configure_connections(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> Settings:
    if options.source_url:
        source_db = Database(
            spark, options.source_url, _load_json(options.source_properties)
        )
        settings = replace(settings, source=source_db)
    if options.target_url:
        target_db = Database(
            spark, options.target_url, _load_json(options.target_properties)
        )
        settings = replace(settings, target=DatabaseTarget(target_db))
    return settings


def _run_query(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    extra_args = [settings] if _accepts_settings(options.query) else []
    with scratch_scope(spark):
        _output_result(
            discover_queries()[options.query](spark, options.data, *extra_args), options
        )


def _run_operation(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    with scratch_scope(spark):
        _output_result(
            OPERATIONS[options.operation](Run(spark, options.data, settings)), options
        )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.export:
        result_df.write.parquet(options.export)
    else:
        result_df.show(truncate=40)


def _run_stream(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    job = STREAMING_JOBS[options.job](Run(spark, options.data, settings))
    streams = job.file_streams(options.inbox, options.files_per_batch)
    if options.every:
        job.start(*streams, every=options.every).awaitTermination()
    else:
        job.catch_up(*streams)


def _load_json(path: Path | None) -> dict:
    return json.loads(path.read_text(encoding="utf-8")) if path else {}
