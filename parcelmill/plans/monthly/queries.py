"""Entry points for monthly runs and stages. Each takes a source directory and returns a summary."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from parcelmill.operators.columns import cast_decimals_to_double, cast_columns
from parcelmill.operators.profiling import table_shape
from parcelmill.operators.rows import union_with_source
from parcelmill.plans.costs.jobs import build_cost_report
from parcelmill.plans.costs.reports import COST_MEASURES
from parcelmill.plans.monthly import named, rekeying, stages
from parcelmill.products import GOODS_MAIL, PRODUCTS
from parcelmill.run import Run
from parcelmill.settings import DEFAULT_SETTINGS, Settings
from parcelmill.sources.jdbc import DatabaseTarget, embedded_database
from parcelmill.sources.scratch import materialize


def monthly_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build, store and publish the month's eleven base results."""
    run = Run(spark, data_dir, settings)
    stages.run_refresh(run)
    return stages.build_run_summary(run, stages.REFRESH_RESULTS).drop("reused")


def publish_named_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the monthly refresh and publish its results to fixed paths and the catalog for other tools.

    If the run name is the default, it is derived from the reference month, e.g. ``m202405``.
    """
    if settings.run_name == DEFAULT_SETTINGS.run_name:
        settings = replace(settings, run_name=f"m{settings.reference_date:%Y%m}")
    run = Run(spark, data_dir, settings)
    stages.run_refresh(run)
    return named.publish_named_results(run)


def monthly_close(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the monthly refresh, then build the price list, actual and target costs and fact sheet."""
    run = Run(spark, data_dir, settings)
    stages.close(run)
    return stages.build_run_summary(
        run, [*stages.REFRESH_RESULTS, *stages.PRICING_RESULTS]
    )


def warehouse_extract_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run only the warehouse stage and count the rows and distinct customers in its three tables."""
    run = Run(spark, data_dir, settings)
    stages.warehouse_stage(run)
    customer_columns = zip(stages.WAREHOUSE_RESULTS, ["ag_ekp", "ekpnr", "ekpnr"])
    return union_with_source(
        {
            name: table_shape(run.store.read(name), customers=count_distinct(column))
            for name, column in customer_columns
        }
    )


def rekey_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Re-key the run's account tables by contract holder and count their rows per holder."""
    run = Run(spark, data_dir, settings)
    rekeying.store_account_tables(run)
    rekeying.rekey_tables(run)
    return rekeying.count_rows_by_holder(run)


def restore_rekeyed_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Re-key and restore the run's account tables, then count rows per customer in both versions."""
    run = Run(spark, data_dir, settings)
    rekeying.store_account_tables(run)
    rekeying.rekey_tables(run)
    rekeying.restore_tables(run)
    return rekeying.count_rows_by_version(run)


def jdbc_sink(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append both products' costs by customer to a database table and return its contents.

    Falls back to an embedded database if no target is configured.
    """
    table = "customer_costs"
    columns = ["ekpnr", *COST_MEASURES]
    reports = {
        name: cast_decimals_to_double(
            build_cost_report(Run(spark, data_dir, replace(settings, product=name)))
        )
        for name in PRODUCTS
    }
    reports["empty"] = reports[GOODS_MAIL.name].filter(lit(False))
    with embedded_database(spark) as database:
        database.write(table, reports["empty"].select(columns))
        target = settings.target or DatabaseTarget(database)
        for name, report in reports.items():
            batch_id = f"{name}/{settings.run_name}/{settings.reference_date}"
            target.append(table, report, batch_id, columns)
        return materialize(target.read(table).select(columns))
