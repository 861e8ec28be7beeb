"""Price queries over a directory of source tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from parcelmill.operators.rows import union_all
from parcelmill.plans.costs.jobs import build_cost_report
from parcelmill.plans.prices import conditions, extract, jobs
from parcelmill.plans.weights.jobs import build_histogram
from parcelmill.products import GOODS_MAIL
from parcelmill.run import Run
from parcelmill.session import run_concurrently
from parcelmill.settings import DEFAULT_SETTINGS, Settings
from parcelmill.sources.tables import Sources


def resolve_validity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the product's price conditions, each with one of its two validity periods resolved."""
    return jobs.build_conditions(Run(spark, data_dir, settings))


def current_price_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest price list and its validity period per customer and calculation."""
    return jobs.current_price_list(Run(spark, data_dir, settings))


def current_price_list_goods_mail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest goods-mail price list per customer and calculation."""
    return current_price_list(spark, data_dir, replace(settings, product=GOODS_MAIL))


def price_list_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the effective price list for each account and month with shipments."""
    run = Run(spark, data_dir, settings)
    return conditions.price_list_by_month(
        run.sources["monthly_volume"],
        jobs.build_conditions(run),
        run.product,
        run.reference_date,
    )


def price_extract_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the price files and return their valid records as typed conditions."""
    run = Run(spark, data_dir, settings)
    return jobs.load_price_files(run, run.sources["price_extract_lines"]).drop(
        "line_no"
    )


def price_extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each price file's accepted records and its rejected records by reason."""
    return extract.build_file_audit(Sources(spark, data_dir)["price_extract_lines"])


def price_list_delta(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the price list if missing, merge the price files into it and return the changes."""
    run = Run(spark, data_dir, settings)
    steps = [lambda: jobs.load_price_files(run, run.sources["price_extract_lines"])]
    if not run.holds(jobs.PRICE_LIST_TABLE):
        steps.append(
            lambda: run.save(jobs.PRICE_LIST_TABLE, jobs.build_price_list(run))
        )
    loaded_conditions, *_ = run_concurrently(spark, *steps)
    return jobs.update_price_list(
        run, union_all([run.sources["price_conditions"], loaded_conditions])
    )
