"""Re-key a run's stored tables from shipping customer to contract holder, and restore them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from parcelmill.operators.columns import cast_decimals_to_double
from parcelmill.operators.rows import union_with_source
from parcelmill.plans.accounts.jobs import build_account_profile
from parcelmill.plans.contracts.holders import get_account_holders, with_holders
from parcelmill.plans.costs import jobs as costs
from parcelmill.plans.weights.jobs import build_histogram
from parcelmill.run import Run
from parcelmill.session import run_concurrently
from parcelmill.sources.backups import restore_backups, rewrite_with_backup
from parcelmill.sources.scratch import materialize

# Tables keyed by account and customer.
ACCOUNT_TABLES = (
    "price_conditions",
    "cost_report",
    "cost_driver_report",
    "delivery_report",
    "parcel_weight_histogram",
    "account_profile",
)
REKEYED_SUFFIX = "_rv"


def store_account_tables(run: Run) -> None:
    """Build and store any account tables missing from the run."""
    builders = {
        "price_conditions": lambda: run.sources["price_conditions"],
        "cost_report": partial(costs.build_cost_report, run),
        "cost_driver_report": partial(costs.build_cost_driver_report, run),
        "delivery_report": partial(costs.build_delivery_report, run),
        "parcel_weight_histogram": partial(build_histogram, run),
        "account_profile": partial(build_account_profile, run),
    }

    def store_table(name: str) -> None:
        run.save(name, cast_decimals_to_double(builders[name]()))

    run_concurrently(
        run.spark,
        *(partial(store_table, name) for name in ACCOUNT_TABLES if not run.holds(name)),
    )


def rekey_tables(run: Run, names: Sequence[str] = ACCOUNT_TABLES) -> None:
    """Rewrite stored tables keyed by contract holder, keeping ``NAME_old`` backups."""
    if missing := [name for name in names if not run.holds(name)]:
        raise FileNotFoundError(
            f"Nothing was re-keyed: the run has not stored {missing}"
        )
    holders = materialize(get_account_holders(run.sources["account_contracts"]))
    rekey = partial(with_holders, holders=holders)
    run_concurrently(
        run.spark,
        *(partial(rewrite_with_backup, run.store, name, rekey) for name in names),
    )


def restore_tables(run: Run, names: Sequence[str] = ACCOUNT_TABLES) -> None:
    """Undo :func:`rekey_tables`, keeping the re-keyed versions as ``NAME_rv``."""
    restore_backups(run.store, names, REKEYED_SUFFIX)


def count_rows_by_holder(run: Run, names: Sequence[str] = ACCOUNT_TABLES) -> DataFrame:
    """Count the rows in each re-keyed table per contract holder and shipping customer."""
    keys = union_with_source(
        {name: run.store.read(name).select("ekpnr", "ag_ekp") for name in names}
    )
    return keys.groupBy(keys.columns).agg(count("*").alias("row_count"))


def count_rows_by_version(run: Run, names: Sequence[str] = ACCOUNT_TABLES) -> DataFrame:
    """Count rows per customer in the restored and re-keyed versions of each table."""

    def read_customer_keys(suffix: str) -> DataFrame:
        return union_with_source(
            {name: run.store.read(name + suffix).select("ekpnr") for name in names}
        )

    versions = {
        "restored_rows": read_customer_keys(""),
        "rekeyed_rows": read_customer_keys(REKEYED_SUFFIX),
    }
    counts = [
        count_if(col("version") == version).alias(version) for version in versions
    ]
    return (
        union_with_source(versions, "version")
        .groupBy("table_name", "ekpnr")
        .agg(*counts)
    )
