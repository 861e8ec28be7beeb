"""Pipeline steps that build, store and publish the price results."""

import uuid

from pyspark.sql import DataFrame

from parcelmill.operators.columns import cast_decimals_to_double
from parcelmill.operators.joins import exclusion_counts
from parcelmill.plans.contracts.master import account_mapping
from parcelmill.plans.prices import conditions, extract, fact_sheet
from parcelmill.run import Run
from parcelmill.session import run_concurrently
from parcelmill.sources.scratch import materialize
from parcelmill.sources.tables import SMALL

PRICE_LIST_TABLE = "current_price_list"
CHANGES_TABLE = "price_list_changes"


def build_conditions(run: Run, price_conditions: DataFrame | None = None) -> DataFrame:
    """Resolve conditions (default: the source table) for the run's product without storing them."""
    raw_conditions = (
        run.sources["price_conditions"]
        if price_conditions is None
        else price_conditions
    )
    return conditions.resolve_validity(
        raw_conditions, run.sources.listed(SMALL), run.product
    )


def build_price_list(run: Run, price_conditions: DataFrame | None = None) -> DataFrame:
    """Build the price list from conditions (default: the source table) without storing it."""
    mapping = account_mapping(run.sources["account_contracts"])
    return conditions.current_price_list(
        build_conditions(run, price_conditions), mapping
    )


def current_price_list(run: Run) -> DataFrame:
    """Store and publish the price list, and report the small-parcel exclusion counts."""
    small_parcel_accounts = run.sources.listed(SMALL)
    exclusion_stats = exclusion_counts(
        run.sources["price_conditions"], small_parcel_accounts, drops_null=False
    )
    price_list, _ = run_concurrently(
        run.spark,
        lambda: run.save(PRICE_LIST_TABLE, build_price_list(run)),
        lambda: run.report("small_parcel_conditions", exclusion_stats),
    )
    run.publish(PRICE_LIST_TABLE)
    return price_list


def update_price_list(run: Run, price_conditions: DataFrame) -> DataFrame:
    """Upsert the stored price list from the given conditions; publish and return the changes.

    Changes are stored before they are published or applied. Pending changes from an interrupted
    update are applied first, so every change is published exactly once.
    """
    _apply_pending_changes(run)
    new_prices = build_price_list(run, price_conditions)
    changes = conditions.price_list_changes(
        run.store.read(PRICE_LIST_TABLE), new_prices
    )
    metadata = {
        "applies_to": run.store.version(PRICE_LIST_TABLE).number,
        "batch": uuid.uuid4().hex,
    }
    stored_changes = run.store.replace(CHANGES_TABLE, changes, metadata)
    _apply_pending_changes(run)
    return stored_changes


def read_price_files(run: Run, lines: DataFrame) -> DataFrame:
    """The records of the files as text. Those with too many fields are stored aside."""
    parsed = materialize(extract.parse_price_records(lines))
    run.save("overlong_price_records", extract.select_overflow_lines(parsed))
    return extract.select_text_records(parsed)


def load_price_files(run: Run, lines: DataFrame) -> DataFrame:
    """Store valid records as typed conditions and quarantine the rest with a rejection reason."""
    validated = materialize(extract.validate_records(lines))
    accepted, _ = run_concurrently(
        run.spark,
        lambda: run.save(
            "delivered_conditions", extract.select_accepted_records(validated)
        ),
        lambda: run.save(
            "rejected_price_records", extract.select_rejected_records(validated)
        ),
    )
    return accepted


def pricing_fact_sheet(
    run: Run,
    profile: DataFrame,
    costs: DataFrame,
    histogram: DataFrame,
    price_list: DataFrame,
) -> DataFrame:
    """Combine the four input tables into a per-calculation fact sheet and store it."""
    account_metrics = fact_sheet.build_account_metrics(
        profile, costs, histogram, run.settings.weight_classes
    )
    mapping = account_mapping(run.sources["account_contracts"])
    fact_sheet_df = fact_sheet.pricing_fact_sheet(
        mapping, account_metrics, price_list, run.product
    )
    return run.save("pricing_fact_sheet", cast_decimals_to_double(fact_sheet_df))


def _apply_pending_changes(run: Run) -> None:
    changes_version = run.store.version(CHANGES_TABLE)
    price_list_version = run.store.version(PRICE_LIST_TABLE)
    if (
        not changes_version.rows
        or changes_version.note["applies_to"] != price_list_version.number
    ):
        return
    changes = run.store.read(CHANGES_TABLE)
    old_prices = run.store.read(PRICE_LIST_TABLE)
    run.target.append(CHANGES_TABLE, changes, changes_version.note["batch"])
    unchanged = old_prices.join(changes, conditions.CALCULATION_KEYS, "left_anti")
    run.store.replace(
        PRICE_LIST_TABLE,
        unchanged.union(changes.select(old_prices.columns)),
        price_list_version.note,
    )
