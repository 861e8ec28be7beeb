"""Publish a run's results for external tools that do not use this library."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from parcelmill.functions.aggregates import total
from parcelmill.functions.numbers import row_sum
from parcelmill.operators.columns import cast_decimals_to_double
from parcelmill.operators.rows import union_with_source
from parcelmill.plans.monthly.stages import REFRESH_RESULTS
from parcelmill.run import Run
from parcelmill.session import run_concurrently
from parcelmill.sources.catalog import replace_table
from parcelmill.sources.files import write_table

# Results to publish as catalog tables, mapped to their lookup keys.
CATALOG_TABLES = {}


def publish_named_results(
    run: Run, result_names: Sequence[str] = REFRESH_RESULTS
) -> DataFrame:
    """Publish stored results to fixed paths and the catalog, and return a summary of the outputs.

    Each result is written as plain Parquet to ``<product>/data/NAME.parquet`` under the output
    directory, regardless of the run name. ``CATALOG_TABLES`` entries are written as tables named
    ``<run name>_NAME``.
    """
    spark = run.spark
    schema = run.settings.catalog_schema
    if missing := [
        name for name in [*result_names, *CATALOG_TABLES] if not run.holds(name)
    ]:
        raise FileNotFoundError(
            f"Nothing was published: the run has not stored {missing}"
        )

    def publish_file(name: str) -> DataFrame:
        relative_path = f"{run.product.name}/data/{name}.parquet"
        write_table(run.store.read(name), f"{run.output_dir}/{relative_path}")
        return _summarize_table(
            spark.read.parquet(f"{run.output_dir}/{relative_path}"), relative_path
        )

    def publish_table(name: str) -> DataFrame:
        table_name = f"{run.settings.run_name}_{name}"
        df = cast_decimals_to_double(run.store.read(name))
        keys = CATALOG_TABLES[name]
        catalog_dir = f"{run.store.root}/catalog"
        return _summarize_table(
            replace_table(df, f"{schema}.{table_name}", keys, catalog_dir), table_name
        )

    def publish_all(
        publish_fn: Callable[[str], DataFrame], names: Sequence[str]
    ) -> DataFrame:
        summaries = run_concurrently(
            spark, *(partial(publish_fn, name) for name in names)
        )
        return union_with_source(dict(zip(names, summaries)))

    summaries_by_kind = {
        "file": publish_all(publish_file, result_names),
        "table": publish_all(publish_table, [*CATALOG_TABLES]),
    }
    return run.save(
        "reports/published_by_name", union_with_source(summaries_by_kind, "kind")
    )


def _summarize_table(df: DataFrame, location: str) -> DataFrame:
    nulls_per_row = row_sum(col(name).isNull().cast("int") for name in df.columns)
    return df.agg(
        lit(location).alias("location"),
        count("*").alias("row_count"),
        lit(",".join(df.columns)).alias("column_names"),
        total(nulls_per_row).alias("null_cells"),
    )
