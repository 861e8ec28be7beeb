"""Helpers for inspecting results and query plans and temporarily overriding session config."""

import io
import re
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id

# Disable automatic broadcast joins and AQE coalescing so small tables are planned like large ones.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows, optionally only ``columns``, as tuples sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def failing(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail when it is evaluated."""
    return df.repartition(2).filter(
        assert_true(spark_partition_id() < 0, "stopped").isNull()
    )


@contextmanager
def executed_plans(spark: SparkSession):
    """Yield a list that is populated on exit with the plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    plans, baseline_id = [], get_last_execution_id()
    yield plans
    new_executions = (
        status_store.execution(execution_id)
        for execution_id in range(baseline_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        entry.get().physicalPlanDescription()
        for entry in new_executions
        if entry.isDefined()
    ]


def count_file_scans(path_suffix: str, plans: list[str]) -> int:
    """Count the file scans in the final AQE plans whose location ends with ``path_suffix``."""
    total = 0
    for plan in plans:
        tree, *node_details = re.split(r"\n(?=\(\d+\) )", plan)
        final_plan = tree.split("== Initial Plan ==")[0]
        scans = (
            node
            for node in node_details
            if re.search(rf"Location: .*{re.escape(path_suffix)}\]", node)
        )
        total += sum(node.split()[0] in final_plan for node in scans)
    return total


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override session config, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
