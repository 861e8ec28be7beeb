"""Compare each query with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from parcelmill.queries import discover_queries
from parcelmill.sqltext import read_sql, find_sql_files
from tests.comparing import assert_matches_sql
from tests.helpers import configured

QUERIES = discover_queries()
STATEMENTS = find_sql_files()

# These queries cannot be expressed in SQL and are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_parcels",
    "approx_heavy_shippers",
    "approx_weight_quantiles",
    "dormancy_risk",
    "like_for_like_index",
    "sample_rows",
    "volume_forecast",
    "weight_profile_segments",
}

# Edge-case tables also use a time zone whose DST change skips midnight, with auto-broadcast off.
SESSION_CONFIGS = {
    "small": {},
    "awkward_tables": {
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_tables": {},
}


@pytest.fixture(scope="module", params=list(SESSION_CONFIGS))
def comparisons(request, spark):
    """Submit the selected comparisons and yield their futures by query name.

    They run concurrently because a single small query leaves most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), read_sql(STATEMENTS[name]), data_dir
        )

    with configured(spark, SESSION_CONFIGS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield {name: pool.submit(compare, name) for name in selected_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_handles_empty_tables(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []
