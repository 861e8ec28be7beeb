"""Test the two similarity joins against their reference SQL run in DuckDB."""

import duckdb
import pytest

from parcelmill.llm import queries
from parcelmill.sqltext import read_sql, find_sql_files
from tests.helpers import rows


@pytest.mark.parametrize(
    "query", [queries.similar_documents, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, small, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(f"CREATE VIEW {table} AS FROM '{small}/{table}.parquet'")
        expected = connection.sql(
            read_sql(find_sql_files()[query.__name__])
        ).to_arrow_table()
    result_df = query(spark, small)
    assert result_df.dtypes == spark.createDataFrame(expected).dtypes
    assert rows(result_df) == sorted(
        tuple(row.values()) for row in expected.to_pylist()
    )
