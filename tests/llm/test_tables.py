"""Test deduplication and filtering by ID, and cleanup of a step's intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

from parcelmill.llm import tables
from tests.helpers import LARGE_DATA_CONFIG, configured, get_physical_plan, rows


def test_deduplicate_by_id_is_independent_of_row_order(frame):
    input_rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, "b", 3),
        (2, None, 4),
        (2, None, 4),
        (None, "c", 5),
    ]
    for ordered_rows in (input_rows, input_rows[::-1]):
        docs_df = frame("doc_id long, text string, row int", *ordered_rows)
        assert rows(tables.deduplicate_by_id(docs_df)) == [(1, "b", 3), (2, None, 4)]


def test_materialized_step_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    @tables.settled
    def step(df):
        intermediate_df = tables.settle(df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert rows(step(spark.range(2))) == [(1,)]
    assert intermediate_files and not any(
        Path(urlparse(file).path).exists() for file in intermediate_files
    )


def test_ids_are_broadcast_only_up_to_threshold(spark, documents, monkeypatch):
    monkeypatch.setattr(tables, "_BROADCAST_IDS", 1)
    docs_df = documents("a", "b", "c")
    with configured(spark, LARGE_DATA_CONFIG):
        for id_count in (1, 2):
            filtered_df = tables.filter_by_id(
                docs_df, spark.range(id_count).toDF("doc_id"), keep=False
            )
            assert ("Broadcast" in get_physical_plan(filtered_df)) == (id_count == 1)
            assert rows(filtered_df) == rows(docs_df)[id_count:]
