"""Test each pipeline stage in order on a synthetic corpus with one case per stage."""

import pytest

import corpus_pipeline
from parcelmill.llm.tables import read_table, settle
from tests.helpers import rows

DOCUMENT_SCHEMA = "doc_id long, text string, n_chars long, score string, row string, removed_lines string"


@pytest.fixture
def source(frame, prose, tmp_path):
    block = prose(3, "\n")
    story = prose(12)
    benchmark_item = prose(2)
    cases = {
        1: f"{prose()} You nitwit.",
        2: block,
        3: f"{block}\nA line of its own.",
        4: block,
        5: story,
        6: f"{story} Indeed.",
        7: f"{prose()} {benchmark_item}",
        8: None,
        9: "",
        10: prose(5000),
    }
    labelled_texts = {n: prose() + " nitwit" * (n % 2) for n in range(100, 160)}
    texts = [*cases.items(), *labelled_texts.items(), (5, story), (None, prose())]
    tables = {
        "documents": frame(
            DOCUMENT_SCHEMA, *[(n, text, len(text or ""), *"abc") for n, text in texts]
        ),
        "labels": frame(
            "doc_id long, toxic int", *[(n, n % 2) for n in labelled_texts]
        ),
        "benchmark": frame("item_id long, text string", (1, benchmark_item)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_documents(spark, source):
    docs_df, removed_ids = read_table(spark, source, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = settle(stage(spark, docs_df, source))
        removed_ids[name] = {
            n for (n,) in set(rows(docs_df, "doc_id")) - set(rows(result_df, "doc_id"))
        }
        if name != "packing":
            assert result_df.dtypes == docs_df.dtypes
            docs_df = result_df
    assert list(removed_ids.values()) == [
        {1, *range(101, 160, 2)},
        {None, 4},
        {6},
        {7},
        set(),
    ]
    assert rows(docs_df.filter("doc_id = 3")) == [(3, "A line of its own.", 18, *"abc")]
    assert rows(result_df.filter("doc_id IN (8, 9)"), "length") == [(1,), (1,)]


def test_empty_tables_produce_no_sequences(spark, source, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, source, name).limit(0).write.parquet(
            f"{tmp_path}/empty/{name}.parquet"
        )
    packed_df = corpus_pipeline.run(spark, f"{tmp_path}/empty")
    assert "sequence_id" in packed_df.columns and rows(packed_df) == []
