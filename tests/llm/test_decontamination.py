"""Test decontamination on verbatim, reparameterised and merely similar items. All data is synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmill.llm import queries
from parcelmill.llm.decontamination import (
    summarize_contamination,
    decontaminate,
    leaked_passages,
)
from parcelmill.llm.templates import canonicalize, canonical_hashes
from parcelmill.llm.words import WordCache, hash_words
from tests.helpers import LARGE_DATA_CONFIG, configured, rows

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market, where {} buys {} pears for {}. "
    "How many {} has {} walked when {} gets the pears?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Tom", 12, "Ann", "miles", "Tom", "Ann"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Mia", 7.5, "km", "Mia", "five", "Raj", "km", "Mia", "Raj"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Mia", 7, "km", "Lee", 5, "Raj", "hours", "Kim", "Eva"
)
WORD_PARTS = [*"aZsßÉéÿµЖ×7.(_'’", "e\u0301", "Mile", "ten", "The"]


@pytest.fixture
def benchmark_of(frame):
    return lambda *texts: frame("item_id long, text string", *enumerate(texts))


@pytest.mark.parametrize(
    ("word", "expected"),
    [
        ("$1,200.50,", ("<number>", "1,200.50")),
        ("5km", ("<number>", "5km")),
        ("Twelve", ("<number>", "twelve")),
        ("Miles.", ("<unit>", "mile")),
        ("\"Zoë's", ("<name>", "zoë")),
        ("How", ("how", "how")),
        ("3d", ("3d", "3d")),
        ("--", None),
    ],
)
def test_canonicalize_returns_token_type_and_value(word, expected):
    assert canonicalize(word) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(WORD_PARTS), min_size=1, max_size=4).map("".join))
)
def test_batch_canonicalization_matches_per_word_results(words):
    def hash_token(token):
        return (
            hash_words([part.encode() for part in token]).tolist() if token else [0, 0]
        )

    hashes = canonical_hashes([word.encode() for word in words], WordCache())
    assert hashes.T.tolist() == [hash_token(canonicalize(word)) for word in words]


def test_detects_variants_with_consistent_substitutions(
    spark, documents, benchmark_of, prose
):
    texts = [
        f"{prose(2)} {BENCHMARK_ITEM} {prose()}",
        f"{prose()}\n{CONSISTENT_VARIANT}",
        BENCHMARK_ITEM.upper(),
        f"{CONSISTENT_VARIANT} {BENCHMARK_ITEM}",
        BENCHMARK_ITEM.replace("market", "big shop"),
        INCONSISTENT_VARIANT,
        " ".join(BENCHMARK_ITEM.split()[:10]),
        prose(5),
    ]
    with configured(spark, LARGE_DATA_CONFIG):
        passages_df = leaked_passages(
            documents(*texts), benchmark_of(prose(2), BENCHMARK_ITEM)
        )
    assert rows(passages_df, "doc_id", "item_id", "start", "end", "changed_slots") == [
        (0, 1, 20, 45, 0),
        (1, 1, 10, 35, 5),
        (2, 1, 0, 25, 0),
        (3, 1, 0, 25, 5),
        (3, 1, 25, 50, 0),
        (4, 1, 8, 26, 0),
    ]


def test_passage_can_match_any_item_sharing_a_template(spark, documents, benchmark_of):
    second_variant = QUESTION_TEMPLATE.format(
        "Bo", 2, "miles", "Cy", 9, "Di", "days", "Ed", "Flo"
    )
    unmatched_variant = QUESTION_TEMPLATE.format(
        "Bo", 2, "miles", "Cy", 2, "Bo", "miles", "Cy", "Cy"
    )
    docs_df = documents(
        CONSISTENT_VARIANT,
        second_variant,
        unmatched_variant,
        f"{second_variant} {CONSISTENT_VARIANT}",
    )
    with configured(spark, LARGE_DATA_CONFIG):
        passages_df = leaked_passages(
            docs_df,
            benchmark_of(
                BENCHMARK_ITEM, INCONSISTENT_VARIANT, INCONSISTENT_VARIANT, ""
            ),
        )
    assert rows(passages_df, "doc_id", "item_id", "start", "end", "consistency") == [
        (0, 0, 0, 25, 1.0),
        (1, 1, 0, 25, 1.0),
        (3, 0, 25, 50, 1.0),
        (3, 1, 0, 25, 1.0),
    ]


def test_distinguishes_items_whose_differing_slots_never_share_a_window(
    documents, benchmark_of
):
    template = (
        "when {} comes home from a very long day at work, {} cooks soup on the old stove for "
        "everybody, and {} washes the dishes"
    )
    benchmark_df = benchmark_of(
        template.format("Tom", "Tom", "Tom"), template.format("Tom", "Ann", "Lee")
    )
    passages_df = leaked_passages(
        documents(template.format("Mia", "Raj", "Eva")), benchmark_df
    )
    assert rows(passages_df, "doc_id", "item_id", "consistency") == [(0, 1, 1.0)]


def test_multiword_name_or_number_fills_one_slot(documents, benchmark_of, prose):
    walker, friend = "Mary Ann Lee", "Raj Rao"
    multiword_variant = QUESTION_TEMPLATE.format(
        walker, "two hundred", "km", walker, 9, friend, "km", walker, friend
    )
    columns = ("doc_id", "start", "end", "consistency", "changed_slots")
    longer_passages_df = leaked_passages(
        documents(f"{prose()} {multiword_variant} {prose()}"),
        benchmark_of(BENCHMARK_ITEM),
    )
    assert rows(longer_passages_df, *columns) == [
        (0, 10, 10 + len(multiword_variant.split()), 1.0, 5)
    ]
    shorter_passages_df = leaked_passages(
        documents(f"Exercises\n{BENCHMARK_ITEM}", INCONSISTENT_VARIANT),
        benchmark_of(multiword_variant),
    )
    assert rows(shorter_passages_df, *columns) == [(0, 1, 26, 1.0, 5)]


def test_short_items_require_full_match_and_number_lists_exact_match(
    documents, benchmark_of
):
    benchmark_df = benchmark_of(
        "name the largest moon of Mars", "too short", "1 2 3 4 5 6 7 8 9"
    )
    docs_df = documents(
        *[
            "please name the largest moon of Venus now",
            "name the largest moon",
            "too short",
        ],
        *["1 2 3 4 5 6 7 8 9", "2 3 4 5 6 7 8 9 10"],
    )
    assert rows(leaked_passages(docs_df, benchmark_df), "doc_id") == [(0,), (3,)]


def test_preamble_shared_by_many_items_yields_one_passage(
    documents, benchmark_of, prose
):
    preamble = prose(2)
    items = [f"{preamble} {prose()}" for _ in range(50)]
    passages_df = leaked_passages(documents(items[7]), benchmark_of(*items))
    assert rows(passages_df, "start", "end", "matched_words") == [(0, 30, 30)]


def test_handles_edge_case_rows(frame, benchmark_of):
    docs_df = frame(
        "item_id int, doc_id long, text string",
        *[
            (7, 1, None),
            (7, 2, ""),
            (7, 2, ""),
            (7, None, BENCHMARK_ITEM),
            (7, 3, BENCHMARK_ITEM),
            (7, 3, BENCHMARK_ITEM),
        ],
        (7, 4, "filler " * 500_000 + CONSISTENT_VARIANT),
    )
    benchmark_df = benchmark_of(None, "", BENCHMARK_ITEM, BENCHMARK_ITEM)
    summary_df = summarize_contamination(docs_df, benchmark_df)
    assert rows(summary_df, "doc_id", "contaminated", "item", "reparameterised") == [
        (1, False, None, False),
        (2, False, None, False),
        (3, True, 2, False),
        (4, True, 2, True),
    ]
    assert rows(decontaminate(docs_df, benchmark_df)) == [(7, 1, None), (7, 2, "")]
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == 4
    assert rows(summarize_contamination(docs_df.limit(0), benchmark_df)) == []


def test_query_flags_documents_with_benchmark_ngram_overlap(spark, small, sample_texts):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", (text or "").casefold())
        return set(zip(*(words[shift:] for shift in range(n))))

    def find_overlapping_ids(n):
        benchmark_ngrams = set().union(*(extract_ngrams(item, n) for item in items))
        return {
            doc_id
            for doc_id, text in sample_texts.items()
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    items = pq.read_table(f"{small}/benchmark.parquet")["text"].to_pylist()
    is_contaminated = dict(
        rows(queries.benchmark_contamination(spark, small), "doc_id", "contaminated")
    )
    assert is_contaminated.keys() == sample_texts.keys()
    assert (
        set()
        < find_overlapping_ids(13)
        <= {doc_id for doc_id in is_contaminated if is_contaminated[doc_id]}
        <= find_overlapping_ids(8)
    )
