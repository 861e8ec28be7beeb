"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from parcelmill.llm import neighbourhoods
from parcelmill.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_components,
)
from tests.helpers import LARGE_DATA_CONFIG, configured, rows


def brute_force_jaccard_join(texts, shingle_size, threshold_percent):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size, 0) + 1)
        return {tuple(words[start : start + shingle_size]) for start in starts if words}

    shingle_sets = list(map(extract_shingles, texts))
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            low, high = sorted([components[i], components[j]])
            components = [
                low if component == high else component for component in components
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, link_counts)
    )


@pytest.fixture(scope="module")
def mutated_texts():
    """Generate near-duplicates by repeatedly editing texts of 1 to 120 words from a small vocabulary."""
    rng, texts = random.Random(11), []
    for length in [1, 2, 3, 4, 6, 9, 14, 20, 30, 45, 70, 120] * 2:
        words = rng.choices("abcdefgÉé", k=length)
        for _ in range(12):
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(2)] = rng.choices(
                "abcH", k=rng.randrange(2)
            )
            texts.append(rng.choice(" \t\n").join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("words", "percent", "boundary", "block_sets"),
    [(4, 85, 0, 1024), (4, 85, 1000, 1024), (2, 50, 18, 7), (5, 80, None, 3)],
)
def test_matches_brute_force_for_any_boundary_and_block_size(
    spark, documents, mutated_texts, words, percent, boundary, block_sets
):
    with configured(spark, LARGE_DATA_CONFIG if boundary is None else {}):
        components_df = jaccard_components(
            documents(*mutated_texts), words, percent, boundary, block_sets
        )
    assert rows(components_df) == brute_force_jaccard_join(
        mutated_texts, words, percent
    )


@pytest.mark.parametrize(("count_links", "changed_words"), [(True, 1), (False, 6)])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    documents, prose, monkeypatch, count_links, changed_words
):
    original = prose(4)
    near_duplicates = [
        " ".join([original, *prose().split()[:changed_words]]) for _ in range(300)
    ]
    texts = [*near_duplicates, original, f"{near_duplicates[0]} {prose()}", prose(4)]
    row_counts = []
    original_pairs_of_blocks = neighbourhoods._pairs_of_blocks

    def spy_pairs_of_blocks(*args):
        row_counts.append((blocks_df := original_pairs_of_blocks(*args)).count())
        return blocks_df

    monkeypatch.setattr(neighbourhoods, "_pairs_of_blocks", spy_pairs_of_blocks)
    components_df = jaccard_components(
        documents(*texts), block_sets=10, count_links=count_links
    )
    assert rows(components_df) == [
        row[: 3 + count_links] for row in brute_force_jaccard_join(texts, 5, 80)
    ]
    assert row_counts[0] < 2 * len(texts)


def test_size_boundary_selects_subsets_for_long_posting_lists(frame):
    schema = "size long, prefix long, list_entries double"
    dense = (10, 2, 90_000.0)
    sparse = (20, 3, 6.0)
    large = (5000, 700, 90_000.0)
    assert choose_size_boundary(frame(schema, dense, sparse, large)) == 11
    assert choose_size_boundary(frame(schema, sparse, large)) == 0


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(frame):
    long_text = " ".join(map(str, range(100_000)))
    input_rows = [
        (1, None),
        (2, None),
        (3, " "),
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (4, ""),
        (5, "A\n"),
    ]
    input_rows += [(6, long_text), (7, long_text + " more")]
    input_rows += [(8, "b c d e f g h i"), (9, "b c d e f g h i j")]
    docs_df = frame("doc_id long, text string, component_id string", *input_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == [(1,), (2,), (3,), (4,), (6,), (8,)]
    assert rows(jaccard_components(docs_df.limit(0))) == []
