"""Test patience diff and the removal of duplicate blocks of lines."""

import random
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmill.llm import patience, queries
from parcelmill.llm.line_dedup import copied_blocks, remove_copied_lines
from tests.helpers import LARGE_DATA_CONFIG, configured, rows


@settings(deadline=None)
@given(st.text("abcdef", max_size=12), st.text("abcdef", max_size=12))
def test_alignment_is_a_common_subsequence(left, right):
    matches = patience.align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
    assert len(patience.align(left, left)) == len(left)


@settings(deadline=None)
@given(st.permutations(range(7)))
def test_unique_items_align_to_longest_increasing_subsequence(items):
    increasing_lengths = (
        n
        for n in range(8)
        for subseq in combinations(items, n)
        if list(subseq) == sorted(subseq)
    )
    assert len(patience.align(items, range(7))) == max(increasing_lengths)


def test_repeated_items_are_matched_between_unique_anchors():
    matches = patience.align("x{A}{B}y", "{B}{A}{B}")
    assert patience.find_matching_blocks(matches) == [range(1, 7)]


def test_removes_shared_blocks_from_later_document_only(spark, documents, prose):
    a, b, c, d, e, f, g, h, unique_line, inserted_line = (prose() for _ in range(10))
    texts = [
        ["Hello", a, b, c, d, e],
        [f, g, "Hello", h],
        [f" {a}\r", "", b, inserted_line, d, e, "", unique_line, f, g],
        ["Hello", prose(), c],
        [a, b, inserted_line, d, e],
    ]
    with configured(spark, LARGE_DATA_CONFIG):
        result = rows(remove_copied_lines(documents(*map("\n".join, texts))))
    assert [row[1].split("\n") for row in result] == [
        *texts[:2],
        [inserted_line, "", unique_line],
        texts[3],
        [""],
    ]
    assert [row[2] for row in result] == [0, 0, 7, 0, 5]


def test_removes_reordered_and_repeated_blocks(documents, prose):
    first, second, third, unique_block = (prose(2, "\n") for _ in range(4))
    texts = [
        [first, second, third],
        [third, unique_block, second, first],
        ["a", second, "b", second, "c"],
    ]
    result = rows(
        remove_copied_lines(documents(*map("\n".join, texts))), "doc_id", "text"
    )
    assert result == [(0, "\n".join(texts[0])), (1, unique_block), (2, "a\nb\nc")]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=20))
def test_find_moved_blocks_returns_all_maximal_common_runs(left):
    run_starts = [i for i in range(len(left)) if not i or left[i] != left[i - 1] + 1]
    expected = [range(*bounds) for bounds in pairwise([*run_starts, len(left)])]
    assert (
        list(patience.find_moved_blocks(left, range(len(left)), range(6))) == expected
    )


def test_duplicates_are_paired_only_with_the_original(documents, prose):
    blocks_df = copied_blocks(
        documents(*[prose(5, "\n")] * 2000, "Hi", "Hi"), least_chars=120
    )
    assert rows(blocks_df) == [
        *[(n, 0, 0, 4) for n in range(1, 2000)],
        (2001, 2000, 0, 0),
    ]


def test_removes_block_whose_lines_first_occur_in_separate_documents(documents, prose):
    a, b, unique_line = prose(), prose(), prose()
    texts = [a, b, f"{a}\n{b}", f"{unique_line}\n{a}\n{b}"]
    result = rows(remove_copied_lines(documents(*texts)), "doc_id", "text")
    assert result == list(enumerate([*texts[:3], unique_line]))


def test_empties_duplicates_when_an_edited_variant_comes_first(documents, prose):
    body = prose(2)
    texts = ["Regards", f"{body}\nBye", *[f"{body}\nRegards"] * 3]
    result = rows(remove_copied_lines(documents(*texts)), "doc_id", "text")
    assert result == list(enumerate([*texts[:2], "Regards", "", ""]))


def test_removes_exactly_the_blocks_seen_in_earlier_documents(spark, documents):
    rng = random.Random(2)
    line_pool = ["a", "b", "cc", "ddd", "eeeeeee"]
    corpus = [rng.choices(line_pool, k=rng.randrange(1, 16)) for _ in range(200)]
    seen, expected = set(), []
    for lines in corpus:
        runs = {
            range(a, b): tuple(lines[a:b])
            for a, b in combinations(range(len(lines) + 1), 2)
        }
        blocks = (
            r for r in runs if len("".join(runs[r])) >= 12 or len(r) == len(lines)
        )
        removed_indices = set().union(
            *(block for block in blocks if runs[block] in seen)
        )
        expected.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed_indices)
        )
        seen.update(runs.values())
    with configured(spark, LARGE_DATA_CONFIG):
        deduplicated_df = remove_copied_lines(
            documents(*map("\n".join, corpus)), least_chars=12
        )
        assert rows(deduplicated_df, "doc_id", "text") == list(enumerate(expected))


def test_handles_edge_case_rows(frame, prose):
    block = prose(2, "\n")
    long_text = prose(20_000, "\n")
    input_rows = [
        (1, None),
        (2, ""),
        (3, "\n"),
        (None, block),
        (4, block),
        (4, block),
        (4, None),
    ]
    input_rows += [(5, f"{long_text}\n{block}"), (6, f"new\n{long_text}")]
    docs_df = frame(
        "doc_id long, text string, lines string, removed_lines string",
        *[(*row, "mine", "old") for row in input_rows],
    )
    assert rows(
        remove_copied_lines(docs_df), "doc_id", "text", "lines", "removed_lines"
    ) == [
        *[
            (1, None, "mine", 0),
            (2, "", "mine", 0),
            (3, "\n", "mine", 0),
            (4, block, "mine", 0),
        ],
        *[(5, long_text, "mine", 2), (6, "new", "mine", 20_000)],
    ]
    assert rows(remove_copied_lines(docs_df.limit(0))) == []


def test_query_empties_duplicates_and_preserves_every_distinct_line(
    spark, small, sample_texts
):
    def get_distinct_lines(texts):
        return {
            line.strip() for text in texts.values() for line in text.split("\n")
        } - {""}

    result = dict(rows(queries.deduplicated_lines(spark, small), "doc_id", "text"))
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(sample_texts.items(), reverse=True)
    }
    duplicate_ids = [
        doc_id
        for doc_id, text in sample_texts.items()
        if first_id_by_text[text] < doc_id
    ]
    assert result.keys() == sample_texts.keys() and get_distinct_lines(
        result
    ) == get_distinct_lines(sample_texts)
    assert duplicate_ids and not any(result[doc_id] for doc_id in duplicate_ids)
