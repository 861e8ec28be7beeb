"""Test token pieces against the reference tokenizer, and bin packing against brute force."""

import os
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelmill.llm import queries
from parcelmill.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    bin_count_lower_bound,
    pack_pieces,
)
from parcelmill.llm.tokenizing import ID_DTYPE, tokenize_into_pieces
from tests.helpers import rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    choices = {
        tuple(sorted([*loads[:n], load + first, *loads[n + 1 :]]))
        for n, load in enumerate([*loads, 0])
        if load + first <= capacity
    }
    return min(brute_force_min_bins(rest, capacity, choice) for choice in choices)


def count_sequences(packed_df, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    placements = rows(packed_df, "sequence_id", "offset", "length")
    for _, members in groupby(placements, lambda placement: placement[0]):
        _, offsets, lengths = zip(*members)
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len({placement[0] for placement in placements})


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 24), st.lists(st.integers(0, 23), min_size=1, max_size=7))
def test_lower_bound_never_exceeds_optimum(capacity, raw_lengths):
    lengths = np.array(sorted((n % capacity + 1 for n in raw_lengths), reverse=True))
    used_bins = pack_best_fit(lengths, capacity)[0].max() + 1
    optimal_bins = brute_force_min_bins(lengths.tolist(), capacity)
    assert (
        -(-lengths.sum() // capacity)
        <= bin_count_lower_bound(lengths, capacity)
        <= optimal_bins
        <= used_bins
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.full(100, 35), 100) == 50
    assert bin_count_lower_bound(np.array([60] * 10 + [45] * 10), 100) == 15


def test_best_fit_selects_fullest_bin_with_enough_space():
    bins, offsets = pack_best_fit(np.array([7, 4, 4, 2]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 4, 8])


def test_exchanges_reduce_sequence_count_and_preserve_pieces(frame):
    rng = random.Random(5)
    input_rows = [(n, 0, rng.randint(1, 100)) for n in range(1500)]
    pieces_df = frame("doc_id long, piece int, length long", *input_rows)
    baseline_df, exchanged_df = (
        pack_pieces(pieces_df, 100, 60, exchanges) for exchanges in (0, 3)
    )
    assert count_sequences(exchanged_df, 100) < count_sequences(baseline_df, 100)
    assert rows(exchanged_df, "doc_id", "piece", "length") == input_rows
    assert rows(pack_pieces(pieces_df.repartition(5), 100, 60, 3)) == rows(exchanged_df)


def test_handles_edge_case_pieces(frame):
    input_rows = [
        (1, 0, 5),
        (1, 0, 5),
        (2, 0, 5),
        (None, 0, 5),
        (3, 0, None),
        (4, 0, 11),
        (5, 0, 0),
    ]
    pieces_df = frame(
        "doc_id long, piece int, length long, offset string, partition int", *input_rows
    )
    assert rows(pack_pieces(pieces_df, 10), "doc_id", "offset", "certified") == [
        *[(None, None, None), (1, 0, True), (1, 0, True), (2, 5, True)],
        *[(doc_id, None, None) for doc_id in (3, 4, 5)],
    ]
    assert rows(pack_pieces(pieces_df.limit(0), 10)) == []


def test_token_ids_round_trip_for_edge_case_documents(frame, tokenizer_file, encode):
    texts = [
        None,
        "",
        "it's  a\n\n\N{PACKAGE}\xa0 <|endoftext|> 12 ",
        " a" * 63,
        " a" * 64,
    ]
    texts.append("x" + " " * 200_001 + "y")
    docs_df = frame(
        "doc_id long, text string, ids int", *enumerate(texts), (None, "a"), (1, "")
    )
    packed_df = pack_pieces(tokenize_into_pieces(docs_df, tokenizer_file, 64, 2), 64)
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    restored_ids = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        token_ids = np.frombuffer(sequences[row.sequence_id], ID_DTYPE)
        restored_ids[row.doc_id] += token_ids[
            row.offset : row.offset + row.length
        ].tolist()
    assert restored_ids == list(map(encode, texts))
    assert rows(tokenize_into_pieces(docs_df.limit(0), tokenizer_file, 64, 2)) == []


def test_rejects_lossy_tokenizer(documents):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            documents("a"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 8, 2
        )


def test_query_packs_all_tokens_near_lower_bound(spark, small, sample_texts, encode):
    packed_df = queries.sequence_packing(spark, small)
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        token_ids = np.array(encode(text), ID_DTYPE)
        for piece, end in enumerate(
            range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    lower_bound = bin_count_lower_bound(np.array([row[3] for row in expected]), 1024)
    assert count_sequences(packed_df, 1024) <= 1.005 * lower_bound
