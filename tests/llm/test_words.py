"""Test the flat token arrays against Python's built-in string methods."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmill.llm.words import RollingHasher, Words, iter_chunks

TEXT_LISTS_STRATEGY = st.lists(
    st.none() | st.text(" \t\n\r\x0b\x0c\x1c\xa0ab.é\N{PACKAGE}", max_size=20)
)


@settings(deadline=None)
@given(TEXT_LISTS_STRATEGY)
def test_tokenizes_on_ascii_whitespace(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        [words.vocabulary[code] for code in words.codes[start:end]]
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert tokens == [(text or "").encode().split() for text in texts]
    assert set(words.bounds) <= set(words.sentence_bounds())


def test_sentences_end_at_punctuation_closing_quotes_and_newlines():
    words = Words(pa.array(['One 1.5 two. "Three?" four\nfive', "six"]))
    assert words.sentence_bounds().tolist() == [0, 3, 4, 5, 6, 7]


def test_ngram_hash_is_position_independent():
    hashes = RollingHasher(Words(pa.array(["a b c a b a"])).hashes())(
        np.arange(5), np.arange(5) + 2
    )
    assert hashes[0] == hashes[3] and len(set(hashes)) == 4


def test_chunks_cover_each_text_exactly_once():
    texts = pa.array([None, "a" * 5_000_000, "", "b", "c" * 3_000_000])
    assert [text for chunk in iter_chunks(texts) for text in texts[chunk]] == list(
        texts
    )
    assert list(iter_chunks(texts[:0])) == []
