"""Test sentence span deduplication against a sequential reference implementation."""

import random
import textwrap

from parcelmill.llm import queries
from parcelmill.llm.sentence_dedup import SpanRule, remove_repeated_spans
from tests.helpers import LARGE_DATA_CONFIG, configured, rows


def reference_sentence_dedup(corpus, rule):
    """Yield the sentences that remain in each document after deduplication."""

    def is_span(window):
        word_count = sum(len(sentence.split()) for sentence in window)
        return word_count >= rule.words_alone or (
            len(window) >= rule.sentences and word_count >= rule.words
        )

    seen_spans, seen_documents = set(), set()
    for sentences in corpus:
        positions = range(len(sentences) + 1)
        spans = [
            (a, b) for a in positions for b in positions if is_span(sentences[a:b])
        ]
        duplicate_indices = set()
        for a, b in spans:
            if (a, b - 1) not in spans or (a + 1, b) not in spans:
                duplicate_indices.update(
                    range(a, b) if tuple(sentences[a:b]) in seen_spans else ()
                )
                seen_spans.add(tuple(sentences[a:b]))
        duplicate_indices.update(
            positions if tuple(sentences) in seen_documents else ()
        )
        seen_documents.add(tuple(sentences))
        yield [
            sentence
            for n, sentence in enumerate(sentences)
            if n not in duplicate_indices
        ]


def test_keeps_only_first_occurrence_of_each_span(spark, documents):
    rng = random.Random(4)
    rule = SpanRule(sentences=3, words=6, words_alone=9)
    sentence_pool = [" ".join([f"w{n}"] * (1 + n % 6)) + "." for n in range(9)]
    corpus = [rng.choices(sentence_pool, k=rng.randrange(12)) for _ in range(120)]
    with configured(spark, LARGE_DATA_CONFIG):
        result = rows(remove_repeated_spans(documents(*map(" ".join, corpus)), rule))
    expected = list(reference_sentence_dedup(corpus, rule))
    assert [row[1] for row in result] == list(map(" ".join, expected))
    assert [row[2] for row in result] == [
        len(a) - len(b) for a, b in zip(corpus, expected)
    ]


def test_preserves_line_breaks_and_short_repeated_phrases(documents, prose):
    passage = prose(4)
    before = prose()
    after = prose()
    phrase = "Yes. No. Thank you."
    double_spaced = passage.replace(" ", "  ")
    texts = [
        f"{passage} {phrase}",
        f" {before} {double_spaced}\n\n{after}\n",
        phrase,
        passage,
    ]
    result = rows(remove_repeated_spans(documents(*texts)), "doc_id", "text")
    assert result == list(enumerate([texts[0], f" {before}\n\n{after}\n", phrase, ""]))


def test_detects_passage_over_fifty_words_without_sentence_boundaries(documents, prose):
    def generate_words(count):
        return prose(count).replace(".", "").split()[:count]

    passages = [generate_words(51) for _ in range(40)]
    corpus = [
        generate_words(n % 13) + passage + generate_words(n % 7)
        for n, passage in enumerate(passages * 2)
    ]
    result = rows(
        remove_repeated_spans(documents(*map(" ".join, corpus))), "doc_id", "text"
    )
    removed_per_doc = [
        set(words) - set(text.split()) for words, (_, text) in zip(corpus, result)
    ]
    assert not any(removed_per_doc[:40])
    assert all(
        len(removed) >= 35 and removed <= set(p)
        for removed, p in zip(removed_per_doc[40:], passages)
    )


def test_detects_passage_over_fifty_words_inside_sentences(documents, prose):
    def generate_words(count):
        return prose(count).replace(".", "").split()[:count]

    passages = [generate_words(51) for _ in range(60)]
    for n, passage in enumerate(passages):
        passage[10 + n % 30] += "."
    corpus = [
        generate_words(1 + n % 9) + p + generate_words(1 + n % 7)
        for n, p in enumerate(passages * 2)
    ]
    texts = [" ".join(words) + "." for words in corpus]
    texts[90:] = [textwrap.fill(text, 100) for text in texts[90:]]
    result = rows(
        remove_repeated_spans(documents(*texts)), "doc_id", "text", "removed_sentences"
    )
    assert result[:60] == [(n, texts[n], 0) for n in range(60)]
    for passage, (n, text, removed_count) in zip(passages, result[60:]):
        assert (
            set(passage[7:-7])
            <= set(texts[n].split()) - set(text.split())
            <= set(passage)
        )
        assert removed_count == 2 if n < 90 else removed_count > 2


def test_empties_duplicate_documents_shorter_than_a_span(documents, prose):
    short_text = prose(2)
    texts = [
        short_text,
        "Hi",
        " ",
        f"{short_text} Bye",
        short_text,
        short_text.replace(" ", "\n"),
        "Hi",
        " ",
    ]
    result = rows(remove_repeated_spans(documents(*texts)), "doc_id", "text")
    assert result == list(enumerate([*texts[:4], "", "", "", " "]))


def test_collapses_long_run_of_one_repeated_word(documents):
    ((text,),) = rows(remove_repeated_spans(documents("spam " * 100_000)), "text")
    assert 0 < len(text.split()) < 50


def test_handles_edge_case_rows(frame, prose):
    passage, long_text = prose(3), prose(20_000)
    input_rows = [(1, None), (2, ""), (None, passage), (3, passage), (3, passage)]
    input_rows.append((4, f"{long_text} {passage}"))
    docs_df = frame(
        "doc_id long, text string, repeats string, removed_chars string",
        *[(*row, "mine", "old") for row in input_rows],
    )
    assert rows(
        remove_repeated_spans(docs_df), "doc_id", "text", "repeats", "removed_chars"
    ) == [
        (1, None, "mine", 0),
        (2, "", "mine", 0),
        (3, passage, "mine", 0),
        (4, long_text, "mine", len(passage) + 1),
    ]
    assert rows(remove_repeated_spans(docs_df.limit(0))) == []


def test_query_empties_later_duplicate_documents(spark, small, sample_texts):
    result = dict(rows(queries.deduplicated_sentences(spark, small), "doc_id", "text"))
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(sample_texts.items(), reverse=True)
    }
    duplicate_ids = [
        n
        for n, text in sample_texts.items()
        if first_id_by_text[text] < n and len(text.split()) > 70
    ]
    assert result.keys() == sample_texts.keys()
    assert duplicate_ids and not any(result[doc_id] for doc_id in duplicate_ids)
