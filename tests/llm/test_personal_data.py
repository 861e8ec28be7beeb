"""Test the anchor-based PII parsers against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmill.llm import personal_data, queries
from parcelmill.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)
from tests.helpers import get_physical_plan, rows

ANCHOR_AUTOMATON = personal_data.build_anchor_automaton()


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(n * (1 + position % 2), 10))
        for position, n in enumerate(extract_digits(text)[::-1])
    )
    return 12 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_spans_with_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"@.-+ ()a_é\n09",
    "\N{PACKAGE}",
    "255",
    "256",
    "1.2",
    "0000",
    "4111",
    "x.org",
    "+49",
]


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "a@b.c", "4111 1111 1111 1111"])).map("".join)
)
def test_parsers_match_reference_regexes(text):
    spans = personal_data.expand_anchors(text, ANCHOR_AUTOMATON)
    assert [span for span in spans if span[0] in BASE_KINDS] == find_spans_with_regex(
        text
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("mail jo.e [at] example.org.", [("masked_email", "jo.e [at] example.org")]),
        ("ask @some_user, not @12 or me@home", [("handle", "@some_user")]),
        ("ftp://jo:pw@host/ and https://host/a@b", [("login", "jo:pw")]),
        ("Tel.: (030) 555-0100. Hotel 5550100", [("local_phone", "(030) 555-0100")]),
        (
            "IBAN DE89 3704 0044 0532 0130 00 BIC X",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("IBAN DE88 3704 0044 0532 0130 00", []),
        ("Account No. 12-345678; account 12", [("account", "12-345678")]),
        ("Address: 12 Old Mill Road in town", [("street", "12 Old Mill Road")]),
        ("1.2.3.4567.8.9.10 and 1." + "9" * 5000 + ".1.1", []),
    ],
)
def test_context_matched_values_are_delimited_and_validated(text, expected):
    spans = personal_data.expand_anchors(text, ANCHOR_AUTOMATON)
    assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_scans_edge_case_rows_independently_without_shuffle(frame):
    long_text = "\N{PACKAGE} " * 1_000_000 + "a@b.c"
    input_rows = [
        (1, None, 7),
        (None, "", 7),
        (2, "a@b.c", 7),
        (2, "a@b.c", 7),
        (3, long_text, 7),
    ]
    docs_df = frame("doc_id long, text string, spans int", *input_rows)
    spans_df = find_personal_data(docs_df)
    assert "Exchange" not in get_physical_plan(spans_df)
    assert rows(spans_df, "doc_id", "spans") == [
        *[(None, []), (1, [])],
        *[(2, [("email", 0, 5)])] * 2,
        (3, [("email", 2_000_000, 2_000_005)]),
    ]
    assert rows(find_personal_data(docs_df.limit(0))) == []


def test_redaction_merges_overlapping_spans(documents):
    redacted_df = redact_personal_data(
        documents("see 10.0.0.1@example.org or 10.0.0.2!", None)
    )
    assert rows(redacted_df, "doc_id", "text") == [
        (0, "see [email] or [ip]!"),
        (1, None),
    ]


def test_query_returns_span_hash_and_counts_per_document(spark, small, sample_texts):
    result = queries.personal_data_spans(spark, small).collect()
    assert len(result) == len(sample_texts) and any(row.n_card for row in result)
    for row in result:
        spans = find_spans_with_regex(sample_texts[row.doc_id] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
