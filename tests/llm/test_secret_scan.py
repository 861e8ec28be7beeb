"""Test the secret scanner against reference regexes. All credentials here are fake."""

import hashlib
import random
import re

from parcelmill.llm import queries, secret_scan, tables
from parcelmill.llm.secret_scan import BASE_KINDS, scan_secrets
from tests.helpers import LARGE_DATA_CONFIG, configured, get_physical_plan, rows

KEYWORD = "(?ai)(password|passwd|secret|token|api_?key)"
PATTERNS = [
    ("assign", KEYWORD + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def by_patterns(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_span_fields(scanned_df, *fields):
    return [
        (doc_id, [tuple(span[name] for name in fields) for span in spans])
        for doc_id, spans in rows(scanned_df)
    ]


def test_offsets_match_reference_regexes(documents):
    rng = random.Random(3)
    fragments = [
        "token",
        "Api_Key",
        "ſecret",
        "AKIA",
        "B7" * 5,
        "0f" * 8,
        *"=: '\"\nx\N{PACKAGE}",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    doc_spans = extract_span_fields(
        scan_secrets(documents(*texts), "doc_id", "doc_id"), "kind", "start", "end"
    )
    base_spans = [
        [span for span in spans if span[0] in BASE_KINDS] for _, spans in doc_spans
    ]
    assert base_spans == list(map(by_patterns, texts))
    assert {span[0] for spans in base_spans for span in spans} == set(BASE_KINDS)


def test_example_verdict_depends_on_distinct_owners_not_occurrences(spark, frame):
    single_owner_secret = "password=k3j9x7q2m"
    shared_secret = "password=h8d2w6z4n"
    opaque_token = "Zk39" * 7
    shared_opaque_token = "Qm82" * 7
    docs_df = frame(
        "doc_id long, text string, org string, repo string",
        *[(n, single_owner_secret, "a", f"r{n % 4}") for n in range(10)],
        *[
            (10 + n, f"{shared_secret} {shared_opaque_token}", org, "r")
            for n, org in enumerate(["a", "b", None])
        ],
        (13, f"{opaque_token} token=your_token_here", "c", None),
    )
    with configured(spark, LARGE_DATA_CONFIG):
        scanned_df = scan_secrets(docs_df, "org", "repo")
        spans_by_id = dict(
            extract_span_fields(
                scanned_df, "kind", "verdict", "n_owners", "n_repositories"
            )
        )
    assert spans_by_id[0] == [("assign", "live", 1, 4)]
    assert spans_by_id[12] == [("assign", "example", 3, 3)]
    assert spans_by_id[13] == [
        ("opaque", "live", 1, 1),
        ("assign", "placeholder", 1, 1),
    ]


def test_handles_edge_case_rows(frame):
    access_key = "AKIA" + "Q7" * 8
    docs_df = frame(
        "doc_id long, text string, owner string, spans int, kind int",
        *[
            (1, None),
            (2, ""),
            (None, access_key),
            (3, access_key),
            (3, access_key),
            (3, ""),
        ],
        (4, "é" * 1_000_000 + f" {access_key}" * 5000),
    )
    doc_spans = extract_span_fields(scan_secrets(docs_df, "owner", "doc_id"), "start")
    assert doc_spans[:3] == [(1, []), (2, []), (3, [(0,)])]
    assert doc_spans[3:] == [(4, [(1_000_001 + 21 * n,) for n in range(5000)])]
    assert rows(scan_secrets(docs_df.limit(0), "owner", "doc_id")) == []


def test_scan_uses_no_python_udfs_and_stores_no_plaintext_secrets(
    documents, monkeypatch
):
    plans = []
    original_materialize = tables.materialize
    monkeypatch.setattr(
        tables,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    findings_df = secret_scan.secret_findings(
        documents("token=k3j9x7q2m"), "doc_id", "doc_id"
    )
    assert "k3j9x7q2m" not in str(rows(findings_df))
    assert plans and not re.search("EvalPython|InArrow|InPandas", "".join(plans))


def test_query_returns_span_hash_and_counts_per_document(spark, small, sample_texts):
    result = queries.secret_ownership(spark, small).collect()
    assert len(result) == len(sample_texts) and any(row.n_hex for row in result)
    for row in result:
        spans = by_patterns(sample_texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
