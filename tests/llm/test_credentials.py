"""Tests for secret detection and credential linking. All keys, passwords and addresses are fake."""

import hashlib
import random
import re

from streamgauge.llm import queries
from streamgauge.llm.credentials import find_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    read_column_by_key,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUpKey/" * 4
SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        rf"""(?ai)(?:{SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def find_high_confidence_spans(text: str | None, group: int = 1) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_match_regex_scan(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "ToKen=",
        "API_KEY",
        "secret: ",
        "'",
        '"',
        " ",
        "=",
        "\n",
        "😀",
        "é",
    ]
    fragments += [
        "AKIA",
        "0123abcd",
        "ABCDEFG",
        FAKE_ACCESS_KEY_ID,
        "passwd = ",
        "\u212a",
        "\r",
        "\u2028",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "token=secret: abcdefghijklmnop",
        "😀 " * 200_000 + "deadbeef0123456789 " * 5000,
    ]
    docs = dict(enumerate(texts + EDGE_CASE_TEXTS))
    actual = collect_by_id(find_secrets(create_corpus_df(spark, docs)), "spans")
    assert {
        doc_id: [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in HIGH_CONFIDENCE_PATTERNS
        ]
        for doc_id, spans in actual.items()
    } == {doc_id: find_high_confidence_spans(text) for doc_id, text in docs.items()}


def test_low_confidence_candidates_require_nearby_counterpart_in_same_scope(spark):
    cases = {
        "user=madeup": [],
        "pwd=madeup1": [],
        f"see {FAKE_SECRET_KEY} here": [],
        "user=madeup host=db.example.com": [],
        "pwd=madeup1 pass=madeup2": [],
        "user=madeup\npwd=madeup1": [("login", "madeup"), ("passphrase", "madeup1")],
        "user=madeup\n \npwd=madeup1": [],
        "user=madeup\n[other]\npwd=madeup1": [],
        "user=madeup"
        + " " * 246
        + "pwd=made": [("login", "madeup"), ("passphrase", "made")],
        "user=madeup" + " " * 247 + "pwd=made": [],
        f"😀 {FAKE_ACCESS_KEY_ID} and {FAKE_SECRET_KEY}.": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        "https://api.example.com/v1, token=madeup-madeup": [
            ("endpoint", "api.example.com/v1"),
            ("assign", "madeup-madeup"),
        ],
    }
    docs = dict(enumerate([*cases, FAKE_ACCESS_KEY_ID]))
    actual = collect_by_id(find_secrets(create_corpus_df(spark, docs)), "spans")
    assert [(span.kind, span.linked) for span in actual.pop(len(cases))] == [
        ("access", False)
    ]
    assert all(span.linked for spans in actual.values() for span in spans)
    assert cases == {
        docs[i]: [(span.kind, docs[i][span.start : span.end]) for span in spans]
        for i, spans in actual.items()
    }


def test_empty_corpus_returns_no_rows(spark):
    assert find_secrets(create_corpus_df(spark, {})).collect() == []


def test_query_counts_and_hashes_high_confidence_spans(spark, small_dir):
    def summarize_spans(text: str) -> tuple:
        spans = find_high_confidence_spans(text, group=0)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_PATTERNS
        ]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result_df = queries.secret_spans(spark, small_dir)
    texts = read_column_by_key(small_dir, "documents", "doc_id", "text")
    expected = {doc_id: summarize_spans(text) for doc_id, text in texts.items()}
    assert (
        collect_by_id(result_df, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )


def test_query_assignment_spans_start_at_keyword(spark, folder):
    cases = {
        None: "",
        "token=short": "",
        '😀 Token = "0123456789abcdef"': "assign:2:27,hex:11:27",
        f"my_api_key:{FAKE_ACCESS_KEY_ID}": "assign:3:31,access:11:31",
        f"{FAKE_ACCESS_KEY_ID}SECRET=madeup-madeup": "access:0:26,assign:20:40",
        "user=madeup passwd=madeup-madeup": "login:5:11,assign:12:32",
    }
    create_corpus_df(spark, dict(enumerate(cases))).write.parquet(
        f"{folder}/documents.parquet"
    )
    actual = collect_by_id(queries.secret_spans(spark, folder), "spans", "base_sha256")
    assert actual == {
        doc_id: (
            spans,
            hashlib.sha256(spans.removeprefix("login:5:11,").encode()).hexdigest(),
        )
        for doc_id, spans in enumerate(cases.values())
    }
