"""All credentials in this file are fake test values."""

import random
import re

import numpy as np
import pytest

from stayrisk.llm.credentials import _has_nearby_interval, find_spans, scan_secrets
from tests.llm.support import EDGE_CASE_TEXTS, to_sorted_tuples

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "MadeUp/ForThisTest+" + "Zz9" * 7


def find_high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("user = ada", []),
        ("pwd = hunter2", []),
        ("user = ada\nhost = db.example.org", []),
        ("see https://example.org/page", []),
        (FAKE_SECRET_KEY, []),
        ("user = ada\npwd = hunter2", [("account", "ada"), ("weak_secret", "hunter2")]),
        (
            "DB_HOST=db.example.org:5432\nDB_PASS=p@ss",
            [("host", "db.example.org:5432"), ("weak_secret", "p@ss")],
        ),
        ("user = ada\n\npwd = hunter2", []),
        ("[a]\nuser = ada\n[b]\npwd = hunter2", []),
        ("user = ada " + "word " * 60 + "pwd = hunter2", []),
        ("user = ada\nbypass = hunter2", []),
        (
            f"😀 {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}",
            [("access", FAKE_ACCESS_KEY_ID), ("opaque", FAKE_SECRET_KEY)],
        ),
        (
            "pg://ada:s3cr@db.example/x",
            [
                ("url_account", "ada"),
                ("url_password", "s3cr"),
                ("url_host", "db.example"),
            ],
        ),
        (
            'login: ada, "Token": "abcd1234"',
            [("account", "ada"), ("assign", "abcd1234")],
        ),
        ("api_key=" + "ab" * 16, [("assign", "ab" * 16), ("hex", "ab" * 16)]),
        ("toKen = abcd1234", []),
    ],
)
def test_low_confidence_matches_require_complementary_match_in_scope(text, expected):
    assert [
        (span.kind, text[span.value_start : span.end])
        for span in find_spans(text, reach=256)
    ] == expected


def test_interval_join_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(200):
        starts_by_side = [np.sort(rng.integers(0, 300, rng.integers(6))) for _ in "ab"]
        left, right = (
            np.column_stack([starts, starts + rng.integers(1, 60, len(starts))])
            for starts in starts_by_side
        )
        expected = [any(max(a, c) - min(b, d) <= 10 for c, d in right) for a, b in left]
        assert _has_nearby_interval(left, right, 10).tolist() == expected


def test_scan_finds_all_high_confidence_spans_and_prefilter_drops_no_matches(documents):
    rng = random.Random(0)
    fragments = [
        "password",
        "PASSWD",
        "apiKey",
        "token",
        "user",
        "pwd",
        "_",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "\x0b",
        "é",
        "😀",
        "AKIA",
        "A1B2C3D4E5F6",
        "0123456789abcdef",
        "abc",
        "://",
        "@",
        FAKE_SECRET_KEY,
        "host=a.b",
    ]
    rows = [
        (100 + index, "".join(rng.choices(fragments, k=25))) for index in range(3000)
    ]
    rows += [*EDGE_CASE_TEXTS, (99, "word " * 400_000 + "secret: at/the/very/end")]
    scanned = scan_secrets(documents(rows)).collect()
    high_confidence_spans = (
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans if not s.weak])
        for row in scanned
    )
    assert to_sorted_tuples(high_confidence_spans) == to_sorted_tuples(
        (doc_id, find_high_confidence_spans(text)) for doc_id, text in rows
    )
    unfiltered_spans = (
        (doc_id, list(map(tuple, find_spans(text or "", 256)))) for doc_id, text in rows
    )
    assert to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.spans))) for row in scanned
    ) == to_sorted_tuples(unfiltered_spans)


def test_masking_replaces_overlapping_spans_once(documents):
    rows = [(1, f"é user=ada token={'ab' * 16}XY end"), (2, None)]
    masked_df = scan_secrets(documents(rows), mask="***").select("doc_id", "text")
    assert to_sorted_tuples(masked_df.collect()) == [
        (1, "é user=*** token=*** end"),
        (2, ""),
    ]
    assert scan_secrets(documents([])).collect() == []
