"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from tests.comparing import to_multiset
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from wiredesk.llm.queries import secret_findings
from wiredesk.llm.secret_scan import find_secrets, redact_secrets, scan_secrets

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *"token TOKEN secre Secret passw ord d api_key ApiKey".split(),
    *"AKIA akia ZZZZ9999 0123abcdef ABCDEF".split(),
    *"=:\"' \n😀Kſ",
]


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


def make_crc_token(prefix: str) -> str:
    body = "MadeUpForThisTest".ljust(30, "x")
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), base62, 6)


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    payload += hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    base58 = re.sub(
        "[0OIl]", "", string.digits + string.ascii_uppercase + string.ascii_lowercase
    )
    return encode_base_n(int.from_bytes(payload), base58, 111)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS + ["0123abcdef"] * 8 + ["token="] * 3), max_size=40
    )
)
def test_prefiltered_scan_matches_full_scan(fragments):
    text = "".join(fragments)
    expected = sorted(
        (match.start(group), order, kind, match.end(group))
        for order, (kind, pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    assert find_secrets(text) == [
        (kind, start, end) for start, _, kind, end in expected
    ]


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("github", make_crc_token("ghp_")),
        ("npm", make_crc_token("npm_")),
        ("wallet", make_wallet_key()),
        ("age", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
    ],
)
def test_detection_requires_valid_checksum(kind, secret):
    assert find_secrets(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert find_secrets(secret[:20] + "7" + secret[21:]) == []


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 50_000)
    rows = [*make_edge_case_rows(), (20, f"{long_text} passwd: madeup1")]
    results = scan_secrets(make_documents_df(spark, rows)).collect()
    assert len(results) == len(rows)
    assert [(row.doc_id, *row.spans) for row in results if row.spans] == [
        (20, ("assign", len(long_text) + 9, len(long_text) + 16))
    ]
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def test_redaction_replaces_only_secrets(spark):
    def make_df_with_n_chars(rows):
        return make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        )

    input_row = (20, f'a token = "{"ab12" * 10}", AKIA{"Z" * 16} b')
    expected_row = (20, 'a token = "[SECRET]", [SECRET] b')
    redacted_df = redact_secrets(
        make_df_with_n_chars([*make_edge_case_rows(), input_row])
    )
    assert redacted_df.dtypes == make_df_with_n_chars([]).dtypes
    assert to_multiset(redacted_df) == to_multiset(
        make_df_with_n_chars([*make_edge_case_rows(), expected_row])
    )
    assert find_secrets(expected_row[1]) == []


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [(1, f'😀 Token = "{"ab12" * 6}" passwd=short'), (2, None)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35"
    assert to_multiset(secret_findings(spark, str(tmp_path))) == to_multiset(
        [
            (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
            (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        ]
    )
