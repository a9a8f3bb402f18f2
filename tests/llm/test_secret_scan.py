# All credentials in this file are fake test values.
import base64
import hashlib
import re
import zlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import queries
from tallybook.llm.secret_scan import (
    BASE62,
    BASE_RULES,
    SecretScanner,
    find_secrets,
    has_bech32_checksum,
    redact_secrets,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    read_table_rows,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    "Token",
    "SECRET",
    "api_key",
    "apikey",
    "passwd",
    "ſecret",
    "AKIA",
    "akia",
    "0123abcd",
    "ABCDEF7",
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, *"=:'\" \nİ😀f"]), max_size=30))
def test_prefiltered_scan_matches_reference_regexes(parts):
    assert SecretScanner(BASE_RULES).spans("".join(parts)) == find_reference_spans(
        "".join(parts)
    )


def test_detects_only_tokens_with_valid_checksum():
    body = "MadeUp" * 5
    token = (
        "ghp_"
        + body
        + "".join(
            BASE62[zlib.crc32(body.encode()) // 62**exponent % 62]
            for exponent in range(5, -1, -1)
        )
    )
    assert SecretScanner().spans(f"é {token}, {token.replace('U', 'V', 1)}") == [
        ("github", 2, 42)
    ]
    checksum_results = [
        has_bech32_checksum(re.match("(A)1(.*)", text))
        for text in ("A12UEL5L", "A12UEL5M")
    ]
    assert checksum_results == [True, False]


def test_detects_jwt_and_pem_private_key():
    header = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")
    jwt_suffix = "." + "x" * 10 + "." + "y" * 20
    pem_boundary = "-----{} TEST PRIVATE KEY-----"
    text = f"{header}{jwt_suffix} eyJnotaheader{jwt_suffix} {pem_boundary.format('BEGIN')}\nmade-up\n{pem_boundary.format('END')}"
    assert [kind for kind, _, _ in SecretScanner().spans(text)] == ["jwt", "pem"]


def test_secret_spans_match_reference_on_sample_data(spark, sample_dir):
    expected = Counter()
    for row in read_table_rows(sample_dir, "documents"):
        spans = find_reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected[
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    assert collect_multiset(
        queries.secret_spans(spark, sample_dir)
    ) == expected and any(row[-1] for row in expected)


def test_detection_and_redaction_handle_edge_cases(spark):
    padding = "😀 " * 200_000
    rows = make_edge_case_rows() + [(8, padding + "token=" + "abc123" * 3 + " end")]
    docs = documents(spark, rows, clashing=True)
    scanned_rows = find_secrets(docs).collect()
    assert len(scanned_rows) == len(rows) and all(
        row.secrets == find_reference_spans(row.text) for row in scanned_rows
    )
    expected = [row[:2] for row in make_edge_case_rows()] + [
        (8, padding + "[SECRET] end")
    ]
    assert collect_multiset(redact_secrets(docs).select("doc_id", "text")) == Counter(
        expected
    )
    assert find_secrets(documents(spark, [])).collect() == []
