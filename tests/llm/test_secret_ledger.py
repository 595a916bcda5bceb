"""Tests for secret scanning and the scan ledger. All credentials here are fake."""

import hashlib
import random
import re

from gapmart.llm import queries
from gapmart.llm.secret_ledger import ALL_RULES, BASE_RULES, SecretRule, SecretLedger
from tests.helpers import LARGE_DATA_SETTINGS, make_df, collect_sorted_rows, settings
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_rows,
    write_tables,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
HEX_DIGEST = "0123456789abcdef"
VERSIONS_SCHEMA = "path string, revision int, text string"


def reference_secret_scan(text: str | None) -> tuple:
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    joined_spans = ",".join(span for _, _, span in findings)
    counts = [
        sum(rule_index == matched_index for _, matched_index, _ in findings)
        for rule_index in range(len(REFERENCE_RULES))
    ]
    return *counts, hashlib.sha256(joined_spans.encode()).hexdigest(), joined_spans


def test_findings_match_reference_scan(spark, sample, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        " : ",
        '"',
        "\n",
        "😀",
        "AKIA",
        "EXAMPLE7",
        HEX_DIGEST,
        "abc",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"token=token = {HEX_DIGEST}",
        f"{HEX_DIGEST} é " * 30_000,
        *texts[:20],
    ]
    texts += [text for (text,) in read_rows(sample, "documents", "text")]
    data_dir = write_tables(spark, tmp_path, documents=list(enumerate(texts)))
    expected = [
        (doc_id, *reference_secret_scan(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(queries.secret_findings(spark, data_dir)) == expected


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    texts = [
        f'😀 Token = "{HEX_DIGEST}"',
        "password=elevenchars",
        "secret:twelve_chars",
    ]
    data_dir = write_tables(spark, tmp_path, documents=list(enumerate(texts)))
    assert collect_sorted_rows(
        queries.secret_findings(spark, data_dir), "doc_id", "n_assign", "spans"
    ) == [
        (0, 1, "assign:2:27,hex:11:27"),
        (1, 0, ""),
        (2, 1, "assign:0:19"),
    ]


def test_update_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    initial_rows = [("a", 1, HEX_DIGEST), ("a", 2, "clean"), ("copy", 1, HEX_DIGEST)]
    updated_df = make_df(
        spark,
        VERSIONS_SCHEMA,
        [*initial_rows, ("a", 3, HEX_DIGEST), ("b", 1, HEX_DIGEST * 2)],
    )
    ledger = SecretLedger(spark, tmp_path / "ledger", BASE_RULES)
    assert ledger.update(make_df(spark, VERSIONS_SCHEMA, initial_rows)) == 2 * 3
    with settings(spark, LARGE_DATA_SETTINGS):
        assert ledger.update(updated_df) == 3
        assert ledger.update(updated_df) == 0
        assert collect_sorted_rows(ledger.findings(updated_df)) == [
            ("a", 1, [("hex", 0, 16)]),
            ("a", 2, []),
            ("a", 3, [("hex", 0, 16)]),
            ("b", 1, [("hex", 0, 32)]),
            ("copy", 1, [("hex", 0, 16)]),
        ]

    stricter_ledger = SecretLedger(
        spark, tmp_path / "ledger", [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{32}")]
    )
    assert stricter_ledger.update(updated_df) == 3
    assert collect_sorted_rows(
        stricter_ledger.findings(updated_df).filter("size(findings) > 0")
    ) == [("b", 1, [("hex", 0, 32)])]


def test_detects_known_formats_without_writing_secrets_to_ledger(spark, tmp_path):
    secrets = {
        "web_token": "eyJexample00.eyJexample00.notasignature",
        "service_token": "ghp_" + "example" * 3,
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nZXhhbXBsZQ==\n",
        "url_password": "made-up",
    }
    text = "{} {} {}-----END https://user:{}@example.com".format(*secrets.values())
    docs_df = make_documents_df(spark, [(None, text)] * 2)
    ledger = SecretLedger(spark, tmp_path / "ledger")
    assert ledger.update(docs_df) == len(ALL_RULES)

    findings_df = ledger.findings(docs_df)
    assert findings_df.columns == ["doc_id", *COLLIDING_COLUMNS, "findings"]
    detected_secrets = [
        {kind: text[start:end] for kind, start, end in row.findings}
        for row in findings_df.collect()
    ]
    assert detected_secrets == [secrets] * 2
    assert "example" not in str(spark.read.parquet(str(tmp_path / "ledger")).collect())
