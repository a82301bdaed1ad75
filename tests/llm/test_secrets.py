"""Tests for secret scanning and the scan ledger. All credentials in this file are fake."""

import hashlib
import re

from skyledger.llm import queries
from skyledger.llm.secrets import BASE_RULES, SecretRule, read_ledger, scan_versions
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, with_edge_case_rows, write_table

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP00" * 2

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in PATTERNS]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def make_versions_df(spark, *rows):
    return spark.createDataFrame(list(rows), "path string, version int, text string")


def test_findings_match_brute_force(spark, tmp_path):
    texts = [
        f'😀é token = "{HEX}" and {ACCESS}',
        f'😀é token = "{HEX}" and {ACCESS}',
        f"{HEX[1:]} {ACCESS[:-1]} PassWord:short",
        "secret: token: swallowed API_KEY'='abc.def' apikey=token=123456",
        f"{HEX} {generate_text(1, 20_000)} " + "passwd=a passwd=abcdef " * 3000,
    ]
    rows = with_edge_case_rows(texts)
    result = queries.secret_findings(spark, write_table(tmp_path, "documents", rows))
    assert_rows(result, [reference_scan(*row) for row in rows])


def test_detects_spans_of_additional_credential_types(spark, tmp_path):
    credentials = {
        "prefixed_token": "ghp_" + "X" * 36,
        "jwt": "eyJmadeupXX.eyJmadeupXX.signature",
        "bearer": "Bearer " + "Z" * 20,
        "url_password": "://me:made-up@",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADE+UP=\n-----END RSA PRIVATE KEY-----",
    }
    text = "{} {} {} db{}host {}.".format(*credentials.values())
    findings = (
        scan_versions(make_versions_df(spark, ("a", 1, text)), str(tmp_path / "ledger"))
        .first()
        .findings
    )
    assert {
        finding.kind: text[finding.start : finding.end] for finding in findings
    } == credentials


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")

    def scan(rules, *rows):
        results = scan_versions(
            make_versions_df(spark, *rows), ledger_path, rules=rules
        ).collect()
        rule_counts = sorted(
            len(row.rule_versions) for row in read_ledger(spark, ledger_path).collect()
        )
        return {
            (row.path, row.version): [finding.kind for finding in row.findings]
            for row in results
        }, rule_counts

    history = [("a", 1, HEX), ("a", 2, "pin 1234"), ("b", 1, HEX)]
    assert scan(BASE_RULES, *history) == (
        {("a", 1): ["hex"], ("a", 2): [], ("b", 1): ["hex"]},
        [3, 3],
    )
    assert scan(BASE_RULES, ("c", 1, HEX), ("c", 2, ACCESS)) == (
        {("c", 1): ["hex"], ("c", 2): ["access"]},
        [3, 3, 3],
    )
    updated_rules = [*BASE_RULES[:2], SecretRule("hex", r"pin (\d+)", 1)]
    for _ in range(2):
        assert scan(updated_rules, *history) == (
            {("a", 1): [], ("a", 2): ["hex"], ("b", 1): []},
            [1, 1, 3, 3, 3],
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.secret_findings(spark, write_table(tmp_path, "documents", [])).collect()
        == []
    )
