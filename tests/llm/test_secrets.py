"""Tests for secret detection and redaction. All keys, tokens and passwords are fake test data."""

import hashlib
import random
import re
import string

import pytest

from tabforge.llm.queries import RANK_FILE, scan_secrets
from tabforge.llm.secrets import SecretScanner
from tabforge.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

FAKE_SECRET_KEY = "q7ZpX2vLk9RtB4mWc8HyN3dJ"


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(vocabulary_path(RANK_FILE))


def plain_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def collect_secret_spans(scanner, spark, texts):
    rows = sorted(scanner.scan(create_documents_df(spark, texts)).collect())
    return [list(map(tuple, row.spans)) for row in rows]


def test_pattern_based_spans_match_reference_regexes(spark, scanner):
    parts = "token PassWord api_key APIKEY ſecret toKen = : \" ' AKIA ABCDEFG1 é 😀 \n".split(
        " "
    )
    parts += [" ", "0123456789abcdef", "secret=", "x" * 7]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(600)]
    actual = [
        [s for s in spans if s[0] != "random"]
        for spans in collect_secret_spans(scanner, spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_random_strings_are_detected_by_tokenization(spark, scanner):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(200)]
    actual = collect_secret_spans(
        scanner, spark, [f"😀 use {key} here" for key in keys]
    )
    assert (
        sum(spans == [("random", 6, 6 + len(key))] for key, spans in zip(keys, actual))
        >= 198
    )


def test_random_keys_formatted_like_identifiers_are_redacted(spark, scanner):
    # Fake keys, for this test only.
    keys = [
        "qzxkvjwpfhgmtrbdlcnsqzxk",
        "qzxkvjwpfhgmtrbdlc2048",
        "qzxk-vjwp-fhgm-trbd-lcns",
    ]
    rng = random.Random(4)
    keys.append(
        "-".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200))
    )
    keys += [key.upper() for key in keys]
    rows = scanner.redact(
        create_documents_df(spark, [f"use {key} here" for key in keys])
    ).collect()
    assert [row.text for row in rows] == ["use [REDACTED] here"] * len(keys)


def test_digests_identifiers_and_long_names_are_not_flagged(spark, scanner):
    non_secrets = [
        "3f2b8c1e-9a4d-4e7f-b6c5-1d0e9f8a7b6c",
        "orders/3f2b8c1e-9a4d-4e7f-b6c5-1d0e9f8a7b6c/items",
        hashlib.sha256(b"a").hexdigest().upper(),
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean",
        "Donaudampfschifffahrtskapitaen",
        "usr/local/lib/python3/site-packages",
        "31415926535897932384626433",
        "SPARK_EXECUTOR_MEMORY_OVERHEAD",
        "v2/2024-01-02/03-04-05",
    ]
    assert collect_secret_spans(scanner, spark, non_secrets) == [[]] * len(non_secrets)


def test_redaction_merges_overlapping_spans_and_handles_long_text(spark, scanner):
    long_text = generate_text(3, 100_000)
    texts = [
        f"é token={'ab12' * 10} and {FAKE_SECRET_KEY}.",
        f"{long_text} {FAKE_SECRET_KEY}",
        "z" * 300_000,
    ]
    rows = sorted(
        scanner.redact(
            with_conflicting_columns(create_documents_df(spark, texts))
        ).collect()
    )
    expected = ["é [REDACTED] and [REDACTED].", f"{long_text} [REDACTED]", texts[2]]
    assert [(row.text, row.n_chars, row.redacted) for row in rows] == [
        (text, len(text), "extra") for text in expected
    ]


def test_edge_case_rows_have_no_secrets_and_are_unchanged(scanner, odd, empty):
    assert sort_rows(scanner.scan(odd).collect()) == sort_rows(
        (i, [], t) for i, t, *_ in EDGE_CASE_ROWS
    )
    assert sort_rows(scanner.redact(odd).collect()) == sort_rows(odd.collect())
    assert scanner.scan(empty).isEmpty() and scanner.redact(empty).isEmpty()


def test_job_reports_counts_and_digests(spark, tables, delivered):
    rows = scan_secrets(spark, tables).collect()
    assert len(rows) == len(delivered) and any(row.n_assign for row in rows)
    for row in rows:
        spans = plain_spans(delivered[row.doc_id]["text"] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:4] == tuple(
            serialized.count(kind) for kind in ("assign", "access", "hex")
        )
        assert row.spans == serialized
