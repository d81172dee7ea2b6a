"""All keys, tokens and passwords in this file are fake test values."""

import hashlib
import re
import string

import pytest

from platewise.llm import queries
from platewise.llm.secret_scan import (
    BYTE_BPE,
    SecretScanConfig,
    find_secrets,
    redact_secrets,
)
from platewise.llm.tokens import vocabulary_path
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents,
    table,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FAKE_KEY = "q7Zx0vK2mP9wLr4TbY8nHc3J"


@pytest.fixture(scope="module")
def scan():
    return SecretScanConfig(vocabulary_path(BYTE_BPE))


def matched_plainly(text: str | None) -> tuple:
    text = text or ""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    serialized = ",".join(
        f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda span: span[1])
    )
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_query_matches_reference_regexes(spark, rng, sample_dir, tmp_path):
    parts = [
        "Token",
        "API_KEY",
        "paſswd",
        "secret",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCD12",
        "😀",
        " ",
    ]
    parts += ["0123456789abcdef", "short"]
    texts = collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    n_sample_docs = len(texts)
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "word " * 400_000 + "password=at-the-very-end"]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_spans(spark, str(tmp_path))
    actual = collect_sorted_by_id(
        result, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    assert [row[:4] for row in actual] == list(map(matched_plainly, texts))
    assert not any("random" in row[4] for row in actual[:n_sample_docs])


def test_detects_random_strings(spark, rng, scan):
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 64))) for _ in range(500)]
    actual = collect_sorted_by_id(
        find_secrets(make_documents(spark, [f"é {key}." for key in keys]), scan),
        "secrets",
    )
    hits = sum(
        spans == [("random", 2, 2 + len(key))] for spans, key in zip(actual, keys)
    )
    assert hits >= 0.98 * len(keys)


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
def test_detects_single_case_random_strings(spark, rng, scan, alphabet):
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 64))) for _ in range(500)]
    actual = collect_sorted_by_id(
        find_secrets(make_documents(spark, keys), scan), "secrets"
    )
    hits = sum(spans == [("random", 0, len(key))] for spans, key in zip(actual, keys))
    # By chance, about 5% of lowercase keys split into tokens as long as those of real words.
    assert hits >= (0.93 if alphabet.islower() else 0.98) * len(keys)


def test_detects_keys_formatted_like_identifiers(spark, scan):
    # These keys are fake test values.
    key = "qzkxjwvbnmplrtgfdshcyeua"
    hyphenated_key = "qzkxjw-vbnmpl-rtgfds-hcyeua"
    texts = [
        key,
        f"key-123456789012-{key}",
        f"production_environment_{key}",
        hyphenated_key,
    ]
    actual = collect_sorted_by_id(
        find_secrets(make_documents(spark, texts), scan), "secrets"
    )
    assert actual == [[("random", 0, len(text))] for text in texts]


def test_digests_and_identifiers_are_not_flagged(spark, scan):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        hashlib.sha256(b"").hexdigest().upper(),
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean parseHTTPResponseFromServer",
        "MAX_RETRY_COUNT_PER_HOST2 /usr/lib/x86_64-linux-gnu/libssl 1234567890123456789012",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    assert collect_sorted_by_id(
        find_secrets(make_documents(spark, non_secrets), scan), "secrets"
    ) == [[]] * len(non_secrets)


def test_redaction_merges_overlapping_spans_and_handles_edge_case_rows(spark, scan):
    rows = [
        *[(1, f"é token={'0f' * 20} and {FAKE_KEY}!")] * 2,
        (None, None),
        (2, "plain"),
    ]
    docs = corpus.with_clashing_columns(table(spark, rows))
    redacted = redact_secrets(docs, scan)
    assert redacted.columns == [*docs.columns, "secrets"]
    expected = {(1, "é [SECRET] and [SECRET]!"): 2, (None, ""): 1, (2, "plain"): 1}
    assert collect_multiset(redacted, "doc_id", "text") == expected


def test_empty_table(spark, scan):
    assert find_secrets(table(spark, []), scan).collect() == []
