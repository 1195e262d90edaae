"""Tests for the secret scanner. All keys and passwords are synthetic; none are real credentials."""

import hashlib
import random
import re
import string
from dataclasses import astuple
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbtally.llm import queries, secret_rules
from curbtally.llm.char_network import CharNetwork, Finding, encode_windows
from curbtally.llm.secret_examples import SCHEMA, bootstrap_findings
from curbtally.llm.secret_rules import (
    find_candidate_spans,
    find_rule_spans,
    prefilter_texts,
)
from curbtally.llm.secret_scan import SecretScanner
from curbtally.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import create_dataframe, collect_sorted_rows

FRAGMENTS = [
    "Token",
    "API_KEY",
    "paſsword",
    " ",
    "=",
    ":",
    '"',
    "abcdef" * 2,
    "AKIA",
    "QRSTUVWX",
    "é",
    "ab",
]
SECRET_KEYWORDS = "PassWord passwd passphrase pass pwd Secret token apikey KEY credentials auth Authorization Bearer basic".split()
SEPARATORS = [
    *" \t\n\0\"'.,;=:-/+_?",
    "==",
    "=>",
    ":=",
    " = ",
    ": ",
    "." * 11,
    "İ",
    "ß",
    "\N{KELVIN SIGN}",
    "語",
    "🙂",
]
NON_SECRET_TEXTS = [
    "mail jo.81@mail7.example.com or call +1 (988) 555-2485 from 143.203.110.141 about 4337166598464399 today",
    "see https://docs.example.org/guide/chapter12.html and getUserAccountName or MAX_RETRY_COUNT_2 since 2021-03-04T10",
]


def reference_spans(text, group):
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_candidates(text, rule_spans):
    spans = {match.span() for match in secret_rules._CANDIDATE.finditer(text)}
    spans |= {
        match.span(match.lastindex) for match in secret_rules._CUED_VALUE.finditer(text)
    }
    covered = {
        position for _, start, end in rule_spans for position in range(start, end)
    }
    return [
        ("learned", *span)
        for span in sorted(spans)
        if not covered.issuperset(range(*span))
    ]


def random_key(seed, length=32):
    return "".join(
        random.Random(f"key {seed}").choices(
            string.ascii_letters + string.digits, k=length
        )
    )


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(
        bootstrap_findings(documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(40))]))
    )


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_prefiltered_rule_spans_match_reference(text):
    filtered_text = "".join(text for _, text in prefilter_texts(pa.array([text])))
    assert find_rule_spans(filtered_text) == reference_spans(text, group=2)
    assert find_rule_spans(filtered_text, whole_matches=True) == reference_spans(
        text, group=0
    )


def test_optimized_span_search_matches_reference():
    rng = random.Random(0)
    fragments = [
        *FRAGMENTS,
        *SECRET_KEYWORDS,
        *SEPARATORS,
        "0123456789a",
        "AKIA" + "Q7" * 8,
    ]
    for text in (
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20_000)
    ):
        rule_spans = find_rule_spans(text)
        assert rule_spans == reference_spans(text, group=2)
        assert find_rule_spans(text, whole_matches=True) == reference_spans(
            text, group=0
        )
        assert find_candidate_spans(text, rule_spans) == reference_candidates(
            text, rule_spans
        )


def test_expensive_patterns_run_only_at_candidate_offsets(monkeypatch):
    patterns = {
        name: mock.Mock(wraps=getattr(secret_rules, name))
        for name in ("_CANDIDATE", "_CUED_VALUE")
    }
    for name, pattern in patterns.items():
        monkeypatch.setattr(secret_rules, name, pattern)
    text = f"{'so it goes ' * 100}pwd=hunter22 {random_key(0)}{' and so on' * 100}"
    assert find_candidate_spans(text, []) == [
        ("learned", 1104, 1112),
        ("learned", 1113, 1145),
    ]
    assert patterns["_CUED_VALUE"].method_calls == [mock.call.match(text, 1100)]
    assert patterns["_CANDIDATE"].method_calls == [mock.call.search(text, 1113, 1148)]


def test_whole_match_includes_keyword_but_min_length_applies_to_value(scanner):
    texts = pa.array(["password = short", f"my Token: '{'ab12' * 6}'"])
    assert scanner.scan(texts, whole_matches=True) == [
        [],
        [("assign", 3, 35), ("hex", 11, 35)],
    ]


def test_gradients_match_finite_differences():
    findings = [Finding("key: ", random_key(0), " é"), Finding("", "plainWords", "")]
    labels = np.array([1, 0])
    weights = [
        weight.astype(np.float64)
        for weight in astuple(CharNetwork.fit(findings, labels, steps=0))
    ]
    gradients = CharNetwork(*weights).gradients(encode_windows(findings)[0], labels)

    def loss(index, delta):
        logits = CharNetwork(
            *(w + delta if n == index else w for n, w in enumerate(weights))
        ).logits(findings)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for index, gradient in enumerate(gradients):
        delta = 1e-7 * np.random.default_rng(index).normal(size=gradient.shape)
        assert loss(index, delta) - loss(index, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-3
        )


def test_inference_matches_training_logits_without_calling_forward():
    findings = [
        Finding(prose(n, n % 7), random_key(n, n % 100), " é and more"[: n % 12])
        for n in range(1100)
    ]
    network = CharNetwork.fit(findings, np.arange(len(findings)) % 2, steps=5)
    codes, finding_indices = encode_windows(findings)
    window_logits = network._forward(codes)[-1]
    expected = [window_logits[finding_indices == n].max() for n in range(len(findings))]
    with mock.patch.object(CharNetwork, "_forward", side_effect=AssertionError):
        assert network.logits(findings) == pytest.approx(expected, abs=1e-6)
        assert len(network.logits([])) == 0


def test_detects_unseen_keys_and_ignores_non_secrets(scanner):
    texts = [
        f"{prose(n, 9)} {['', 'tok_', 'Authorization: '][n % 3]}{random_key(n)} more"
        for n in range(300)
    ]
    assert np.mean([len(spans) == 1 for spans in scanner.scan(pa.array(texts))]) >= 0.97
    assert scanner.scan(pa.array([*NON_SECRET_TEXTS, prose(99, 2000)])) == [[], [], []]


def test_fully_redacts_values_after_keywords_and_single_case_keys(spark, scanner):
    # Synthetic test credentials.
    key = "".join(random.Random(0).choices(string.ascii_lowercase, k=32))
    cases = [
        ("password = ", "P@ssw0rd!2024"),
        ("pwd=", "hunter22"),
        ("passwd: ", "hunter22!x#9"),
        ("Bearer ", key),
    ]
    cases += [("use ", key), ("use ", key.upper())]
    actual = collect_sorted_rows(
        documents(spark, [f"{prefix}{value} now" for prefix, value in cases]),
        "doc_id",
        scanner.redact(),
    )
    assert [text for _, text in actual] == [
        f"{prefix}[SECRET] now" for prefix, _ in cases
    ]
    assert scanner.scan(
        pa.array(["the internationalization of well-established RESPONSIBILITIES"])
    ) == [[]]


def test_secrets_missed_by_candidate_search_count_against_recall(spark):
    rows = [("see ", random_key(n, 8 if n % 3 else 32), "", n % 2) for n in range(200)]
    with pytest.warns(UserWarning, match="cover only"):
        SecretScanner.fit(spark.createDataFrame(rows, SCHEMA))


def test_handles_edge_cases_and_secrets_at_end_of_long_texts(spark, scanner):
    prefix = f"🙂 {prose(1, 30_000)} "
    long_name = "get_user_" * 3000 + random_key(1, 60)
    texts = [
        f'{prefix}token = "{"ab12" * 8}" and AKIA{"Q7" * 8}',
        long_name,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_sorted_rows(
        documents(spark, texts), "doc_id", scanner.spans(), scanner.redact()
    )
    spans = [
        (kind, start - len(prefix), end - len(prefix))
        for kind, start, end in actual[0][1]
    ]
    assert spans == [("assign", 9, 41), ("hex", 9, 41), ("access", 47, 67)]
    assert actual[0][2] == f'{prefix}token = "[SECRET]" and [SECRET]'
    assert actual[1][1:] == ([("learned", 0, len(long_name))], "[SECRET]")
    assert [row[1:] for row in actual[2:]] == [([], text) for text in EDGE_CASE_TEXTS]
    assert documents(spark, []).select(scanner.spans()).collect() == []


def test_preserves_duplicate_and_null_text_rows(spark, scanner):
    rows = [(1, "İ語 Token = hunter22")] * 2 + [(1, ""), (2, None), (2, None)]
    actual = collect_sorted_rows(
        create_dataframe(spark, "doc_id bigint, text string", rows),
        "doc_id",
        scanner.spans(),
    )
    assert actual == [(1, []), *[(1, [("assign", 11, 19)])] * 2, (2, []), (2, [])]


def test_lowers_threshold_to_meet_target_recall(spark):
    ambiguous_df = spark.createDataFrame(
        [(None, random_key(n), "", int(n % 5 == 0)) for n in range(1200)], SCHEMA
    )
    scanner = SecretScanner.fit(ambiguous_df, recall=0.95)
    assert scanner.threshold < 0.3
    assert (
        np.mean(
            [
                bool(spans)
                for spans in scanner.scan(pa.array(map(random_key, range(-200, 0))))
            ]
        )
        > 0.85
    )


def test_falls_back_to_rules_without_training_data(spark):
    scanner = SecretScanner.fit(bootstrap_findings(documents(spark, []), made_up=0))
    assert scanner.scan(pa.array([f"{random_key(0)} passwd=hunter22"])) == [
        [("assign", 40, 48)]
    ]


def test_sample_corpus_findings_match_reference(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text, group=0)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    texts = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.secret_findings(spark, sample_dir)) == [
        build_expected_row(*row) for row in texts
    ]
