"""All credentials in this module are dummy test values."""

import hashlib
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barspark.llm.automaton import compile_patterns
from barspark.llm.lanes import run_recurrence
from barspark.llm.queries import secret_report
from barspark.llm.secret_scan import (
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import collect_by_doc_id, documents, read_sample_rows, table

SCANNER = SecretScanner(RULES)
ACCESS_KEY = "AKIA" + "TEST" * 4
TEXT_FRAGMENTS = [
    "password",
    "TOKEN",
    "api_key",
    "secret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "Q7" * 4,
    "0af9" * 2,
    "é",
    "😀",
    "\n",
]


def reference_spans(text):
    """Return the spans matched by the base rules, using Python's ``re`` module as a reference."""
    base_rules = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        "access": (r"(AKIA[A-Z0-9]+)", 18),
        "hex": (r"([0-9a-f]+)", 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in base_rules.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(*texts):
    return [
        [tuple(span.values()) for span in spans]
        for spans in SCANNER.scan(pa.array(texts)).to_pylist()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_scanner_matches_backtracking_regex_engine(texts):
    assert scan_texts(*texts) == [reference_spans(text) for text in texts]


def test_short_match_suppresses_overlaps_and_matches_do_not_span_texts():
    assert scan_texts("token=secret: " + "z" * 20, "abcdef12", "34567890") == [
        [],
        [],
        [],
    ]


def test_matches_longer_than_a_lane_are_not_truncated():
    text = "é token" + " " * 3000 + "=" + "f" * 50_000
    assert scan_texts(text) == [[("assign", 2, len(text)), ("hex", 3008, len(text))]]


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("github", "ghp_" + "X" * 36),
        ("slack", "xoxb-" + "X-" * 12),
        ("stripe", "sk_live_" + "X" * 24),
        ("google", "AIza" + "X" * 35),
        ("jwt", ".".join(["eyJ" + "X" * 12] * 3)),
        ("bearer", "Bearer " + "X" * 30),
        ("url_login", "://user:made-up@"),
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\n"
            + "XXXX\n" * 20
            + "-----END RSA PRIVATE KEY-----",
        ),
    ],
)
def test_detects_service_credentials(kind, secret):
    assert scan_texts(f"ß {secret} ß", secret[:10]) == [
        [(kind, 2, 2 + len(secret))],
        [],
    ]


@settings(max_examples=200, deadline=None)
@given(st.text("abAc", max_size=200))
def test_automaton_accepts_exactly_at_match_starts(text):
    patterns = ["(ab|c)*cA", "(?i:a{2,3})b?c", "[^a]+a{2}", "(a*b*)*A."]
    automaton = compile_patterns(patterns, find_starts=True)
    is_match_start = automaton.accepts[
        automaton.states_after(np.frombuffer(text.encode(), np.uint8)[::-1])[::-1]
    ]
    assert is_match_start.tolist() == [
        [bool(re.match(pattern, text[pos:])) for pattern in patterns]
        for pos in range(len(text))
    ]


@pytest.mark.parametrize("pattern", ["x[ab]*c", "x([ab][ab][ab])*c"])
def test_long_lived_states_match_sequential_scan_in_few_vectorized_steps(
    monkeypatch, pattern
):
    step_calls = []

    def spy_run_recurrence(step, *args, **kwargs):
        return run_recurrence(
            lambda *step_args: step_calls.append(1) or step(*step_args), *args, **kwargs
        )

    monkeypatch.setattr("barspark.llm.automaton.run_recurrence", spy_run_recurrence)
    automaton = compile_patterns([pattern], find_starts=True)
    text = "".join(f"x{'ab' * length}c " for length in (30_000, 3, 50, 20_001, 700))
    data = np.frombuffer(text.encode(), np.uint8)[::-1]
    transitions = automaton.transitions.tolist()
    _, *expected = accumulate(
        data.tolist(), lambda state, byte: transitions[state][byte], initial=0
    )
    assert automaton.states_after(data).tolist() == expected
    assert len(step_calls) < len(text) / 100


def test_equivalent_patterns_compile_to_same_minimal_state_count():
    left = compile_patterns(["(a|b)*abb"])
    right = compile_patterns(["(a*b*)*(ab|aab)b"])
    assert len(left.transitions) == len(right.transitions) == 5


@pytest.mark.parametrize("pattern", ["^a", r"a\b", "a(?=b)", "a+?", r"(a)\1", "é"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="not supported"):
        compile_patterns([pattern])


def test_applies_custom_rules_and_finds_no_secrets_in_null_or_empty_text(spark):
    result = find_secrets(
        documents(spark, ["pin 1234 pin 12", None, ""]),
        [SecretRule("pin", "pin ", r"\d+", 4)],
    )
    assert collect_by_doc_id(result, "secrets") == [
        [{"kind": "pin", "start": 0, "end": 8}],
        [],
        [],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    rows = [
        (0, f"é password={'ab12' * 5} and {ACCESS_KEY}", 0),
        (1, "clean", 99),
        (2, None, None),
    ]
    redacted_df = redact_secrets(
        table(spark, "doc_id BIGINT, text STRING, n BIGINT", rows),
        marker="#",
        length_column="n",
    )
    assert collect_by_doc_id(redacted_df, "text", "n") == [
        ("é # and #", 9),
        ("clean", 99),
        (None, None),
    ]


def test_report_counts_digests_and_spans_match_reference(spark, sample_dir):
    expected = []
    for row in read_sample_rows(sample_dir):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert (
        collect_by_doc_id(
            secret_report(spark, sample_dir),
            "n_assign",
            "n_access",
            "n_hex",
            "base_sha256",
            "spans",
        )
        == expected
    )
