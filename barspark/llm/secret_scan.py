"""Credential detection and redaction using a single deterministic finite automaton (DFA) for all rules.

The DFA scans each text backwards in one pass, and its state at each byte identifies the rules with a
match starting there. Only those matches are then scanned forwards to find their ends, so the cost per
byte is independent of the number of rules. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm.automaton import SEPARATOR_BYTE, compile_patterns
from barspark.llm.batches import map_documents, map_texts
from barspark.llm.ragged import list_array, string_bytes, struct_array

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class SecretRule(NamedTuple):
    """A detection rule: the prefix pattern ``lead``, followed by a ``value`` match of at least ``min_length`` bytes.

    Prefer ``min_length`` to a ``{n,}`` quantifier: counted repetition in several rules multiplies the DFA's states.
    """

    kind: str
    lead: str
    value: str
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        12,
    ),
    SecretRule("access", r"AKIA", r"[A-Z0-9]+", 14),
    SecretRule("hex", r"", r"[0-9a-f]{16,}"),
)

# The base rules plus the published formats of common service credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_|github_pat_", r"\w+", 36),
    SecretRule("slack", r"xox[abprs]-", r"[\w-]+", 20),
    SecretRule("stripe", r"[rs]k_live_", r"\w+", 20),
    SecretRule("google", r"AIza", r"[\w-]+", 35),
    SecretRule("jwt", r"eyJ", r"[\w-]+\.eyJ[\w-]+\.[\w-]+", 30),
    SecretRule("bearer", r"Bearer +", r"[A-Za-z0-9+/_.=-]+", 24),
    SecretRule("url_login", r"://[\w.%+-]+:", r"[^\s/@]+@", 7),
    SecretRule(
        "private_key",
        r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----",
        r"[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----",
        64,
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and each row's ``secrets``, sorted by start offset and then by rule order.

    Spans cover both prefix and value, are measured in code points and are end-exclusive. Each rule's
    matches are leftmost-longest and non-overlapping. A match that is too short is dropped, but the rule
    cannot match again inside it. Spans from different rules may overlap. Null or empty texts have no
    spans; see the package docstring for other input edge cases.
    """
    scanner = _get_scanner(tuple(rules))
    return map_texts(
        docs,
        lambda texts: {"secrets": scanner.scan(texts)},
        {"secrets": SPANS_TYPE},
        keep,
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, and update ``length_column`` if given.

    Overlapping secrets share one marker. Rows without secrets, including those with null text, are unchanged.
    """
    scanner = _get_scanner(tuple(rules))

    def redact(texts: pa.Array) -> dict[str, pa.Array]:
        secrets = scanner.scan(texts)
        redacted = [None] * len(texts)
        for row in np.flatnonzero(secrets.value_lengths()):
            redacted[row] = marker.join(
                _iter_text_between_spans(texts[row].as_py(), secrets[row].as_py())
            )
        return {"redacted": pa.array(redacted, pa.string())}

    redacted_df = map_documents(docs, redact, {"redacted": "string"})
    updates = {"text": redacted_df.redacted, length_column: F.length("redacted")}
    return redacted_df.select(
        *(
            F.coalesce(updates.get(name, F.lit(None)), redacted_df.doc[name]).alias(
                name
            )
            for name in docs.columns
        )
    )


def _iter_text_between_spans(text: str, spans: list[dict]) -> Iterator[str]:
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            yield text[cursor : span["start"]]
        cursor = max(cursor, span["end"])
    yield text[cursor:]


class _RuleMatcher:
    """Runs a single rule's DFA forwards from known match start offsets."""

    def __init__(self, rule: SecretRule) -> None:
        automaton = compile_patterns([rule.lead, _build_pattern(rule)])
        self_loops = (
            automaton.transitions == np.arange(len(automaton.transitions))[:, None]
        )
        self._dead = (self_loops.all(axis=1) & ~automaton.accepts.any(axis=1)).tolist()
        self._transitions = automaton.transitions.tolist()
        self._accepts = automaton.accepts.tolist()
        self._min_length = rule.min_length

    def spans(self, data: memoryview, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        index = 0
        while index < len(starts):
            start = int(starts[index])
            value_start, end = self._longest_match(data, start)
            if end - value_start >= self._min_length:
                yield start, end
            index = np.searchsorted(starts, max(end, start + 1))

    def _longest_match(self, data: memoryview, start: int) -> tuple[int, int]:
        state = 0
        prefix_end = start
        match = (start, start)
        for end, byte in enumerate(data[start:], start + 1):
            state = self._transitions[state][byte]
            if self._dead[state]:
                break
            is_prefix_match, is_full_match = self._accepts[state]
            if is_full_match:
                match = prefix_end, end
            if is_prefix_match:
                prefix_end = end
        return match


class SecretScanner:
    """A compiled rule set, small enough to serialise with every task."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._kinds = pa.array([rule.kind for rule in rules], pa.string())
        self._start_finder = compile_patterns(
            [_build_pattern(rule) for rule in rules], find_starts=True
        )
        self._matchers = [_RuleMatcher(rule) for rule in rules]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of secret spans in each text."""
        data, offsets = string_bytes(texts)
        data, offsets = np.insert(
            data, offsets[1:], SEPARATOR_BYTE
        ), offsets + np.arange(len(offsets))
        states = self._start_finder.states_after(data[::-1])[::-1]
        accepts = self._start_finder.accepts
        candidate_starts = np.flatnonzero(accepts.any(axis=1)[states])
        matches = sorted(
            (start, rule_index, end)
            for rule_index, matcher in enumerate(self._matchers)
            for start, end in matcher.spans(
                data.data,
                candidate_starts[accepts[states[candidate_starts], rule_index]],
            )
        )
        starts, rule_indices, ends = np.array(matches, np.int64).reshape(-1, 3).T

        span_offsets = np.searchsorted(starts, offsets)
        byte_positions = np.stack(
            [np.repeat(offsets[:-1], np.diff(span_offsets)), starts, ends]
        )
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts, starts, ends = byte_positions - np.searchsorted(
            continuation_bytes, byte_positions
        )
        spans = struct_array(
            kind=self._kinds.take(rule_indices),
            start=starts - text_starts,
            end=ends - text_starts,
        )
        return list_array(spans, span_offsets)


def _build_pattern(rule: SecretRule) -> str:
    return f"({rule.lead})({rule.value})"


_get_scanner = cache(SecretScanner)
